"""End-to-end batch jobs. Each writes under one output directory and can be rerun if interrupted."""
