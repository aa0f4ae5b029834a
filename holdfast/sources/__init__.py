"""Readers and writers. Paths may use any file system scheme that Spark supports."""
