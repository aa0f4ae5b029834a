"""Operators that turn raw text into training data for language models.

A *word* is a sequence of characters other than ASCII whitespace; null text has no words. Documents
are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator reads only its
documented columns and overwrites any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
