"""Preprocessing and classifiers as ``pyspark.ml`` stages.

Preprocessing adds ``features``, an array of doubles or a sparse vector. A fitted classifier reads
that column and adds ``score``, the customer's churn probability.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
