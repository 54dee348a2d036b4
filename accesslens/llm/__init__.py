"""Operators that prepare text corpora for training language models.

This package uses the library's join and scratch storage utilities. No other package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
