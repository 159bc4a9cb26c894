"""Operators that turn raw text into language-model training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
