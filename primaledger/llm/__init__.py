"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, tokenize.

Nothing else in the library imports this package, so both it and its extra dependencies are
optional.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
