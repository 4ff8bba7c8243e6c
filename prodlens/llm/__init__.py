"""Preparation of text corpora for training language models: deduplication, mixing,
tokenizing, scoring, filtering, search and sharding over tables of documents."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers with each job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
