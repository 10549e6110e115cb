"""Operators for preparing language-model training text: contamination and
personal-data checks, duplicate removal, sharding, tokenization, scoring,
quality filtering and vector search.  Each module holds one operator;
``jobs`` applies them to the tables of a dataset folder."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so the package
# need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
