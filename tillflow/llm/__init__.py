"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing and formatting.

Each module holds one operator on DataFrames of documents, pages or conversations. ``jobs`` applies them
to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
