"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, score and pack it.

Every operator takes a DataFrame of documents with `doc_id` and `text` columns. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
