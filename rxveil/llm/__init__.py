"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package. See README.md in this directory for a guide.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
