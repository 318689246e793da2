"""Prepare text corpora for training language models.

The operators filter, deduplicate, mix, pack, shard and archive documents, and format chat logs.
``jobs`` applies them to a folder of Parquet tables. No other part of the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
