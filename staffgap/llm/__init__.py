"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents or vectors: sharding,
near-duplicate groups, language labels, secret spans, nearest neighbours,
token files, quality scores, sequence packing, benchmark leaks, licence
passages, ranked search, dataset manifests and chat formats.
:mod:`staffgap.llm.jobs` applies them to the tables of a folder. Functions that
run in tasks are shipped by value, so executors need numpy, pyarrow, xxhash and
the tokenizer library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
