"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`lineweave.llm.jobs` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions and models travel to the executors with their tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
