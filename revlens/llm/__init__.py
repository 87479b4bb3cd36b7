"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship this code with each task, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
