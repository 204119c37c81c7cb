"""Preparing text and embedding tables for language-model training, at corpus scale."""

import sys

from pyspark import cloudpickle

# The kernels travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
