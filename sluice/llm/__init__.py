"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
