"""Operators that prepare text corpora for language-model training.

Functions of this package that run on executors are sent by value with the
job, so executors need their third-party libraries but not the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
