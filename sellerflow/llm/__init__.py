"""Operators that prepare text for training language models.

The functions of this package run in Spark's Python workers.  They travel with
the tasks, so that executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
