"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel with the job, so that executors need not have
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
