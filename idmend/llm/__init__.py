"""Operators for preparing text corpora: filtering, scoring, de-duplication, mixing, counting, archives."""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
