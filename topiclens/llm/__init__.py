"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Spark's workers get the functions of this package with the job, so it need
# not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
