"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need only be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
