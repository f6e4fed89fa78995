"""Train, track, serve and monitor tabular classifiers on Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and stores, ``serving`` model serving endpoints, ``plans`` batch jobs and
``streaming`` streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
