"""Condition monitoring for machine fleets on Spark: ingest, training, forecasting and anomaly reports."""

import sys

from pyspark import cloudpickle

# Pickle the numeric helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
