"""Spark pipelines that turn raw election, census and district boundary data into web maps."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
