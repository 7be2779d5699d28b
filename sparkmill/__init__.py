"""sparkmill: machine-learning analytics as Spark jobs over tables.

Operators that run Python inside Spark tasks (Arrow batches through
``mapInPandas``) are shipped to the executors by value, so the executors do
not need this package installed.
"""

from pyspark import cloudpickle as _cloudpickle

import sparkmill.operators as _operators

_cloudpickle.register_pickle_by_value(_operators)
