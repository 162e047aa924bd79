"""chairtime: Spark jobs that predict how long dental appointments take and watch
those predictions over time.

The library is organised by layer:

* ``sources``   – declared schemas, table readers and writers (exports, feature
  store, keyed JSON lookups, the append-only prediction log).
* ``functions`` – column expressions shared by many jobs (strict time parsing,
  slot binning, text normalisation, keyed pseudonyms, partial similarity).
* ``operators`` – DataFrame -> DataFrame building blocks, one module per concern.
* ``plans``     – end-to-end jobs that read the tables under a folder and return
  the job's result as a DataFrame.
* ``streaming`` – Structured Streaming versions of the scoring, outcome,
  monitoring and alerting jobs.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (pandas UDFs, mapInPandas,
# stateful stream functions) are shipped with the task by value, so executors
# need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
