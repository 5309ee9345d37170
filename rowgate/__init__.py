"""rowgate: check and route JSON Lines records at scale with Spark DataFrames.

A declarative dataflow spec names sources (JSON Lines files found by a path glob),
validation steps (per-field ``notEmpty`` / ``notNull`` rules), derived fields
(``current_timestamp``) and sinks (files or Kafka topics).  Every step is a
built-in DataFrame expression, so Catalyst plans and optimises the whole job.

Sub-packages:

* ``rowgate.sources``   - reading landed lines and files into person records
* ``rowgate.functions`` - column expressions: rules, codes, times, messages
* ``rowgate.operators`` - DataFrame transformations: validation, fields, ordering
* ``rowgate.sinks``     - file and topic writers
* ``rowgate.plans``     - end-to-end jobs and reports over the intake tables
* ``rowgate.streaming`` - the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (pandas UDFs, mapInPandas functions) to
# executors by value, so workers need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
