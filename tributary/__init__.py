"""tributary: Spark-native ingest of person profiles.

An HTTP API returns nested person profiles; a producer flattens each one to
nine fields and publishes it as JSON to a topic; a stream decodes the topic
into typed rows and writes them to append-only or keyed tables.  Every step is
a DataFrame function, so the same logic runs as a batch job over landed data
or as a Structured Streaming query over the live topic.

Sub-packages:

* ``functions`` -- column expressions (record formatting, JSON codec, text rules)
* ``sources``   -- table, topic and HTTP readers
* ``sinks``     -- topic, table and keyed-table writers
* ``operators`` -- reusable DataFrame transformations (upsert, history, sketches...)
* ``plans``     -- the named jobs and reports, each ``(spark, folder) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs and their bounded-run helpers
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's Python helpers (pandas UDFs, per-partition
    # functions) to executors by value, so workers do not need the package
    # installed or on their path.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
