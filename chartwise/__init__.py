"""chartwise: Spark-native cohorts, hourly panels and evaluated predictions.

The library turns irregular, timestamped observations (intensive-care charts,
daily station weather) into labelled cohorts, regular time-series panels,
supervised samples and evaluated models. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.

Sub-packages:

* ``sources``   – table readers with schema checks, table and CSV sinks
* ``functions`` – column expressions (time buckets, elapsed time, patterns)
* ``operators`` – reusable relational and time-series operators
* ``plans``     – the clinical and weather jobs composed from the operators
* ``streaming`` – incremental hourly vitals over a stream of chart readings
"""

__version__ = "0.1.0"
