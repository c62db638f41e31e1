"""sensorlake: Spark-native analytics for device telemetry.

Readings arrive as JSON messages on a topic (or as a stored archive of typed
rows).  The library decodes them, looks up each reading's device-type name,
and summarises every UTC event-time window per type name with the mean
temperature and the exact median humidity.  The same DataFrame transforms run
over batch tables and Structured Streaming sources.  It also maintains the
device-type dimension and generates reproducible synthetic readings.

Sub-packages:

* ``functions``  column expressions (parsing, labels, rounding, JSON numbers)
* ``sources``    table readers, payload decoding, topic/JDBC connectors
* ``operators``  enrichment, window summaries, dimension maintenance, sampling
* ``plans``      batch jobs composed from the operators
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
