"""Anomalous-traffic detection for JSON security logs on Apache Spark.

The library turns raw application logs into per-client window features,
scores them with a k-means detector and forwards unusual windows as alerts.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs on batch tables and on
Structured Streaming inputs.

Sub-packages:

* ``functions`` - column builders: strict JSON decoding, event time, text rules.
* ``sources``   - readers and writers for log files, topics, labels and alerts.
* ``operators`` - window features, label alignment, detector scoring, training,
  metrics and alert payloads.
* ``streaming`` - live scoring jobs, micro-batch sinks and the alert table.
* ``plans``     - named end-to-end jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
