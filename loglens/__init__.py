"""loglens: service-log monitoring and analytics on Spark.

The library turns landed JSON-lines service logs into an event archive,
per-minute service metrics, error-spike alerts, batch reports and
clustering-based anomaly lists.  Every operator is a function from
DataFrame to DataFrame built from Spark SQL expressions, so the same code
serves batch tables and Structured Streaming sources.

Packages:

* ``loglens.functions`` - column expressions (time parsing, error flag,
  half-up rounded measures).
* ``loglens.operators`` - enrichment, summaries, window metrics, alerts,
  exact quantiles, the micro-batch replay model and k-means anomalies.
* ``loglens.sources`` - JSON-lines decoding, landing-directory export,
  the partitioned event archive, report snapshots and tolerant loads.
* ``loglens.streaming`` - the monitor: archive, live metrics and alerts
  as checkpointed streaming queries.
* ``loglens.plans`` - end-to-end jobs and table-directory entry points.
"""

__version__ = "0.1.0"
