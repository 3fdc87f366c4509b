"""Keyed record-log analytics on Spark.

The package turns stored or live record logs (key and value bytes with a
topic, partition, offset and timestamp, as a log consumer receives them) into
word counts, account balances, counts over upserted tables and purchases
enriched with the user profile that was current when they arrived.

Layout:

* ``sources``   -- reading logs with a fixed schema, writing keyed records.
* ``functions`` -- column expressions: tokens, strict JSON fields, times, codecs.
* ``operators`` -- DataFrame operators: ordered running aggregates that stay
  parallel on hot keys, log time, changelog reduction, as-of joins, upserts.
* ``plans``     -- the batch jobs, one function per job taking
  ``(spark, tables_dir)``.
* ``streaming`` -- the same jobs as Structured Streaming queries with
  checkpointed state and idempotent sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
