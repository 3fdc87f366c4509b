"""Reading record logs.

A record log has the columns of Spark's Kafka source: key and value bytes,
topic, partition, offset, timestamp and timestampType.  Stored logs are
parquet folders with those columns; live logs are Kafka topics.  Either way
the schema is fixed here and never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedupe import distinct_records

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The five logs the jobs read, by table name.
TXN_LOG = "txn_log"
LINE_LOG = "line_log"
PREF_LOG = "pref_log"
USER_LOG = "user_log"
PURCHASE_LOG = "purchase_log"
ALL_LOGS = (TXN_LOG, LINE_LOG, PREF_LOG, USER_LOG, PURCHASE_LOG)

POSITION = ["topic", "partition", "offset"]


def log_path(tables_dir: str, name: str) -> str:
    """Location of a stored log: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_log(
    spark: SparkSession,
    path: str,
    *,
    stream: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read a record log as a batch or streaming DataFrame with the fixed schema.

    ``fmt="kafka"`` reads a topic through Spark's Kafka source; ``options``
    then carries ``kafka.bootstrap.servers`` and ``subscribe`` and ``path``
    is ignored.  File formats read ``path`` with :data:`LOG_SCHEMA`.
    """
    options = dict(options or {})
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        df = reader.format("kafka").options(**options).load()
        return df.select(*LOG_COLUMNS)
    return reader.format(fmt).schema(LOG_SCHEMA).options(**options).load(path).select(*LOG_COLUMNS)


def read_table_log(spark: SparkSession, tables_dir: str, name: str, *, stream: bool = False, **options) -> DataFrame:
    """Read the stored log ``name`` from a folder of log tables."""
    return read_log(spark, log_path(tables_dir, name), stream=stream, options=options)


def stream_table_log(spark: SparkSession, tables_dir: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the stored log ``name`` as a stream.

    A log stored as a folder is followed by its own path: files added to it
    are picked up as new batches.  A log stored as one file is read through
    its parent folder, by exactly its name.  ``max_files_per_trigger`` bounds
    the size of each batch.
    """
    path = log_path(tables_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    if files.getFileStatus(place).isDirectory():
        return read_log(spark, path, stream=True, options=options)
    return read_log(spark, tables_dir, stream=True, options=options | {"pathGlobFilter": os.path.basename(path)})


def decoded(df: DataFrame) -> DataFrame:
    """Key and value bytes decoded from UTF-8 to text; nulls stay null."""
    return df.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))


def record_scan(spark: SparkSession, tables_dir: str, names=ALL_LOGS) -> DataFrame:
    """All logs as one table of decoded records, one row per (topic, partition, offset)."""
    logs = [read_table_log(spark, tables_dir, name) for name in names]
    union = logs[0]
    for other in logs[1:]:
        union = union.unionByName(other)
    records = distinct_records(union, POSITION)
    return decoded(records).select("topic", "partition", "offset", "timestamp", "key", "value")
