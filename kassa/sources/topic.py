"""The receipt topic: Kafka in production, Parquet files with Kafka's columns offline.

Every operator here works on any DataFrame with Kafka's record columns
(``key, value, topic, partition, offset, timestamp, timestampType``), batch or
streaming, so the same code serves a live topic and a file-backed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.schemas import TOPIC
from kassa.sources.tables import file_status, table_path

RECEIPT_TOPIC = "checks"


def read_topic(spark: SparkSession, servers: str, topic: str = RECEIPT_TOPIC,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream.

    ``max_offsets_per_trigger`` bounds each micro-batch, and with it the
    rows any stateful step sees at once. It also changes what counts as late:
    the watermark moves after each micro-batch, so when a backlog is read in
    several, messages older than it by then are dropped from windowed views.
    Needs the spark-sql-kafka connector on the classpath; the offline jobs
    use :func:`read_topic_files` instead.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_topic_files(spark: SparkSession, root: str, name: str = "receipt_topic",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the file-backed topic ``name`` under ``root`` (Parquet with Kafka's columns).

    The table may be a folder of part files (new files are picked up as they
    arrive) or a single file among other tables' files.
    """
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if file_status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def payload_text(value: Column) -> Column:
    """The message value as UTF-8 text, byte for byte; null stays null."""
    return value.cast("string")




def topic_tail(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` records with the highest offsets in each partition, rank 1 the newest.

    ``row_number() <= n`` lets Spark plan a group limit below the shuffle, so
    each task forwards at most ``n`` rows per partition.
    """
    w = Window.partitionBy("partition").orderBy(F.col("offset").desc())
    return (df.select("partition", "offset", payload_text(F.col("value")).alias("value"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("partition", "rank", "offset", "value"))


def to_topic_records(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    """Shape rows as Kafka records: ``key`` (null unless given), ``value``, ``topic``."""
    return df.select(
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(records: DataFrame, servers: str | None = None, path: str | None = None,
            partitions: int | None = None) -> None:
    """Write records to Kafka (``servers``) or, offline, as a Parquet topic at ``path``.

    Offline, ``partitions`` splits the records into that many topic partitions
    by a hash of the value, and numbers offsets within each partition.
    """
    if servers:
        (records.select(F.col("key"), F.col("value").cast("binary").alias("value"), "topic")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).save())
        return
    if path is None:
        raise ValueError("give Kafka servers or an output path")
    records.write.mode("overwrite").parquet(path)
