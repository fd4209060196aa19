"""Jobs over CSV files: best sellers to a topic, and the staged film files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources.csv import genre_stats, read_bestsellers, read_staged_csv, rows_as_json
from kassa.sources.topic import publish, to_topic_records

BOOKS_TOPIC = "books"


def csv_to_topic(spark: SparkSession, csv_path: str, topic_path: str | None = None,
                 servers: str | None = None, partitions: int = 3) -> DataFrame:
    """Publish each row of the best-seller CSV as a JSON message on topic ``books``.

    Offline, the records go to a Parquet topic at ``topic_path`` with the
    partition chosen by a hash of the message; the returned frame holds
    ``partition, value`` of every message sent.
    """
    messages = rows_as_json(read_bestsellers(spark, csv_path))
    records = to_topic_records(messages, F.col("value"), BOOKS_TOPIC).withColumn(
        "partition", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int"))
    if servers or topic_path:
        publish(records, servers=servers, path=topic_path)
    return records.select("partition", "value")


def staged_csv_scan(spark: SparkSession, stage_root: str) -> DataFrame:
    """Finished staged film files as typed rows with their stage date."""
    return read_staged_csv(spark, stage_root)


def film_genre_stats(spark: SparkSession, stage_root: str) -> DataFrame:
    """Film count, mean score and total gross per genre over the finished staged files."""
    return genre_stats(read_staged_csv(spark, stage_root))
