"""Landing raw topic payloads in the staging layout the batch layer reads.

Every message with a value is written untouched as one JSON line (line
breaks inside a pretty-printed payload become single spaces) under
``year=/month=/day=`` folders of its arrival date, invalid payloads and
resent messages included. A second sink on the same stream keeps a manifest
for audits: each message's partition, offset, folder and the digest of its
line, which finds the line in the archive without storing it again. Both sinks
are checkpointed, so a restart archives no message twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.dates import staging_parts, utc_date
from kassa.sources.topic import payload_text
from kassa.streaming.speed import triggered


def one_line(text: Column) -> Column:
    """The text with each line break (CRLF, CR or LF) replaced by one space."""
    return F.regexp_replace(text, r"\r\n|\r|\n", " ")


def archive_rows(topic: DataFrame) -> DataFrame:
    """``partition, offset, line, year, month, day`` for every message with a value."""
    arrival = utc_date(F.col("timestamp"))
    return (topic.where(F.col("value").isNotNull())
            .select("partition", "offset", one_line(payload_text(F.col("value"))).alias("line"),
                    *staging_parts(arrival)))


def line_digest(line: Column) -> Column:
    return F.unhex(F.sha2(line, 256))


def archived_messages(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archived ``lines`` (``line, year, month, day``) with the partition and offset that the manifest has for them.

    A line that was sent several times comes once for each message; a message whose line is missing from the archive is left out.
    """
    folder = ["year", "month", "day"]
    found = lines.select("line", *folder).distinct().withColumn("digest", line_digest(F.col("line")))
    return manifest.join(found, [*folder, "digest"]).select("partition", "offset", "line", *folder)


def archive_raw(topic: DataFrame, root: str, checkpoint: str, manifest_root: str | None = None,
                trigger: str | None = "1 minute") -> list[StreamingQuery]:
    """Start the archive (text files) and, if asked, its manifest (Parquet)."""
    rows = archive_rows(topic)

    text = (rows.select("line", "year", "month", "day").writeStream.format("text")
            .option("checkpointLocation", f"{checkpoint}/text").partitionBy("year", "month", "day"))
    queries = [triggered(text, trigger).start(root)]
    if manifest_root:
        manifest = (rows.withColumn("digest", line_digest(F.col("line"))).drop("line").writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/manifest")
                    .partitionBy("year", "month", "day"))
        queries.append(triggered(manifest, trigger).start(manifest_root))
    return queries
