"""Keeping a stored table up to date from new rows, without a table format that has MERGE.

The merged result is computed, checkpointed into ``spark.checkpoint.dir`` to
cut its lineage to the stored files, and then written over them. A rerun with
the same input writes the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.schemas import BOX_FIELDS
from kassa.session import checkpoint_root


def replace_stored(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Write ``merged`` over the table at ``path``, even when it was computed from that table."""
    checkpoint_root(spark)
    merged.checkpoint(eager=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_box_register(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest feed attributes of each box into the register.

    New boxes are inserted with currency AZN and source ``feed``; a known box
    whose attributes changed takes the feed's values and becomes ``updated``;
    other rows keep their values and source (``register`` for the original
    rows), so merging the same feed twice changes nothing.
    """
    attrs = BOX_FIELDS[1:]
    if "source" not in stored.columns:
        stored = stored.withColumn("source", F.lit("register"))
    s = stored.select("cashBoxTaxNumber", *[F.col(a).alias(f"s_{a}") for a in attrs],
                      F.col("currency").alias("s_currency"), F.col("source").alias("s_source"),
                      F.lit(True).alias("in_register"))
    f = latest.select("cashBoxTaxNumber", *[F.col(a).alias(f"f_{a}") for a in attrs], F.lit(True).alias("in_feed"))
    j = s.join(f, "cashBoxTaxNumber", "full")
    in_feed, in_reg = F.col("in_feed").isNotNull(), F.col("in_register").isNotNull()
    changed = reduce(lambda a, b: a | b, [~F.col(f"s_{a}").eqNullSafe(F.col(f"f_{a}")) for a in attrs])
    source = (F.when(~in_feed, F.col("s_source")).when(~in_reg, F.lit("feed"))
              .when(changed, F.lit("updated")).otherwise(F.col("s_source")))
    return j.select(
        "cashBoxTaxNumber",
        *[F.when(in_feed, F.col(f"f_{a}")).otherwise(F.col(f"s_{a}")).alias(a) for a in attrs],
        F.when(in_reg, F.col("s_currency")).otherwise(F.lit("AZN")).alias("currency"),
        source.alias("source"),
    )
