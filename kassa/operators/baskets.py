"""Items bought together: frequent pairs of item codes over receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(baskets: DataFrame, min_receipts: int, items: str = "items") -> DataFrame:
    """Unordered pairs of items found together in at least ``min_receipts`` baskets.

    ``baskets`` has one row per receipt with an array of distinct items.
    Spark's parallel FP-growth counts frequent items first and grows itemsets
    from conditional trees per item group, so no basket spells out all of its
    pairs. Returns ``item_a < item_b``, ``receipts`` and ``support`` (the
    share of all baskets).
    """
    from pyspark.ml.fpm import FPGrowth

    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "item_a string, item_b string, receipts bigint, support double")
    model = FPGrowth(itemsCol=items, minSupport=(min_receipts - 0.5) / n, minConfidence=1.0).fit(baskets)
    pairs = model.freqItemsets.where(F.size("items") == 2)
    return (pairs.select(F.array_min("items").alias("item_a"), F.array_max("items").alias("item_b"),
                         F.col("freq").cast("bigint").alias("receipts"))
            .where(F.col("receipts") >= min_receipts)
            .withColumn("support", F.col("receipts") / F.lit(float(n))))
