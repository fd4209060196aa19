"""Connected components of a link table, by rounds of hooking and shortcutting over plain joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links(a, b)``.

    Nodes are ``bigint``. Every node points to a smaller or equal node. In each
    round a node, and the node it points to, move to the smallest pointer's
    pointer among its neighbours, and every node then skips one step ahead;
    the number of rounds grows with the logarithm of the longest chain. The
    work is equi-joins and minima that combine before the shuffle, so a huge
    component is never gathered in one task. Each round is stored, so lost
    executors repeat one round at most. No links give an empty table.
    """
    edges = stored(spark, links.select("a", "b").union(links.select(F.col("b"), F.col("a"))), "links")
    pointers = stored(spark, edges.groupBy(F.col("a").alias("node"))
                      .agg(F.least(F.col("node"), F.min("b")).alias("up")), "pointers")
    total = _total(pointers)
    while total is not None:
        ahead = pointers.join(pointers.select(F.col("node").alias("up"), F.col("up").alias("top")), "up")
        near = (edges.join(ahead.select(F.col("node").alias("b"), "top"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("top").alias("low")))
        offers = (ahead.join(near, "node")
                  .select(F.inline(F.array(
                      F.struct("node", F.least("top", "low").alias("up")),
                      F.struct(F.col("up").alias("node"), F.col("low").alias("up"))))))
        pointers = stored(spark, offers.groupBy("node").agg(F.min("up").alias("up")), "pointers")
        before, total = total, _total(pointers)
        if total == before:  # pointers only ever fall, so an equal sum means that none moved
            break
    return pointers.select("node", F.col("up").alias("root"))


def _total(pointers: DataFrame):
    return pointers.agg(F.sum(F.col("up").cast("decimal(38,0)"))).first()[0]
