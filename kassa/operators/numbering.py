"""Numbering rows within a group without sending a whole group to one task.

A plain ``row_number() over (partition by group order by ...)`` sorts every
row of a group in a single task; one busy cash box would then hold up the
job. Here each group is cut into chunks by an expression that rises with the
sort order (a slice of the document time, a block of numbers). Rows are
numbered within their chunk, and the chunk's offset is the count of the
group's rows in earlier chunks, taken from a per-chunk count table. Only
that count table is windowed per group, and it has one row per chunk.

:func:`number_along` finds the slices itself, from quantiles of each large group's own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_within_groups(df: DataFrame, group: list[str], order: list[Column], chunk: Column,
                         out: str) -> DataFrame:
    """Add ``out``: 0 for each group's first row in ``order``, rising by one per row.

    ``chunk`` must never decrease along ``order`` within a group; ``order``
    must be a total order within the group (ties are broken arbitrarily).

    Rows are shuffled once, by (group, chunk). Chunks are counted in a second
    pass over the group and chunk columns only, combined before the shuffle;
    give a stored table where ``df`` is expensive to compute. The count table
    (one row per chunk) is windowed per group and joined back.
    """
    rows = df.withColumn("_chunk", chunk)
    numbered = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(*order)) - 1)
    counts = rows.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (numbered.join(offsets, [*group, "_chunk"])
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_before", "_local"))


def with_slices(df: DataFrame, group: list[str], key: Column, out: str, target_rows: int) -> DataFrame:
    """Add ``out``: slices of ``key`` that rise with it and hold about ``target_rows`` rows of a group each.

    Groups of more rows are cut at approximate quantiles of their own keys, so
    a few rows far from the others don't change the size of a slice. The
    quantile summaries are merged from those of each task, with an error below
    a quarter of a slice. Rows with equal keys stay together. ``key`` is a number or a timestamp.
    """
    numeric = F.unix_micros(key) if isinstance(df.select(key).schema[0].dataType, T.TimestampType) else key
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    slices = -(-(sizes.agg(F.max("_rows")).first()[0] or 0) // target_rows)
    if slices <= 1:
        return df.withColumn(out, F.lit(0))
    # Borders come in blocks, so that a row is compared with two short lists instead of all borders.
    block = int(slices ** 0.5) + 1
    quantiles = F.percentile_approx(numeric, [i / slices for i in range(1, slices)], max(10_000, 4 * slices))
    borders = (df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), quantiles.alias("_all")).where(F.col("_rows") > target_rows)
               .select(*[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)],
                       F.transform(F.sequence(F.lit(0), F.lit((slices - 2) // block)),
                                   lambda b: F.slice("_all", b * block + 1, F.lit(block))).alias("_borders"),
                       F.ceil(F.col("_rows") / target_rows).alias("_wanted")))
    same = [F.col(g).eqNullSafe(F.col(f"_group{i}")) for i, g in enumerate(group)]
    before = F.size(F.filter("_borders", lambda b: b[0] < numeric))
    inside = F.size(F.filter(F.get("_borders", before - 1), lambda b: b < numeric))
    place = F.when(before > 0, (before - 1) * block + inside).otherwise(0)
    # Smaller groups join neighbouring slices, so theirs are as large as the others'.
    return (df.join(borders, same, "left").withColumn(out, F.coalesce(F.floor(place * F.col("_wanted") / slices), F.lit(0)))
            .select(*df.columns, out))


def number_along(df: DataFrame, group: list[str], key: Column, order: list[Column], out: str,
                 target_rows: int = 1_000_000) -> DataFrame:
    """Add ``out`` as :func:`number_within_groups` does, for rows ordered by ``key`` first and then by ``order``."""
    sliced = with_slices(df, group, key, "_slice", target_rows)
    return number_within_groups(sliced, group, [key, *order], F.col("_slice"), out).drop("_slice")


def block_chunk(n: Column, size: int = 1 << 16) -> Column:
    """Chunk by blocks of ``size`` consecutive integers."""
    return F.floor(n / F.lit(size))


def missing_runs(df: DataFrame, group: str, number: str, block: int = 1 << 16) -> DataFrame:
    """Maximal runs of absent integers between each group's smallest and largest ``number``.

    Numbers are cut into blocks of ``block`` consecutive integers. Inside a block each
    number is compared with the one that follows; between blocks the last
    number is compared with the next block's first. Only one row per block is
    gathered per group. Both parts read the same shuffled numbers, so the
    input is computed once.
    """
    present = df.select(group, F.col(number).cast("bigint").alias("_n")).where(
        F.col(group).isNotNull() & F.col("_n").isNotNull()).distinct().withColumn("_block", block_chunk(F.col("_n"), block))
    inside = present.select(group, "_n", F.lead("_n").over(Window.partitionBy(group, "_block").orderBy("_n")).alias("_next"))
    edges = present.groupBy(group, "_block").agg(F.min("_n").alias("_first"), F.max("_n").alias("_n"))
    between = edges.select(group, "_n", F.lead("_first").over(Window.partitionBy(group).orderBy("_block")).alias("_next"))
    # Only numbers that lie more than 64 bits apart have no count.
    return (inside.union(between).where(F.col("_next") - 1 > F.col("_n"))
            .select(group, (F.col("_n") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
                    F.expr("try_subtract(_next - 1, _n)").alias("missing")))
