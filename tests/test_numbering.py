import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kassa.operators.numbering import block_chunk, missing_runs, number_along, number_within_groups, with_slices


def test_chunked_numbering_equals_row_number(spark):
    rng = random.Random(3)
    # Made-up rows: one hot group holding most rows, plus a few small ones.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(5)}", rng.randrange(10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, i int")
    got = number_within_groups(df, ["g"], [F.col("t"), F.col("i")], block_chunk(F.col("t"), 97), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("t", "i")) - 1)
    assert sorted(got.select("g", "i", "n").collect()) == sorted(want.select("g", "i", "n").collect())


def test_missing_runs_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for g in ["a", "b", "c"]:
        present = sorted(rng.sample(range(0, 400), 250))
        rows += [(g, n) for n in present] + [(g, present[0])]  # one repeated number
    rows += [("d", 7), (None, 3), ("e", None)]
    df = spark.createDataFrame(rows, "box string, n bigint")
    got = sorted(tuple(r) for r in missing_runs(df, "box", "n").collect())
    want = []
    for g in ["a", "b", "c", "d"]:
        ns = sorted({n for b, n in rows if b == g and n is not None})
        for lo, hi in zip(ns, ns[1:]):
            if hi - lo > 1:
                want.append((g, lo + 1, hi - 1, hi - lo - 1))
    assert got == sorted(want)


def test_slices_are_even_despite_a_stray_date(spark):
    rng = random.Random(9)
    base = dt.datetime(2021, 6, 20)
    # Made-up documents: one box holds about two thirds of them, all within one day but for one from 1970 and one from 2100.
    rows = [("hot" if rng.random() < 0.66 else f"b{rng.randrange(20)}",
             base + dt.timedelta(seconds=rng.randrange(86_400)), f"id{i}") for i in range(4000)]
    rows += [("hot", dt.datetime(1970, 1, 2), "old"), ("hot", dt.datetime(2100, 1, 1), "new"), (None, base, "x"), ("b1", None, "y")]
    df = spark.createDataFrame(rows, "box string, t timestamp, id string")
    sliced = with_slices(df, ["box"], F.col("t"), "s", target_rows=100)
    sizes = sliced.groupBy("box", "s").count().collect()
    assert max(r["count"] for r in sizes) < 200
    assert len([r for r in sizes if r["box"] == "hot"]) >= 20
    assert len([r for r in sizes if r["box"] == "b2"]) <= 3
    got = number_along(df, ["box"], F.col("t"), [F.col("id")], "n", target_rows=100).where("box is not null")
    want = df.where("box is not null").withColumn("n", F.row_number().over(Window.partitionBy("box").orderBy("t", "id")) - 1)
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_gaps_wider_than_64_bits_do_not_stop_the_job(spark):
    df = spark.createDataFrame([("a", -2**63), ("a", 2**63 - 1), ("b", 2**63 - 3), ("b", 2**63 - 1)], "box string, n bigint")
    assert sorted(map(tuple, missing_runs(df, "box", "n").collect())) == [
        ("a", -2**63 + 1, 2**63 - 2, None), ("b", 2**63 - 2, 2**63 - 2, 1)]


def test_missing_runs_when_every_other_number_is_absent(spark):
    # Made-up sequence: one box with only even numbers, so every island is a single number.
    rows = [("hot", n) for n in range(0, 2000, 2)] + [("calm", n) for n in range(10)]
    df = spark.createDataFrame(rows, "box string, n bigint")
    got = sorted(tuple(r) for r in missing_runs(df, "box", "n", block=50).collect())
    assert got == [("hot", n + 1, n + 1, 1) for n in range(0, 1998, 2)]
