"""Phrases of two to four words that occur together more often than their parts suggest, per language.

The texts are turned into word numbers once, in blocks with a dictionary of
their own; the dictionaries are joined with the numbers of all words that are
frequent enough to be part of a phrase. A block keeps its numbers in as few
bytes as they need, mostly two or three. Phrases are then packed word numbers.
Each task counts those of its blocks in counting quotient filters, one for
each range of quotients, and each range is merged in a task of its own.

Pairs of words are counted first. Longer phrases are counted only where all
their pairs are frequent: a phrase can't occur more often than its parts. The
frequent pairs are known to all tasks as a bitmap of fixed size. A bit may
stand for several pairs, which costs time but changes no result.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm import quotients as qf
from kassa.llm.common import stored
from kassa.operators.numbering import number_within_groups

#: A mark that ends a piece of text, or a word. Words lie between spaces and tabs.
MARK_OR_WORD = re.compile(rb"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
MARKS = b".,;:!?\n\v\f\r"
#: Words per block of texts, and entries per merged filter.
BLOCK, SHARD = 1 << 21, 1 << 21
#: Bits of the bitmap of frequent pairs (8 MB), and of one stored piece of it.
CELLS, CELL_PIECE = 1 << 26, 1 << 15

FILTER = "runs binary, left binary, right binary, n binary, quotient int"
WORDS = ["w1", "w2", "w3", "w4"]


class Block:
    """Texts of one language as numbers of a dictionary of their own; 0 stands between pieces."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(itertools.count(1).__next__, {bytes([m]): 0 for m in MARKS})
        self.texts: list[np.ndarray] = []

    def add(self, text: str) -> int:
        found = MARK_OR_WORD.findall(text.encode().lower())
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, found), "<u4", len(found)))
        self.texts.append(np.zeros(1, "<u4"))
        return len(found)

    def row(self) -> dict:
        tokens = np.concatenate(self.texts)
        return {"words": [w.decode() for w, i in self.numbers.items() if i], "tokens": qf.packed(tokens),
                "counts": np.bincount(tokens, minlength=len(self.numbers) - len(MARKS) + 1)[1:].tolist()}


def word_blocks(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """Blocks of texts per language, with their distinct words and how often each occurs in the block."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("tokens", pa.binary()), ("counts", pa.list_(pa.int64()))])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = defaultdict(Block), 0
        for batch in batches:
            for language, content in zip(*batch.columns):  # one text at a time becomes a string
                size += blocks[language.as_py()].add(content.as_py())
                if size > BLOCK:
                    yield from (pa.RecordBatch.from_pylist([{"lang": k, **b.row()}], schema) for k, b in blocks.items())
                    blocks, size = defaultdict(Block), 0
        yield from (pa.RecordBatch.from_pylist([{"lang": k, **b.row()}], schema) for k, b in blocks.items())

    return (docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInArrow(of_task, "lang string, words array<string>, tokens binary, counts array<bigint>"))


def numbered_texts(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The blocks' ``tokens`` as word numbers of the vocabulary; 0 for words that are not in it."""
    entries = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    known = (entries.join(vocabulary, ["lang", "word"]).groupBy("block")
             .agg(F.collect_list(F.struct(F.col("place"), F.col("id"))).alias("known")))

    @F.arrow_udf("binary")
    def translated(tokens: pa.Array, places: pa.Array, ids: pa.Array) -> pa.Array:
        out = []
        for t, p, i in zip(tokens, places, ids):
            local = qf.unpacked(t.as_py())
            table = np.zeros(int(local.max(initial=0)) + 1, "<u4")
            table[p.values.to_numpy() + 1] = i.values.to_numpy()
            out.append(qf.packed(table[local]))
        return pa.array(out, pa.binary())

    return blocks.select("block", "tokens").join(known, "block").select(translated("tokens", "known.place", "known.id").alias("tokens"))


def _cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The place of permuted pairs in the bitmap."""
    return (left * qf.ODD ^ right) % np.uint64(CELLS)


def _pairs(ids: np.ndarray, bits: int, frequent: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    yield ids[places], ids[places + 1]


def _longer(ids: np.ndarray, bits: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of three and then of four words whose pairs all have a bit in the bitmap; two words packed in each half."""
    cells = _cells(*qf.permuted(ids[:-1], ids[1:], bits // 2))
    usual = (ids[:-1] > 0) & (ids[1:] > 0) & (frequent[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 > 0)
    three = np.flatnonzero(usual[:-1] & usual[1:])
    four = three[:-1][np.diff(three) == 1]
    del cells, usual
    pair = ids[:-1] << np.uint64(bits // 2) | ids[1:]
    yield pair[three], ids[three + 2] << np.uint64(bits // 2)
    yield pair[four], pair[four + 2]


def phrase_counts(texts: DataFrame, find, bits: int, shard_bits: int, min_count: int, frequent=None) -> DataFrame:
    """``left``, ``right`` (halves of ``bits`` each), ``n`` and ``cell`` of all phrases that occur at least ``min_count`` times.

    ``find`` takes a block's word numbers, ``bits`` and the bitmap of frequent pairs, and yields the phrases in it, in
    parts without common phrases. Each part is counted and written before the next is made.
    """
    low = np.uint64(bits - shard_bits)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        for batch in batches:
            for tokens in batch.column(0):
                for found in find(qf.unpacked(tokens.as_py()), bits, bitmap):
                    left, right, n = qf.counted(*qf.permuted(*found, bits))
                    shards = (left >> low).astype(np.int64) if shard_bits else np.zeros(len(left), np.int64)
                    bounds = np.searchsorted(shards, np.arange((1 << shard_bits) + 1))
                    local = left & ((np.uint64(1) << low) - np.uint64(1)) if shard_bits else left
                    rows = [{"shard": s, **qf.written(local[a:b], right[a:b], n[a:b], int(low))}
                            for s, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int64()), ("runs", pa.binary()), ("left", pa.binary()),
                                                                          ("right", pa.binary()), ("n", pa.binary()), ("quotient", pa.int32())]))

    def of_shard(key: tuple, table: pa.Table) -> pa.Table:
        left, right, n = qf.merged(table.to_pylist(), int(low))
        kept = n >= min_count
        left, right = left[kept] | np.uint64(key[0].as_py()) << low if shard_bits else left[kept], right[kept]
        cells = _cells(left, right)
        left, right = qf.restored(left, right, bits)
        return pa.table({"left": left.view(np.int64), "right": right.view(np.int64), "n": n[kept].astype(np.int64), "cell": cells.astype(np.int64)})

    return texts.mapInArrow(of_task, f"shard bigint, {FILTER}").groupBy("shard").applyInArrow(
        of_shard, "left bigint, right bigint, n bigint, cell bigint")


def frequent_pairs(pairs: DataFrame) -> bytes:
    """The bitmap of the pairs' cells; its size doesn't depend on their number."""
    pieces = (pairs.groupBy(F.floor(F.col("cell") / CELL_PIECE).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("cell") % CELL_PIECE).alias("bits")))
    bitmap = np.zeros((CELLS // CELL_PIECE, CELL_PIECE // 8), np.uint8)
    # At most 2,048 rows of 4 KB.
    for row in pieces.collect():
        bitmap[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.tobytes()


def _part(first: int, last: int) -> list[Column]:
    """Words ``first`` to ``last`` (from 1) of a phrase, moved to the front; 0 where it has none."""
    words = [F.col(w) for w in WORDS[first - 1:last]]
    return words + [F.lit(0).cast("bigint")] * (4 - len(words))


def scored(phrases: DataFrame, all_phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Adds ``l``, ``r`` and ``score`` of each phrase's lowest-scoring cut.

    The score of a cut is 2,000,000 times the phrase's count over the sum of its
    parts' counts, rounded down. Parts of a frequent phrase are frequent, so their counts are known.
    """
    single = vocabulary.select(F.col("id").alias("w1"), *[F.lit(0).cast("bigint").alias(w) for w in WORDS[1:]], "n")
    known = single.unionByName(all_phrases.where(F.col("w4") == 0))
    size = F.when(F.col("w3") == 0, 2).when(F.col("w4") == 0, 3).otherwise(4)
    named = lambda part, name: F.struct(*[c.alias(w) for c, w in zip(part, WORDS)]).alias(name)
    cuts = phrases.select("*", F.inline(F.slice(F.array(*[
        F.struct(F.lit(k).alias("k"), named(_part(1, k), "first"), named(_part(k + 1, 4), "rest")) for k in (1, 2, 3)]), 1, size - 1)))
    count_of = lambda name, out: known.select(*[F.col(w).alias(f"{out}{i}") for i, w in enumerate(WORDS)], F.col("n").alias(out))
    for name, out in (("first", "l"), ("rest", "r")):
        same = [F.col(f"{name}.{w}") == F.col(f"{out}{i}") for i, w in enumerate(WORDS)]
        cuts = cuts.join(count_of(name, out), same)
    # Whole-number division; decimals hold products beyond 64 bits.
    score = F.expr("CAST(n AS DECIMAL(20,0)) * 2000000BD div (CAST(l AS DECIMAL(20,0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cuts.groupBy(*WORDS, "n").agg(best).select(*WORDS, "n", "best.l", "best.r", "best.score")


def not_absorbed(phrases: DataFrame, all_phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without a longer one around them that occurs at least ``percent`` as often.

    It is enough to look one word further: what lies between a phrase and a longer one is at least as frequent as the longer one.
    """
    longer = all_phrases.where(F.col("w3") > 0)
    size = F.when(F.col("w4") == 0, 3).otherwise(4)
    shorter = lambda part: F.struct(*[c.alias(w) for c, w in zip(part, WORDS)])
    front = F.when(size == 3, shorter(_part(1, 2))).otherwise(shorter(_part(1, 3)))
    inside = (longer.select("n", F.inline(F.array(front, shorter(_part(2, 4))))).groupBy(*WORDS)
              .agg(F.max("n").alias("around")))
    much = F.col("around").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * percent
    return phrases.join(inside, WORDS, "left").where(F.coalesce(~much, F.lit(True))).drop("around")


def collocations(spark: SparkSession, docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30,
                 absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A to Z) and lie between spaces and tabs; phrases don't reach across ``.,;:!?`` or line
    breaks. ``a`` is how often the phrase occurs, ``l`` and ``r`` its two parts' counts and ``n`` the number of words of the
    language. Phrases that occur fewer than ``min_count`` times are left out, as are those that mostly stand inside one
    longer phrase. Equal scores are ordered by ``a``, then by the phrase itself.

    A null text is empty, and texts without a language count as ``und``. Repeated rows count as often as they occur.
    An empty table gives an empty result.
    """
    found = word_blocks(docs, lang, text).withColumn("block", F.monotonically_increasing_id())
    blocks = stored(spark, found, "word-blocks")
    words = stored(spark, blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("word"))
                   .agg(F.sum("counts").alias("n")), "words")
    frequent, everything = words.where(F.col("n") >= min_count), F.lit(1).alias("one")
    size = frequent.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).first()
    order = F.xxhash64("lang", "word")
    numbered = number_within_groups(frequent.select("*", everything), ["one"], [order, F.col("lang"), F.col("word")],
                                    F.floor(order / 2.0 ** 64 * (1 + size["words"] // 1_000_000)), "id")
    vocabulary = stored(spark, numbered.select((F.col("id") + 1).alias("id"), "lang", "word", "n"), "vocabulary")

    bits = max(16, int(size["words"]).bit_length())
    shard_bits = min(15, (int(size["n"] or 0) // SHARD).bit_length())
    texts = stored(spark, numbered_texts(blocks, vocabulary), "numbered-texts")
    pairs = stored(spark, phrase_counts(texts, _pairs, bits, shard_bits, min_count), "pairs")
    bitmap = spark.sparkContext.broadcast(frequent_pairs(pairs))
    longer = phrase_counts(texts, _longer, 2 * bits, shard_bits, min_count, bitmap)
    low = lambda c: F.col(c).bitwiseAND(F.lit((1 << bits) - 1))
    high = lambda c: F.shiftrightunsigned(F.col(c), bits)
    none = F.lit(0).cast("bigint")
    phrases = stored(spark, pairs.select(F.col("left").alias("w1"), F.col("right").alias("w2"), none.alias("w3"), none.alias("w4"), "n").union(
        longer.select(high("left"), low("left"), high("right"), low("right"), "n")), "phrases")

    kept = scored(not_absorbed(phrases, phrases, absorbed_percent), phrases, vocabulary)
    kept = kept.join(vocabulary.select(F.col("id").alias("w1"), "lang"), "w1")
    # Phrases that tie for the last places stay until their words are known.
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    kept = stored(spark, kept.withColumn("place", F.rank().over(first)).where(F.col("place") <= top), "strongest")
    spelled = (kept.select(*WORDS, F.posexplode(F.array(*WORDS)).alias("at", "id")).join(vocabulary.select("id", "word"), "id")
               .groupBy(*WORDS).agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select(*WORDS, F.array_join("words.word", " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    last = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return (kept.drop("place").join(spelled, WORDS).withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                                         F.col("total").alias("n"), "score"))
