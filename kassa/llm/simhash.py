"""Near-duplicate texts by 64-bit SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their hash, so texts that share most shingles differ in few
bits. To find all pairs within ``max_bits``, fingerprints are cut into so few
segments that one of them differs by at most one bit. Each segment is indexed
once per position with that position's bit blanked out: two segments that
differ by one bit agree in the variant that blanks it. An equality join on
the variants finds the candidates and counts their differing bits.

Equal fingerprints are merged first, so copies cost nothing beyond their
fingerprint, and links are only made between different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from kassa.llm.common import keyed, stored, text_bytes, without
from kassa.llm.components import connected_components

BITS = 64
SEED = 42
#: Bytes of a text whose words are held at once.
BLOCK = 1 << 20


def word_blocks(text: bytes, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The words of a text (runs without ASCII white space, A-Z in lower case), some blocks at a time."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end].lower().split()
        start = end


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a text without words."""
    counts, total, kept = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks(text):
        kept += words
        if len(kept) < shingle:
            continue
        hashes = b"".join([xxh64_digest(b" ".join(s), SEED) for s in zip(*(kept[i:] for i in range(shingle)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
        total += len(bits)
        kept = kept[len(kept) - shingle + 1:]
    if not total:
        if not kept:
            return 0
        counts += np.unpackbits(np.frombuffer(xxh64_digest(b" ".join(kept), SEED), np.uint8))
        total = 1
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash fingerprint of a text column as ``bigint``; null and empty texts give 0."""
    @F.arrow_udf(T.LongType())
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64())

    return of_batch(text_bytes(text))


def _index(fingerprints: DataFrame, width: int) -> DataFrame:
    """One row per fingerprint and bit: the bit's segment with that bit blanked out."""
    segment = f"cast(slot div {width} * {width} as int)"
    mask = (1 << width) - 1 if width < BITS else -1
    return (fingerprints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("slot"))
            .withColumn("rest", F.expr(f"shiftrightunsigned(fp & ~shiftleft(1L, slot), {segment}) & {mask}L")))


def _first_slot(diff: Column, width: int) -> Column:
    """The first index row in which two fingerprints agree, given their differing bits."""
    found = F
    for start in range(0, BITS, width):
        part = F.shiftrightunsigned(diff, start)
        part = part.bitwiseAND(F.lit((1 << width) - 1)) if width < BITS else part
        # With one differing bit, that many ones lie below it.
        slot = F.when(part == 0, start).otherwise(start + F.bit_count(part - 1))
        found = found.when(F.bit_count(part) <= 1, slot)
    return found


def close_pairs(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits (1 to 30).

    Each pair appears once: it is taken from the first variant that both share.
    The index has 64 rows per fingerprint, but Spark estimates its size by the
    fingerprints alone and would broadcast it, so a merge join is asked for.
    """
    width = -(-BITS // (max_bits // 2 + 1))
    index = _index(fingerprints.select("fp"), width)
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    diff = F.col("a").bitwiseXOR(F.col("b"))
    same = (left["slot"] == right["slot"]) & (left["rest"] == right["rest"])
    return (left.join(right.hint("merge"), same & (F.col("a") < F.col("b")) & (F.bit_count(diff) <= max_bits)
                      & (left["slot"] == _first_slot(diff, width)))
            .select("a", "b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (bigint) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Ids may
    be of any type that Spark orders. Null ids are never the smallest; a
    component that has no other gets null. Texts without words, null ones
    included, have fingerprint 0 and are linked like any others. Repeated
    rows are returned as often as they occur; other columns are ignored.
    """
    prints = stored(spark, docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("fp")),
                    "fingerprints")
    distinct = stored(spark, prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(spark, close_pairs(distinct, max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that a fingerprint shared by a large part of the documents can be split in the join below.
    members = stored(spark, rooted.join(least, "root").select("fp", "component_id"), "components")
    return prints.join(members, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each component only the row with the smallest id stays.

    Of rows that share this id one stays. All columns are kept.
    """
    rows, key = keyed(spark, docs)
    ids = rows.select(F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col(key)).alias("id"), F.col(text).alias("text"))
    found = near_duplicates(spark, ids, "id", "text", shingle, max_bits)
    return without(rows, key, found.where(F.col("id") != F.col("component_id")).select(F.col(f"id.{key}").alias(key)))
