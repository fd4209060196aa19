"""Byte-level BPE token ids of texts, and texts from ids.

Texts of up to ``chunk`` characters are one piece and are encoded where they
are read. Longer ones are cut into overlapping chunks that are pre-tokenised
in parallel. A chunk may start in the middle of a pre-token, so its first
boundaries can be wrong; but once two neighbouring chunks agree on a
boundary, both go on alike, because the split pattern only looks ahead. The
text is cut at the first boundary that both agree on, the pieces between the
cuts are encoded in parallel, and their ids are joined in order. The result
is that of encoding the text at once.

Ids are kept as bytes (little-endian, 32 bits each), half the size of an
array column and ready for hashing; :func:`as_array` makes them numbers.
"""

from __future__ import annotations

import base64
import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, then runs of letters, of digits and of other characters, each with one space before it, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens end wherever a run of letters or digits ends, and before white space; any two chunks agree on that.
SURE = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)")
#: White space of this length is encoded apart, since the library's pattern engine gives up on very long runs.
LONG_SPACE = regex.compile(r"\s{100000,}")
#: Characters that must follow a chunk's last cut, so that the chunk's own end can't affect it.
MARGIN = 8


@functools.cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content (lines of base64 token and rank); built once per Python worker."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs},
                             special_tokens={})


@functools.cache
def unsure_characters() -> re.Pattern:
    """Characters on which libraries may disagree whether they are letters, as their Unicode tables differ in age.

    These are the ones unknown to this Python and all beyond U+FFFF, where most new ones are added.
    """
    unknown = "".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c) == "Cn")
    return re.compile(f"[{re.escape(unknown)}\U00010000-\U0010FFFF]")


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids without special tokens, for white space of any length too.

    The pattern makes one pre-token of a run of white space, without its last character if something follows.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def is_sure(text: str, end: int) -> bool:
    """Whether a pre-token ends at ``end`` whatever comes before or after, for every library."""
    return bool(SURE.match(text, end - 1)) and not unsure_characters().search(text, end - 1, end + 1)


def chunks_of(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of overlapping chunks, with the end of the overlap before and the start of the one after.

    An overlap is moved on until it holds a sure boundary; a text without any stays in one chunk.
    """
    start, head_end = 0, 0
    while True:
        found = (m.end() for m in SURE.finditer(text, start + chunk + overlap))
        agreed = next((end for end in found if is_sure(text, end)), len(text))
        if agreed + MARGIN >= len(text):
            yield start, len(text), head_end, len(text)
            return
        end, following = agreed + MARGIN, agreed - overlap
        yield start, end, head_end, following
        start, head_end = following, end


def boundaries(part: str, head_end: int, tail_start: int) -> tuple[list[int], list[int]]:
    """Places within a chunk's two overlaps where it ends a pre-token for sure."""
    head, tail = [], []
    for m in regex.finditer(SPLIT, part):
        end = m.end()
        if end > len(part) - MARGIN:
            break
        if (end < head_end or end > tail_start) and is_sure(part, end):
            (head if end < head_end else tail).append(end)
    return head, tail


class BytePairs:
    """Encodes and decodes text columns by the ranks in the file ``path``, read once on the driver (about 1 MB)."""

    def __init__(self, spark: SparkSession, path: str, chunk: int = 1 << 16, overlap: int = 256):
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())
        self.chunk, self.overlap = chunk, overlap

    def _encoded(self, text: Column, id_bytes: int) -> Column:
        ranks, kind = self.ranks, f"<u{id_bytes}"

        @F.arrow_udf(T.BinaryType())
        def of_batch(texts: pa.Array) -> pa.Array:
            by_rank = encoding(ranks.value)
            return pa.array([np.array(token_ids(by_rank, t.as_py()), kind).tobytes() for t in texts], pa.binary())

        return of_batch(text)

    def decode(self, ids: Column, id_bytes: int = 4) -> Column:
        """The bytes of ids as :meth:`encode` returns them; null for null."""
        ranks, kind = self.ranks, f"<u{id_bytes}"

        @F.arrow_udf(T.BinaryType())
        def of_batch(rows: pa.Array) -> pa.Array:
            decode = encoding(ranks.value).decode_bytes
            return pa.array([None if r is None else decode(np.frombuffer(r, kind).tolist()) for r in rows.to_pylist()],
                            pa.binary())

        return of_batch(ids)

    def encode(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bytes: int = 4) -> DataFrame:
        """``id`` and ``ids`` (bytes: little-endian token ids in order, 32 bits each) of every document.

        With ``id_bytes=2`` ids take 16 bits each; a text with an id beyond that is an error.

        Null and empty texts have no tokens. Ids may be null or repeat; every row is encoded by itself.
        """
        rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        short = rows.where(F.char_length("text") <= self.chunk).select("id", self._encoded(F.col("text"), id_bytes).alias("ids"))
        return short.union(self._encode_long(rows.where(F.char_length("text") > self.chunk), id_bytes))

    def _encode_long(self, rows: DataFrame, id_bytes: int) -> DataFrame:
        chunk, overlap = self.chunk, self.overlap

        @F.arrow_udf("array<struct<start:bigint,part:string,head_end:bigint,tail_start:bigint>>")
        def cut(texts: pa.Array) -> pa.Array:
            return pa.array([[{"start": a, "part": t[a:b], "head_end": h, "tail_start": f}
                              for a, b, h, f in chunks_of(t, chunk, overlap)] for t in texts.to_pylist()],
                            pa.list_(pa.struct([("start", pa.int64()), ("part", pa.string()), ("head_end", pa.int64()),
                                                ("tail_start", pa.int64())])))

        @F.arrow_udf("head array<bigint>, tail array<bigint>")
        def candidates(starts: pa.Array, parts: pa.Array, heads: pa.Array, tails: pa.Array) -> pa.Array:
            out = []
            for start, part, head_end, tail_start in zip(*(x.to_pylist() for x in (starts, parts, heads, tails))):
                found = boundaries(part, head_end - start, tail_start - start)
                out.append(dict(zip(("head", "tail"), ([start + end for end in ends] for ends in found))))
            return pa.array(out, pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

        @F.arrow_udf(T.BinaryType())
        def joined(pieces: pa.Array) -> pa.Array:
            return pa.array([b"".join(p) for p in pieces.to_pylist()], pa.binary())

        parts = (rows.withColumn("row", F.monotonically_increasing_id())
                 .select("row", "id", F.inline(cut("text")))
                 .repartition("row", "start")
                 .withColumn("ends", candidates("start", "part", "head_end", "tail_start")))
        along = Window.partitionBy("row").orderBy("start")
        agreed = F.array_min(F.array_intersect("ends.tail", F.lead("ends.head").over(along)))
        pieces = (parts.withColumn("until", agreed)
                  .withColumn("since", F.coalesce(F.lag("until").over(along), F.col("start")))
                  .select("row", "id", "start", F.substring(
                      F.col("part"), (F.col("since") - F.col("start") + 1).cast("int"),
                      F.coalesce(F.col("until") - F.col("since"), F.char_length("part")).cast("int")).alias("piece"))
                  .repartition("row", "start"))
        return (pieces.select("row", "id", "start", self._encoded(F.col("piece"), id_bytes).alias("ids"))
                .groupBy("row", "id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
                .select("id", joined(F.col("pieces.ids")).alias("ids")))
