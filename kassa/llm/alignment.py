"""Alignment of two tokenizers' tokens over the same texts, and which tokens of one stand for which of the other.

Both tokenizers cut the same bytes. Tokens that overlap belong together, and
a group ends where a token of each ends. To find the groups, every token
points to the token that overlaps it and reaches farthest to the right. All
pointers of a batch of texts are then doubled together (each token takes over
its target's pointer) until they no longer change and name the group's last token.

The two tokens that end a group are linked. As their bytes end together, one
is the end of the other. So two vocabularies allow only so many different
links, at most the bytes of all their tokens, whatever the corpus: the table of
link counts is small enough to send to every executor.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import SPLIT, token_ids, unsure_characters
from kassa.llm.common import stored
from kassa.llm.token_counts import Merges
from kassa.llm.vocabularies import ByteLevelFile, text_parts

#: Characters that are encoded at once, and tokens that are aligned at once; they bound a task's memory.
PART, GROUP = 1 << 20, 1 << 17


class ByteLevelTokens:
    """A byte-level BPE tokenizer file (JSON); special tokens' strings are ordinary text."""

    def __init__(self, content: bytes):
        self.file = ByteLevelFile(content)
        self.file.library.encode_special_tokens = True
        self.ranks = {bytes(map(self.file.byte_letters.__getitem__, token)): i for token, i in self.file.spec["model"]["vocab"].items()}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.table = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.table[i] = token

    def merges_by_rank(self) -> bool:
        """Whether merging any two neighbours with the lowest joint id gives the same tokens as the file's merge rules.

        It does if rules and ids have the same order and every token is what the rules make of its own bytes.
        """
        merges = Merges(self.file)
        return bool((np.diff(merges.made) > 0).all() and (merges.count_bytes(list(self.ranks)) == 1).all())

    def ids(self, text: str) -> list[int]:
        """Token ids, by rank (several times as fast as by rules) wherever both libraries see the same letters."""
        if text.isascii() or not unsure_characters().search(text):
            return token_ids(self.by_rank, text)
        return self.file.library.encode(text, add_special_tokens=False).ids


class SentencePieces:
    """A sentencepiece model with byte fallback that puts a space before each text."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has tokens that reach from one word into the next")
        self.table = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]

    def ids(self, text: str) -> list[int]:
        """Token ids of a text that starts with a space."""
        return self.model.encode(text[1:], num_threads=1)


def group_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each token of both lists the place in ``first`` of the last token of its group.

    The lists hold where the tokens end, counted in bytes, in rising order; both end at the same byte.
    """
    farther = np.searchsorted(second, first)
    last = second[farther] == first
    target = np.concatenate([np.where(last, np.arange(len(first)), len(first) + farther), np.searchsorted(first, second)])
    while True:
        doubled = target[target]
        if np.array_equal(doubled, target):
            return target
        target = doubled


class Aligner:
    """Aligns texts with two tokenizers."""

    def __init__(self, first: ByteLevelTokens, second: SentencePieces):
        self.first, self.second = first, second
        self.lengths = [np.array([len(t) for t in tokens.table], np.int64) for tokens in (first, second)]
        names = lambda tokens, mark: np.array([f"{i}{mark}" for i in range(len(tokens.table))], object)
        self.inner = names(first, ","), names(second, ",")
        self.closing = names(first, "|"), names(second, ";")

    def align(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, np.ndarray, str]]:
        """For each pair of token ids: the numbers of tokens, the links, and the groups as text, each closed by a semicolon."""
        a, b = map(np.concatenate, zip(*parts))
        target = group_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        closes = np.zeros(len(a), bool)
        closes[target] = True
        group = (np.cumsum(closes) - 1)[target]
        in_a, in_b = group[:len(a)], group[len(a):]
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=int(closes.sum()))) for g in (in_a, in_b))
        links = a[upto_a - 1].astype(np.int64) * len(self.second.table) + b[upto_b - 1]
        # In the text a group's first tokens stand before its second ones.
        names = np.empty(len(a) + len(b), object)
        closes_b = np.zeros(len(b), bool)
        closes_b[upto_b - 1] = True
        names[np.arange(len(a)) + np.concatenate([[0], upto_b])[in_a]] = np.where(closes, self.closing[0][a], self.inner[0][a])
        names[np.arange(len(b)) + upto_a[in_b]] = np.where(closes_b, self.closing[1][b], self.inner[1][b])
        at_a = at_b = at_group = 0
        for ids_a, ids_b in parts:
            n_a, n_b = len(ids_a), len(ids_b)
            end = int(in_a[at_a + n_a - 1]) + 1
            text = "".join(names[at_a + at_b:at_a + at_b + n_a + n_b])
            yield n_a, n_b, links[at_group:end], text
            at_a, at_b, at_group = at_a + n_a, at_b + n_b, end

    def rows(self, texts: list[str | None]) -> list[dict]:
        """Counts, links and the digest of the groups of each text."""
        rows = [dict(n_a=0, n_b=0, n_groups=0, links=b"", groups_sha256="") for _ in texts]
        waiting, size = [], 0

        def add() -> None:
            nonlocal waiting, size
            for (i, digest, _), (n_a, n_b, links, text) in zip(waiting, self.align([ids for _, _, ids in waiting]) if waiting else ()):
                row = rows[i]
                # Groups are separated, not closed, so the semicolon waits for the next part.
                digest.update((";" if row["n_groups"] else "").encode() + text[:-1].encode())
                row["n_a"], row["n_b"], row["n_groups"] = row["n_a"] + n_a, row["n_b"] + n_b, row["n_groups"] + len(links)
                row["links"] += links.astype("<u4").tobytes()
                row["groups_sha256"] = digest.hexdigest()
            waiting, size = [], 0

        for i, text in enumerate(texts):
            ids = list(self.encoded(text)) if text else []
            if None in ids:
                continue
            digest = hashlib.sha256()
            for pair in ids:
                waiting.append((i, digest, pair))
                size += len(pair[0])
                if size > GROUP:
                    add()
        add()
        return rows

    def encoded(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Both tokenizers' ids of each part of a text; None where one of them changes characters."""
        for part in text_parts(" " + text, PART):
            both = [tokens.ids(part) for tokens in (self.first, self.second)]
            same = all(b"".join(map(tokens.table.__getitem__, ids)) == part.encode() for tokens, ids in zip((self.first, self.second), both))
            yield tuple(np.array(ids, np.int32) for ids in both) if same else None


@functools.cache
def aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(ByteLevelTokens(first), SentencePieces(second))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all texts, as ``n``; every task adds up its own links first."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4").astype(np.int64), return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.record_batch({"link": links, "n": counts})

    return aligned.select("links").mapInArrow(of_task, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def align(spark: SparkSession, docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's alignment between the tokenizer files ``first`` (byte-level BPE, JSON) and ``second`` (sentencepiece).

    Texts are encoded with a space before them and without special tokens. One row per document:
    ``id``; ``n_a`` and ``n_b``, the tokens of each; ``n_groups``; ``links`` between the last tokens of a group
    (``n_links``; in ``links`` as 32-bit numbers, first id times the second vocabulary's size plus second id);
    ``n_best``, links that are the commonest of all texts for their second id, ties included; ``count_sum``, how
    often the links occur in all texts, added up; and ``groups_sha256``, the digest of the groups' ids.

    Null and empty texts and those whose characters a tokenizer changes have no tokens: zeros and an
    empty digest. Ids may be null or repeat; every row is aligned by itself.
    """
    contents = []
    for path in (first, second):
        with open(path, "rb") as file:
            contents.append(file.read())
    own = aligner(*contents)
    if not own.first.merges_by_rank() or len(own.first.table) * len(own.second.table) > 1 << 32:
        raise ValueError("the first file's ids don't follow its merge rules, or the vocabularies are too large")
    files = spark.sparkContext.broadcast(tuple(contents))

    @F.arrow_udf("n_a bigint, n_b bigint, n_groups bigint, links binary, groups_sha256 string")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(aligner(*files.value).rows(texts.to_pylist()), pa.struct([
            ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("links", pa.binary()), ("groups_sha256", pa.string())]))

    aligned = stored(spark, docs.select(F.col(doc_id).alias("id"), of_batch(F.col(text)).alias("r")).select("id", "r.*"), "aligned")
    # A row per different link; the vocabularies bound their number.
    counts = link_counts(aligned).toPandas().sort_values("link")
    links, n, size = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), len(own.second.table)
    best = np.zeros(size, np.int64)
    np.maximum.at(best, links % size, n)
    table = spark.sparkContext.broadcast((links, n, n == best[links % size]))

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def looked_up(rows: pa.Array) -> pa.Array:
        links, n, is_best = table.value
        places = [np.searchsorted(links, np.frombuffer(r, "<u4").astype(np.int64)) for r in rows.to_pylist()]
        return pa.array([{"n_best": int(is_best[p].sum()), "count_sum": int(n[p].sum())} for p in places],
                        pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))

    return (aligned.withColumn("r", looked_up("links"))
            .select("id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "links", "r.n_best", "r.count_sum", "groups_sha256"))
