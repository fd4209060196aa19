"""Toxicity scores from the labelled texts that are most alike.

Texts are TF-IDF vectors over all words of the examples, with document
frequencies from the whole corpus; a word weighs more the more its frequency
differs between toxic and clean examples. A text's score is the vote of its
nearest labelled examples by cosine, weighted by nearness and by how many
labelled texts an example stands for.

The examples lie in an inverted index in blocks. For every term and block the
largest weight is known, which bounds the cosine of all examples of a block;
blocks are searched by falling bound until no other can hold a nearer
example, so the nearest examples are exact.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from kassa.llm.common import stored

WORD = re.compile(r"[^\W_]+")
BLOCK = 64
#: Keeps texts without any known word from dividing by zero.
TINY = 1e-12
#: Squared standard errors by which a term's frequencies must differ for half of its weight.
DOUBT = 25.0


def words_of(text: str) -> Counter:
    return Counter(WORD.findall(text.lower()))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Exact nearest vectors by cosine over sparse, non-negative vectors of unit length."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        sizes = [len(v) for v in vectors]
        self._build(np.repeat(np.arange(len(vectors)), sizes), np.array([t for v in vectors for t in v], np.int64),
                    np.array([w for v in vectors for w in v.values()], np.float64), n_terms)

    @classmethod
    def of_entries(cls, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> BlockMaxIndex:
        """An index of the vectors whose entries are given as vector number, term and weight."""
        index = cls.__new__(cls)
        index._build(rows, terms, weights, n_terms)
        return index

    def _build(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        order = np.argsort(terms * (int(rows.max(initial=0)) + 1) + rows, kind="stable")
        self.rows, self.weights, terms = rows[order].astype(np.int32), weights[order], terms[order]
        self.n_blocks = int(rows.max()) // BLOCK + 1 if len(rows) else 0
        # A group is a term's entries in one block; it ends where the next one starts.
        starts = np.flatnonzero(np.diff(terms * max(self.n_blocks, 1) + self.rows // BLOCK, prepend=-1))
        self.blocks = self.rows[starts] // BLOCK
        self.highest = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.groups = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        self.starts = np.append(starts, len(terms)).astype(np.int32)

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` largest positive cosines with their vectors, ties to the lower number."""
        terms, weights = np.fromiter(vector, np.int64, len(vector)), np.fromiter(vector.values(), np.float64, len(vector))
        first, last = self.groups[terms], self.groups[terms + 1]
        groups, weights = ranges(first, last), np.repeat(weights, last - first)
        blocks = self.blocks[groups]
        bounds = np.bincount(blocks, weights * self.highest[groups], self.n_blocks)
        order, best, at, step = np.argsort(-bounds, kind="stable"), [], 0, 8
        while at < len(order) and bounds[order[at]] > 0 and (len(best) < k or bounds[order[at]] >= -best[-1][0] - 1e-9):
            now = np.zeros(self.n_blocks, bool)
            now[order[at:at + step]] = True
            wanted = now[blocks]
            starts, ends = self.starts[groups[wanted]], self.starts[groups[wanted] + 1]
            entries = ranges(starts, ends)
            scores = np.bincount(self.rows[entries], np.repeat(weights[wanted], ends - starts) * self.weights[entries]).round(12)
            found = np.flatnonzero(scores)
            if len(found) > k:
                found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
            best = sorted(best + [(-float(scores[i]), int(i)) for i in found])[:k]
            at, step = at + step, 4 * step
        return [(-score, i) for score, i in best]


@dataclass
class ToxicityModel:
    """``terms`` are numbered in order; ``weights`` has a weight for each. ``id_type`` is the type of the examples' ids."""
    terms: pa.Array
    weights: np.ndarray
    ids: list
    labels: list[int]
    shares: list[float]
    index: BlockMaxIndex | None
    base_rate: float
    id_type: pa.DataType
    neighbours: int = 15

    @functools.cached_property
    def _numbers(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.terms.to_pylist())}

    def vector(self, text: str) -> dict[int, float]:
        numbers = self._numbers
        counts = {numbers[word]: n for word, n in words_of(text).items() if word in numbers}
        terms = np.fromiter(counts, np.int64, len(counts))
        raw = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.weights[terms]
        return dict(zip(terms.tolist(), (raw / max(math.sqrt(float(raw @ raw)), TINY)).tolist()))

    def score(self, text: str) -> tuple[float, list]:
        """Score from 0 to 1 and the ids of the nearest examples.

        Without examples of both classes it is the rate of toxic labels; texts that share no word with any example get 0.
        """
        if self.index is None:
            return self.base_rate, []
        near = self.index.nearest(self.vector(text), self.neighbours)
        votes = [(self.shares[i] / (1.05 - cosine), self.labels[i], self.ids[i]) for cosine, i in near]
        if not votes:
            return 0.0, []
        total = sum(w for w, *_ in votes)
        prior = 0.05 * total / len(votes)
        return (sum(w for w, label, _ in votes if label) + prior * self.base_rate) / (total + prior), [v[2] for v in votes]


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much terms tell about toxicity, from the numbers of toxic and clean examples that hold them.

    The logarithm of the ratio of both frequencies, in either direction, shrunk
    smoothly where chance explains the difference. No term is left out.
    """
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    common = (toxic + clean) / (n_toxic + n_clean)
    z2 = (toxic / n_toxic - clean / n_clean) ** 2 / (common * (1 - common + 1e-9) * (1 / n_toxic + 1 / n_clean))
    return np.abs(ratio) * z2 / (z2 + DOUBT)


def model_of(examples: pa.Table, totals: dict[int, int], frequencies, n_docs: int) -> ToxicityModel:
    """The model of examples (``id``, ``label``, ``terms``); ``frequencies`` counts the documents that hold each term."""
    # What is done with is let go, and numbers are kept short.
    id_type, ids, labels, lists = examples["id"].type, examples["id"].to_pylist(), examples["label"].to_numpy(), examples["terms"].combine_chunks()
    del examples
    rate = totals.get(1, 0) / max(sum(totals.values()), 1)
    sizes = {c: int((labels == c).sum()) for c in (0, 1)}
    if not all(sizes.values()):
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), [], [], [], None, rate, id_type)
    flat = lists.flatten()
    coded = flat.field("term").dictionary_encode()
    terms, numbers, repeats = coded.dictionary, coded.indices.to_numpy(), (1 + np.log(flat.field("n").to_numpy())).astype(np.float32)
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    del lists, flat, coded
    count = lambda c: np.bincount(numbers[labels[rows] == c], minlength=len(terms))
    weights = (1 + np.log((1 + n_docs) / (1 + frequencies(terms)))) * evidence(count(1), count(0), sizes[1], sizes[0])
    raw = repeats * weights.astype(np.float32)[numbers]
    norms = np.maximum(np.sqrt(np.bincount(rows, raw ** 2, len(labels))), TINY)
    # Examples with the same strongest term share blocks, so that few blocks have high bounds.
    strongest = np.full(len(labels), len(terms))
    rising = np.argsort(raw, kind="stable")
    strongest[rows[rising]] = numbers[rising]
    del rising
    order = np.lexsort((ids, strongest))
    place = np.argsort(order)
    ids, labels, norms, rows = [ids[i] for i in order], labels[order], norms[order], place.astype(np.int32)[rows]
    index = BlockMaxIndex.of_entries(rows, numbers, raw / norms.astype(np.float32)[rows], len(terms))
    return ToxicityModel(terms, weights, ids, labels.tolist(),
                         [totals[c] / sizes[c] for c in labels.tolist()], index, rate, id_type)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", max_examples: int = 1_000) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks with 1 (toxic) or 0; others are ignored.

    At most ``max_examples`` examples are used, half of them of each class if
    there are enough, picked by a hash of their id; each stands for its share
    of its class. All their words count. Document frequencies are counted over
    all ``docs``. Without examples of both
    classes all texts get the share of toxic labels (0 without any).
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    half = max_examples // 2
    take = {c: min(totals.get(c, 0), max(half, max_examples - totals.get(1 - c, 0))) for c in (0, 1)}
    picked = None
    for c, n in take.items():
        part = marked.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(n)
        picked = part if picked is None else picked.union(part)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    @F.arrow_udf("array<struct<term:string,n:int>>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([[{"term": t, "n": n} for t, n in words_of(x.as_py()).items()] for x in texts],
                        pa.list_(pa.struct([("term", pa.string()), ("n", pa.int32())])))

    # At most max_examples ids are broadcast.
    examples = stored(spark, texts.join(F.broadcast(stored(spark, picked, "example-ids")), "id")
                      .select("id", "label", counted("text").alias("terms")), "examples")

    def frequencies(terms: pa.Array) -> np.ndarray:
        shared = spark.sparkContext.broadcast(terms)

        def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = {t: i for i, t in enumerate(shared.value.to_pylist())}
            held = np.zeros(len(numbers), np.int64)
            for batch in batches:
                for x in batch["text"]:
                    held[[numbers[t] for t in words_of(x.as_py()) if t in numbers]] += 1
            found = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["t", "n"])

        counts = texts.select("text").mapInArrow(of_part, "t bigint, n bigint").groupBy("t").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(len(terms), np.int64)
        out[counts["t"].to_numpy()] = counts["n"].to_numpy()
        return out

    return model_of(examples.toArrow(), totals, frequencies, docs.count())


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """``score`` (0 to 1, higher: more likely toxic) and ``evidence`` (ids of the nearest examples) of a text column.

    Null texts count as empty.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType().add("score", T.DoubleType()).add("evidence", T.ArrayType(from_arrow_type(model.id_type))))
    def of_batch(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = (model.score(t.as_py()) for t in texts)
        return pa.array([{"score": s, "evidence": e} for s, e in found],
                        pa.struct([("score", pa.float64()), ("evidence", pa.list_(model.id_type))]))

    return of_batch.asNondeterministic()(F.coalesce(text, F.lit("")))  # so that filters on the score don't repeat it
