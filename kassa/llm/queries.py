"""The corpus operators applied to a folder of tables, with their results as digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (alignment, bpe, exact, licenses, lines, packing, phrases, secrets, simhash, token_counts, toxicity, vectors,
                       warc)
from kassa.session import work_dir
from kassa.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint (hex) and the smallest document id among its near copies."""
    found = simhash.near_duplicates(spark, read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text, after adding all to a fresh digest index."""
    with exact.DigestIndex(spark, f"{work_dir(spark, 'digest-index')}/index") as index:
        found = index.add(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def byte_pairs(spark: SparkSession, ranks: str | None = None) -> bpe.BytePairs:
    """The encoder of a rank file; the default lies in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.BytePairs(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def packed_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents' token ids (16 bits each), cut into sequences and packed into batches."""
    return packing.pack(spark, byte_pairs(spark).encode(docs, id_bytes=2), "id", ids="ids", id_bytes=2).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of token ids in length buckets and batches."""
    return packed_tokens(spark, read_table(spark, root, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts per pattern kind and all spans of secrets in every document."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), count("entropy").alias("n_entropy"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, learned from labels outside the held-out fifth, with its nearest examples."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(spark, docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("r"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "r.score",
                         (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.evidence")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and covered licence passages of every document; the score is the share of words that they take."""
    found = read_table(spark, root, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("r"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    # Spans are sorted by start and may overlap; a word counts once.
    covered = F.aggregate("r.spans", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")), lambda c, s: F.struct(
        (c["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], c["upto"]))).alias("n"), F.greatest(s["end"], c["upto"]).alias("upto")))["n"]
    return found.select(
        "doc_id", "r.n_words", F.size("r.phrases").cast("bigint").alias("n_base"),
        F.array_min("r.phrases.start").alias("first_word"), F.array_max("r.phrases.start").alias("last_word"),
        joined(F.col("r.phrases.label")).alias("base_labels"),
        joined(F.concat("r.phrases.label", "r.spans.label")).alias("labels"),
        F.least(F.lit(1.0), (covered + 4 * F.size("r.phrases")) / F.greatest("r.n_words", F.lit(1))).alias("score"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that at least ten documents hold, as a digest with line counts."""
    docs = read_table(spark, root, "documents")
    found = lines.LineIndex(min_docs=10).add(spark, docs).clean(spark, docs)
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to.

    ``ranks`` is a rank file as for :func:`byte_pairs`.
    """
    pairs = byte_pairs(spark, ranks)
    ids = pairs.encode(read_table(spark, root, "documents"))
    return ids.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back: size, digest and kind of each page's record."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write_pages(spark, read_table(spark, root, "pages"), path)
    page = lambda name: F.substring_index(name, ":", -1).try_cast("bigint")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    rows = read_table(spark, root, "embeddings")
    found = vectors.nearest_neighbours(spark, rows, rows.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in all of them."""
    found = alignment.align(spark, read_table(spark, root, "documents"), first or tokenizer_file("byte_bpe_50k.json"),
                            second or tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id").drop("links")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(spark, read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), path or tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
