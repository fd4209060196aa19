import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kassa.llm import packing, queries, vectors, warc
from kassa.llm.cuckoo import CuckooFilter
from kassa.llm.lines import LineIndex
from kassa.session import work_dir


def test_removing_half_of_the_members_keeps_the_other_half():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(400_000)]
    filter_ = CuckooFilter()
    for start in range(0, len(keys), 50_000):
        filter_.add(keys[start:start + 50_000])
    assert len(filter_.tables) > 2
    filter_.remove(keys[::2])
    assert filter_.contains(keys[1::2]).all()
    assert filter_.contains(keys[::2]).mean() < 0.01


def test_cuckoo_filter_takes_members_in_and_out():
    keys = [xxh3_128_digest(b"%d" % i) for i in range(30_000)]
    filter_ = CuckooFilter()
    for start in range(0, 20_000, 2_500):
        filter_.add(keys[start:start + 2_500])
    filter_ = CuckooFilter(filter_.to_bytes())
    assert filter_.contains(keys[:20_000]).all() and filter_.contains(keys[20_000:]).mean() < 0.01
    filter_.remove(keys[:10_000])
    assert filter_.contains(keys[10_000:20_000]).all() and filter_.contains(keys[:10_000]).mean() < 0.01


def cleaned(rows, counted, least):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    seen = Counter(k for _, t in counted for k in {key(x) for x in (t or "").split("\n")})
    kept = lambda t: [x for x in (t or "").split("\n") if not key(x) or seen[key(x)] < least]
    return sorted((str(i), "\n".join(kept(t)), (t or "").count("\n") + 1) for i, t in rows)


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_common_lines_go_and_come_back_when_documents_are_deleted(spark, limit):
    rng = random.Random(8)
    lines = [" Menu ", "menu", "Footer\t", "", "É"] + [f"line {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(60)] + [(None, None), (61, ""), (1, "menu\nmenu")]
    make = lambda part: spark.createDataFrame([(i, t, "k") for i, t in part], "doc_id long, text string, text_key string")
    index = LineIndex(min_docs=10, shards=4).add(spark, make(rows[:30])).add(spark, make(rows[30:]))
    result = lambda index: sorted((str(r.id), r.text, r.n_lines) for r in index.clean(spark, make(rows), filter_limit=limit).collect())
    assert result(index) == cleaned(rows, rows, 10)
    assert result(index.delete(spark, make(rows[:30]))) == cleaned(rows, rows[30:], 10)
    assert index.clean(spark, make(rows).limit(0)).count() == 0


def test_bucket_lengths_minimise_padding():
    rng = random.Random(5)
    for _ in range(30):
        histogram = {n: rng.randrange(1, 9) for n in rng.sample(range(30), 7)}
        def padded(ends):
            return sum(c * min(e for e in ends if e >= n) for n, c in histogram.items())
        lengths = sorted(histogram)
        choices = [{lengths[-1], a, b} for a in lengths for b in lengths]
        assert padded(packing.bucket_lengths(histogram, 3)) == min(map(padded, choices))


def test_batches_hold_every_token_once_within_the_budget(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 1, 5, 30, 77, 250])) for i in range(300)] + [(7, None), (None, "a b")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, length int, batch int")
    found = packing.pack(spark, docs, max_length=100, buckets=4, batch_tokens=400, rows_per_task=50).collect()
    assert sum(r.length for r in found) == sum(len((t or "").split()) for _, t in rows)
    assert {r.id for r in found} == {i for i, _ in rows} and len({r.padded_length for r in found}) <= 4
    batches = defaultdict(list)
    for r in found:
        assert r.length <= r.padded_length <= 100
        batches[r.padded_length, r.batch].append(r.place)
    assert all(sorted(p) == list(range(len(p))) and len(p) * n <= max(400, n) for (n, _), p in batches.items())
    assert packing.pack(spark, docs.limit(0)).count() == 0


def test_sequences_hold_the_documents_token_ids(spark, scratch):
    texts = {1: "x" * 3000 + "漢字" * 2000, 2: "a few words", 3: "", 4: None}  # the first has no white space
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.packed_documents(spark, scratch).orderBy("doc_id", "start").collect()
    assert all(len(r.ids) == 2 * r.length and r.length <= 4096 for r in found)
    encoded = {r.id: bytes(r.ids) for r in queries.byte_pairs(spark).encode(spark.read.parquet(f"{scratch}/documents.parquet"), id_bytes=2).collect()}
    assert {i: b"".join(r.ids for r in found if r.doc_id == i) for i in texts} == encoded
    assert sum(r.doc_id == 1 for r in found) == -(-len(encoded[1]) // 2 // 4096) > 1


def test_archives_round_trip_with_revisits_and_filters(spark):
    big = "é<p>" * 400
    pages = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "u", None),
             (6, "u", "".join(map(chr, range(0x100, 0x2000))))]
    path = f"{work_dir(spark, 'test-archives')}/warc"
    warc.write_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == 6 and found["urn:page:1"].refers_to == "urn:page:2"
    for i, _, html in pages[1:]:
        assert found[f"urn:page:{i}"].payload.decode() == (html or "")
    assert found["urn:page:1"].payload is None and found["urn:page:1"].payload_bytes == len(big.encode())
    some = warc.read_archives(spark, path, payload=False).where(F.col("record_type") == "revisit")
    assert [r.record_id for r in some.collect()] == ["urn:page:1"]
    assert warc.read_archives(spark, path).where(F.col("uri").isin("http://a/1", "u") & (F.col("payload_bytes") > 5)).count() == 2


def test_blocks_without_an_http_header_are_payloads(spark, scratch):
    text = "é extracted text".encode()
    with open(f"{scratch}/texts.warc", "wb") as file:
        for kind in ("conversion", "resource", "metadata"):
            file.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(text)}\r\n\r\n".encode()
                       + text + b"\r\n\r\n")
    found = warc.read_archives(spark, scratch).collect()
    assert len(found) == 3 and all(bytes(r.payload) == text and r.payload_bytes == len(text) for r in found)


class Counted:
    """A file that counts the bytes read from it."""
    def __init__(self, data):
        self.data, self.at, self.bytes = data, 0, 0

    def seek(self, at):
        self.at = at

    def tell(self):
        return self.at

    def read(self, n):
        part = self.data[self.at:self.at + n]
        self.at, self.bytes = self.at + len(part), self.bytes + len(part)
        return part


@pytest.mark.parametrize("packed", ["stated", "plain", "foreign"])
def test_unwanted_payloads_are_not_read(packed):
    import gzip
    noise = random.Random(1).randbytes(300_000)
    rows = [{"record_id": f"r{i}", "record_type": "response", "uri": "u", "refers_to": None, "payload": noise,
             "payload_digest": "00" * 20, "payload_bytes": len(noise)} for i in range(4)]
    wrap = {"stated": warc.member, "plain": lambda r: r, "foreign": gzip.compress}[packed]
    file = Counted(b"".join(wrap(warc.record(r, "d")) for r in rows))
    found = list(warc.records(file, len(file.data), lambda h: h["warc-record-id"] == "<r2>"))
    assert len(found) == 1 and found[0][1].endswith(noise)
    assert packed == "foreign" or file.bytes < 400_000


def test_nearest_vectors_reach_high_recall_with_exact_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) * 4
    points = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 8))).astype(np.float32)
    points[1000:1400] = points[1000]  # a frequent vector
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0]), (None, [1.0] * 8), (5004, [1.0] * 7 + [None])]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.where(F.col("vec_id") % 100 == 0)
    found = defaultdict(list)
    for r in vectors.nearest_neighbours(spark, table, asked, list_size=100).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    hits = 0
    exact = points.astype(float)
    for q in range(0, 3000, 100):
        distances = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distances)) if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(order))
        assert all(distances[i] == pytest.approx(s, abs=1e-12) for i, s in found[q]) and len(found[q]) == 10
    assert hits >= 0.95 * 300 and set(found) == set(range(0, 3000, 100))
    assert [i for i, _ in found[1000]] == list(range(1001, 1011))
    assert vectors.nearest_neighbours(spark, table.limit(0), asked).count() == 0


def test_nearest_vectors_over_two_thousand_lists_without_clusters(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20_480, 16)).astype(np.float32)
    points[:8] = 100 + rng.normal(size=(8, 16)) / 100  # fewer vectors than asked for, far from all others
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)}))
    found = defaultdict(list)
    for r in vectors.nearest_neighbours(spark, table, table.where(F.col("vec_id") % 512 == 0), list_size=10, max_sample=20_480).collect():
        found[r.query_id].append(r.id)
    exact, hits = points.astype(float), 0
    for q in range(0, len(points), 512):
        distances = ((exact - exact[q]) ** 2).sum(axis=1)
        distances[q] = np.inf
        assert len(found[q]) == 10
        hits += len(set(found[q]) & set(np.argsort(distances)[:10].tolist()))
    assert hits >= 0.95 * 400
