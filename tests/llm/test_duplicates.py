import hashlib
import random

import pytest
from xxhash import xxh64_intdigest

from kassa.llm import exact, simhash
from kassa.llm.common import stored
from kassa.llm.components import connected_components
from kassa.session import work_dir

SCHEMA = "doc_id long, text string, fingerprint string, digest string, row_key int, id int"


def table(spark, texts):
    """Documents whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "f", "d", 1, None) for i, t in texts], SCHEMA)


def near_copies():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 200]))) for _ in range(40)]
    for text in texts[:20]:
        parts = text.split()
        for _ in range(3):
            if parts:
                parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
    return [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (None, texts[4]), (5, texts[5])]


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [2, 5])
def test_near_duplicates_match_a_comparison_of_all_pairs(spark, max_bits):
    rows = near_copies()
    found = simhash.near_duplicates(spark, table(spark, rows), max_bits=max_bits).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(prints):
        for b, (_, y) in enumerate(prints[:a]):
            if (x ^ y).bit_count() <= max_bits and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    expected = sorted((str(i), p, least[g]) for (i, p), g in zip(prints, group))
    assert sorted((str(r.id), r.fingerprint % 2**64, r.component_id) for r in found) == expected


def test_the_index_of_fingerprints_is_never_broadcast(spark):
    prints = stored(spark, spark.createDataFrame([(0,), (1,), (7,)], "fp long"), "test-fingerprints")  # Spark knows its size
    pairs = simhash.close_pairs(prints)
    plan = pairs._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, pairs.collect())) == [(0, 1), (1, 7)]


def test_one_document_of_each_near_duplicate_group_stays(spark):
    docs = table(spark, near_copies())
    kept = simhash.drop_near_duplicates(spark, docs)
    groups = {r.component_id for r in simhash.near_duplicates(spark, docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert simhash.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"word{i}" for i in range(500)).encode()
    whole = simhash.fingerprint_of(text)
    monkeypatch.setattr(simhash.word_blocks, "__defaults__", (7,))
    assert simhash.fingerprint_of(text) == whole == (plain_fingerprint(text.decode()) + 2**63) % 2**64 - 2**63


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100, 400), 150)
    links = [*zip(chain, chain[1:]), *((1000, 1000 + i) for i in range(1, 60))]
    found = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: min(chain) for n in chain} | {n: 1000 for n in range(1000, 1060)}


def test_digest_index_keeps_the_first_of_equal_texts_across_batches(spark):
    first = table(spark, [(3, "a  b"), (2, "a\tb"), (4, None), (5, ""), (6, "A b")])
    second = table(spark, [(1, "a b"), (7, "new"), (8, "new"), (None, "new")])
    path = f"{work_dir(spark, 'test-index')}/index"
    with exact.DigestIndex(spark, path, buckets=4) as index:
        one = {r.id: r for r in index.add(first).collect()}
    with exact.DigestIndex(spark, path, buckets=4) as index:  # opened again from its files
        two = {r.id: (r.keep_id, r.group_size, r.kept) for r in index.add(second).collect()}
        assert index.add(first.limit(0)).count() == 0
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in one.items()} == {
        3: (2, 2, False), 2: (2, 2, True), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True)}
    assert bytes(one[2].digest) == hashlib.sha256(b"a b").digest()
    assert two == {1: (2, 1, False), 7: (7, 3, True), 8: (7, 3, False), None: (7, 3, False)}


def test_the_index_side_of_the_merge_is_not_shuffled(spark):
    with exact.DigestIndex(spark, f"{work_dir(spark, 'test-index')}/index", buckets=4) as index:
        known = spark.table(index.table)
        plan = known.hint("merge").join(known.select("digest"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_dropping_exact_duplicates_keeps_one_row_even_of_repeated_rows(spark):
    docs = table(spark, [(1, "x"), (1, "x"), (None, "x"), (2, "y"), (3, None), (4, "")])
    kept = exact.drop_duplicates(spark, docs, buckets=4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "x"), (2, "y"), (3, None)]
