"""Token alignment, token counts and phrases against plain versions of their rules."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kassa.llm import alignment, phrases, queries, quotients

TEXTS = ["", None, " ", "  two  spaces ", "don't stop\n\nnow 1234", "x▁y z", "é́ \t x", "<|endoftext|> and </s>", "\0", "\n" * 5000 + " b",
         "a" * 3000, "word " * 2000 + "end", "\U00016ea0 a՘b 🙂", "don't stop\n\nnow 1234", "!!! ... ???", "東京は 晴れ"]


def random_texts(n):
    rng = random.Random(11)
    return ["".join(rng.choice(["the ", "cat", "'s", " ", "\n", "sat", "7", "é", ". ", "ing "]) for _ in range(rng.randrange(200))) for _ in range(n)]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def save(spark, root, texts):
    rows = [(i, text, "made up") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, id string").write.parquet(f"{root}/documents.parquet")


def test_token_counts_equal_the_librarys(spark, scratch, files):
    texts = TEXTS + random_texts(60)
    save(spark, scratch, texts)
    library = Tokenizer.from_file(files[0])
    want = []
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((i, len((text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, queries.document_token_counts(spark, scratch).collect())) == want


def test_alignment_equals_cutting_at_common_ends(spark, scratch, files):
    texts = TEXTS + random_texts(60)
    save(spark, scratch, texts)
    library, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        tables = alignment.ByteLevelTokens(a.read()).table, alignment.SentencePieces(b.read()).table

    def cut(text):
        ids = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        tokens = [[table[i] for i in x] for table, x in zip(tables, ids)]
        if any(b"".join(t) != (" " + text).encode() for t in tokens):
            return 0, 0, [], ""
        ends = [{int(end): i for i, end in enumerate(np.cumsum([len(t) for t in x]))} for x in tokens]
        groups, links, at = [], [], [0, 0]
        for end in sorted(ends[0].keys() & ends[1].keys()):
            last = [e[end] for e in ends]
            groups.append("|".join(",".join(map(str, x[a:b + 1])) for x, a, b in zip(ids, at, last)))
            links.append(tuple(x[i] for x, i in zip(ids, last)))
            at = [i + 1 for i in last]
        return *map(len, ids), links, hashlib.sha256(";".join(groups).encode()).hexdigest()

    cuts = [cut(text) if text else (0, 0, [], "") for text in texts]
    counts = Counter(link for c in cuts for link in c[2])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(i, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, (n_a, n_b, links, digest) in enumerate(cuts)]
    assert sorted(map(tuple, queries.aligned_tokens(spark, scratch).collect())) == want
    assert want[5][1:4] == (0, 0, 0) and want[3][3] > 0


def test_long_texts_are_aligned_in_parts(files, monkeypatch):
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        aligner = alignment.aligner(a.read(), b.read())
    whole = aligner.rows(["some words, don't stop  here. " * 50, "short"])
    monkeypatch.setattr(alignment, "PART", 40)
    monkeypatch.setattr(alignment, "GROUP", 30)
    assert aligner.rows(["some words, don't stop  here. " * 50, "short"]) == whole


def strongest(rows, min_count, top):
    """The rules for phrases, followed word by word."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, n in counts.items():
        common, around = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}, defaultdict(int)
        for p, a in common.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                around[part] = max(around[part], a)
        scored = []
        for p, a in common.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_counting_them_one_by_one(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["New", "york", "city", "the", "THE", "of", "a", "Ä", "x\xa0y", ".", ",", "\n", "\t", "is", "is"]
    rows = [(rng.choice(["en", "en", "en", "de", None, "und"]), " ".join(rng.choices(vocabulary, k=rng.randrange(40)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", "zut alors zut alors")] + [("en", "in the city of new york")] * 40
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, id int, w1 string")
    for top in (7, 2000):
        found = phrases.collocations(spark, docs, min_count=5, top=top)
        assert sorted(map(tuple, found.collect())) == strongest(rows, 5, top)
    monkeypatch.setattr(phrases, "BLOCK", 500)
    monkeypatch.setattr(phrases, "SHARD", 1000)
    assert sorted(map(tuple, phrases.collocations(spark, docs, min_count=5).collect())) == strongest(rows, 5, 2000)
    assert phrases.collocations(spark, docs.limit(0)).count() == 0


def test_blocks_of_texts_take_few_bytes_a_word():
    block = phrases.Block()
    for start in range(0, 3000, 30):
        block.add(" ".join(f"w{i % 700}" for i in range(start, start + 30)))
    row = block.row()
    assert len(row["words"]) == 700 and sum(row["counts"]) == 3000
    assert len(row["tokens"]) < 2.1 * 3000
    assert [row["words"][i - 1] for i in quotients.unpacked(row["tokens"]).tolist() if i] == [f"w{i % 700}" for i in range(3000)]


def test_longer_phrases_are_counted_in_parts():
    ids = np.array([1, 2, 3, 4, 0, 1, 2, 3], np.uint64)
    parts = [[(int(a), int(b)) for a, b in zip(*part)] for part in phrases._longer(ids, 32, np.full(phrases.CELLS // 8, 255, np.uint8))]
    two = lambda a, b: a << 16 | b
    assert parts == [[(two(1, 2), two(3, 0)), (two(2, 3), two(4, 0)), (two(1, 2), two(3, 0))], [(two(1, 2), two(3, 4))]]


@pytest.mark.parametrize("bits", [16, 31, 64])
def test_quotient_filters_keep_keys_and_add_counts(bits):
    rng = np.random.default_rng(2)
    # The few different halves make many keys repeat.
    left, right = rng.choice(rng.integers(0, (1 << bits) - 1, 20, dtype=np.uint64), (2, 500))
    halves = [quotients.written(*quotients.counted(*quotients.permuted(a, b, bits)), bits) for a, b in ((left[:300], right[:300]), (left[200:], right[200:]))]
    merged_left, merged_right, n = quotients.merged(halves, bits)
    found = dict(zip(zip(*(x.tolist() for x in quotients.restored(merged_left, merged_right, bits))), n.tolist()))
    want = Counter(zip(left.tolist(), right.tolist())) + Counter(zip(left[200:300].tolist(), right[200:300].tolist()))
    assert found == dict(want)
