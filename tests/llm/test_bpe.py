import base64
import os
import random

import numpy as np
import pytest

from kassa.llm.bpe import BytePairs, chunks_of, encoding

TEXTS = ["", None, "don't  stop\n\n now", "x" * 900, "a b " * 400, "東京。は 晴れ、" * 80, "  \n\t " * 200,
         "It's 12345 o'clock!!   'll 've \x1c\x1d é " * 60, "🙂 ok 'l" * 150, "<|endoftext|> is plain text " * 30]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def random_texts(n):
    rng = random.Random(5)
    pieces = ["'", "'s", "'ll", " ", "  ", "\n", "ab", "é", "7", "!?", "　", "word", "\t"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(600))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_chunked_encoding_equals_encoding_at_once_and_decodes_to_the_text(spark, ranks, chunk):
    texts = TEXTS + random_texts(80)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pairs = BytePairs(spark, ranks, chunk=chunk, overlap=16)
    found = pairs.encode(docs)
    rows = {r.id: r for r in found.withColumn("back", pairs.decode(found.ids)).collect()}
    with open(ranks, "rb") as file:
        whole = encoding(file.read())
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == whole.encode_ordinary(text or ""), i
        assert rows[i].back == (text or "").encode()


def test_every_row_is_encoded_even_if_ids_are_null_or_repeat(spark, ranks):
    docs = spark.createDataFrame([(None, "a b " * 50), (1, "a b " * 50), (1, "a b " * 50), (1, "c")], "doc_id long, text string")
    assert BytePairs(spark, ranks, chunk=30, overlap=16).encode(docs).count() == 4
    assert BytePairs(spark, ranks).encode(docs.limit(0)).count() == 0


def test_chunks_overlap_and_cover_the_text():
    text = "some words here " * 100
    parts = list(chunks_of(text, 100, 20))
    assert parts[0][0] == 0 and parts[-1][1] == len(text) and len(parts) > 10
    assert all(after[0] == before[3] < before[1] == after[2] for before, after in zip(parts, parts[1:]))


def test_rank_files_are_read_line_by_line():
    ranks = b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    assert encoding(ranks).encode_ordinary("ab") == [97, 98]
