import corpus_pipeline
from kassa.llm.queries import byte_pairs


def test_packed_sequences_hold_the_masked_texts(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "é token=hunter22 end"), (2, "plain")], "doc_id long, text string")
    found = corpus_pipeline.packed(spark, corpus_pipeline.with_masked_secrets(spark, docs, ""), "")
    texts = found.select("doc_id", byte_pairs(spark).decode(found["ids"], id_bytes=2).cast("string").alias("text")).collect()
    assert {r.doc_id: r.text for r in texts} == {1: "é [secret] end", 2: "plain"}
