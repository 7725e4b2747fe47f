"""The whole pipeline on a few documents, with nulls and a column of its own. All texts are made up for the test."""

import corpus_pipeline
from cirrus.llm import bpe


def test_each_stage_takes_effect(spark, scratch):
    def prose(topic):
        return " ".join(f"{topic}{i * 7 % 61} and" for i in range(60))

    leaked = " ".join(f"question{i}" for i in range(12))
    texts = [prose("tree"), prose("tree"), prose("river") + " " + leaked, prose("stone") + " jo@example.com", "too short", "", None]
    rows = [(i, t, None, None, len(t or ""), "own") for i, t in enumerate(texts)] + [(None,) * 6]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _private string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", leaked), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    decoded = out.select("doc_id", bpe.decode(out.token_ids, bpe.default_ranks()).alias("raw")).collect()
    assert {r.doc_id: bytes(r.raw).decode() for r in decoded} == {0: texts[0], 3: prose("stone") + " <email>"}
