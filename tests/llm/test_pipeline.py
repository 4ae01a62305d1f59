"""The pipeline's stages on whole documents."""

import os

import corpus_pipeline
from txnaudit.llm.near_dups import near_duplicates


def test_stages_in_a_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = first = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == first.schema.simpleString(), name
        rows.append(docs.count())
        if name == "near_dedup":
            assert near_duplicates(docs).where("not kept").count() == 0
    assert rows[0] > rows[1] == rows[2] >= rows[3] == rows[4] > 0.6 * rows[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("piece = 0").count() == rows[4]


def test_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_short_words_do_not_save_a_repeated_passage(spark):
    """Two made-up texts share 60 words of under 400 bytes."""
    passage = " ".join(f"a{k}" for k in range(60))
    docs = spark.createDataFrame([(k, f"start{k} {passage} end{k}") for k in (1, 2)], "doc_id long, text string")
    got = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert {r.doc_id: r.text.split() for r in got.collect()} == {k: [f"start{k}", f"end{k}"] for k in (1, 2)}
