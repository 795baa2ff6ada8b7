"""The corpus pipeline from documents to token files, on small rows made up for the tests."""

import random

import corpus_pipeline

from .test_corpus_operators import DOCS, prose


def write(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(4)
    item, clean = prose(draw, 30), [prose(draw, 80) for _ in range(6)]
    odd = [None, "", " \n ", "few words", prose(draw, 60) + ". " + item + ". " + prose(draw, 60), clean[0], clean[1] + " end"]
    rows = [(i, t, ["a", None][i % 2], i, "x", 1) for i, t in enumerate([*clean, *odd])]
    write(spark, tmp_path, rows + rows[:1], [(1, item), (None, None)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{i}")
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    # Too short ones go, then copies, then the document with the benchmark item.
    assert kept == [[0, *range(6), 10, 11, 12], [*range(6), 10], [*range(6)]]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and {r.doc_id for r in tokens} <= set(range(6)) and all(r.n_tokens > 80 for r in tokens)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    write(spark, tmp_path, [], [(1, "some benchmark item of more than five words")])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
