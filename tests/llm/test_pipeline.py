"""The stages of the corpus pipeline over a small folder."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.as_parquet(stage(spark, docs, folder))
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[1] and left[-1] > left[0] / 2
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]
