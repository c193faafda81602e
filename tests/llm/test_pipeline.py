"""The whole corpus pipeline over a folder of test tables."""

from __future__ import annotations

import corpus_pipeline
from kudos.sources.tables import read_table
from tests.conftest import scale_folder


def test_stages(spark, scratch):
    folder = scale_folder("sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.select("doc_id").distinct().count() == docs.select("text").distinct().count() == counts[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_run(spark):
    assert corpus_pipeline.run(spark, scale_folder("sf0.001")).count() > 0
