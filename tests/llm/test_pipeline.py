"""The corpus pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from demand_analytics.llm import queries
from demand_analytics.llm.texts import stored


def test_stages_keep_the_columns_and_never_add_rows(spark, odd):
    docs = queries.table(spark, odd, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd), "stage")
        assert 0 < docs.count() <= rows
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
        rows = docs.count()
    assert docs.where("n_tokens * 4 != octet_length(ids)").count() == 0
    assert corpus_pipeline.run(spark, odd).count() == rows
