"""The documents in this module, including the embedded password, are synthetic test data."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from gatetally.session import staged
from tests.builders import make_df, to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

QUESTION = prose(100, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    dirty_texts = [
        "too short",
        prose(0),
        f"{prose(101)} {QUESTION}",
        f"{prose(102)} password=Hunter2Hunter2",
    ]
    rows = [
        (n, text, "ab"[n % 8 == 0])
        for n, text in enumerate([*map(prose, range(40)), *dirty_texts])
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = staged(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        changes.append(
            (to_sorted_tuples(input_df.exceptAll(docs), "doc_id"), docs.count())
        )
    assert changes == [([(40,)], 43), ([(41,)], 42), ([(42,)], 41), ([(43,)], 41)]
    redacted = f"{prose(102)} [SECRET]"
    assert to_sorted_tuples(docs.filter("doc_id = 43"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]

    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.select(docs.columns).subtract(docs).isEmpty()
    source_counts = dict(to_sorted_tuples(mixed_df.groupBy("source").count()))
    assert (
        source_counts["a"] < 36
        and source_counts["b"] > 5
        and 39 <= sum(source_counts.values()) <= 41
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    rows = with_edge_case_rows([prose(1)])
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "n_chars",
        "kept",
        "fingerprint",
        "spans",
        "weight",
    )
    expected = {"quality_rules": 5, "simhash_near_dedup": len(rows) - 3}.get(
        name, len(rows)
    )
    assert len(to_sorted_tuples(stage(spark, docs, folder))) == expected
    assert stage(spark, staged(docs.limit(0)), folder).isEmpty()
