"""The insults in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from gatetally.llm import queries, toxicity
from tests.builders import make_df, to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

INSULTS = ["blockhead", "numbskull", "chucklefish"]


def make_text_with_insults(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    for insult in rng.choices(insults, k=3) if insults else []:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, make_text_with_insults(n, INSULTS if n % 5 == 0 else []))
        for n in range(300)
    ]
    labels = make_df(
        spark,
        doc_id=[*range(301), 0, 1, None],
        toxic=[*[1, 0, 0, 0, 0] * 60, 0, 0, None, 1],
    )
    return (
        with_conflicting_columns(
            make_documents_df(spark, [*rows, rows[0], (300, None)]), "toxic", "draw"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit(*examples)


def test_subwords_are_3_to_6_character_ngrams_within_words():
    text_indices, buckets = toxicity.hash_subwords(
        pa.array(["", "AB, c", "ab\nC", "abcde"])
    )
    assert np.bincount(text_indices).tolist() == [0, 3 + 1, 3 + 1, 5 + 4 + 3 + 2]
    assert sorted(buckets[text_indices == 1]) == sorted(buckets[text_indices == 2])


def test_score_is_softmax_of_projected_mean_embedding(model):
    texts = pa.array([f"{prose(1, 60)} blockhead"])
    embeddings = dict(zip(model.buckets, model.embeddings))
    mean_embedding = np.mean(
        [embeddings.get(b, np.zeros(16)) for b in toxicity.hash_subwords(texts)[1]],
        axis=0,
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert model.scores(texts)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_generalizes_to_unseen_texts_and_misspellings(model):
    def compute_flag_rate(insults: list[str]) -> float:
        texts = pa.array(
            [make_text_with_insults(seed, insults) for seed in range(1000, 1100)]
        )
        return (model.scores(texts) >= 0.5).mean()

    assert compute_flag_rate([]) == 0
    assert compute_flag_rate(INSULTS) == 1
    assert compute_flag_rate(["BLOCKHEAAD", "nummbskull", "chucklefissh"]) > 0.9


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = with_edge_case_rows([prose(1), f"{prose(2, 20_000)} {'numbskull ' * 1500}"])
    scores = toxicity.score(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "predicted"),
        model,
    )
    assert scores.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert to_sorted_tuples(scores.filter("predicted = 1"), "doc_id") == [(1,)]
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()


def test_training_does_not_depend_on_partitioning(examples, model):
    repartitioned_model = toxicity.fit(examples[0].repartition(5), examples[1])
    assert np.array_equal(repartitioned_model.embeddings, model.embeddings)


def test_fit_handles_empty_and_single_class_labels(examples):
    (docs, labels), texts = examples, pa.array(["", prose(1)])
    assert toxicity.fit(docs, labels.limit(0)).scores(texts).tolist() == [0.5, 0.5]
    assert (toxicity.fit(docs, labels.filter("toxic = 0")).scores(texts) < 0.5).all()


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    labelled_df = scores.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    flag_rate_by_label = dict(
        to_sorted_tuples(labelled_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.02
