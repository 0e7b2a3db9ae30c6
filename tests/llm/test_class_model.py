import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from gatetally.llm import class_model, queries
from gatetally.statements import build_statement
from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

GRAMMAR = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "bites", "fears"],
]
SMALL_SHAPE = class_model.ModelConfig(classes=6, least_count=2, sweeps=2)


def sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(word_class) for word_class in GRAMMAR * 6 + GRAMMAR[:2])


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")),
        "",
    ]


def build_reference_scorer(
    train_texts: list[str | None], model: class_model.ClassModel, n_classes: int
):
    """Build a scorer from raw counts, using the model only for its word class assignments."""
    token_stream = ["", *(token for text in train_texts for token in tokens(text))]
    class_ids = model.classes_of(token_stream)
    word_counts = Counter(token_stream[1:])
    class_counts = Counter(class_ids[1:])
    bigram_counts = Counter(pairwise(class_ids))
    class_vocab_sizes = Counter(model.classes_of(list(word_counts)))
    smoothed_counts = [
        class_counts[c] + 0.1 * (class_vocab_sizes[c] + (c > 0))
        for c in range(n_classes)
    ]

    def transition_prob(a: int, b: int) -> float:
        prior = smoothed_counts[b] / sum(smoothed_counts)
        return (
            0.9 * (bigram_counts[a, b] / class_counts[a] if class_counts[a] else prior)
            + 0.1 * prior
        )

    def score(text: str | None) -> tuple:
        words = tokens(text)
        class_bigrams = pairwise(model.classes_of(["", *words]))
        smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
        return (
            len(words),
            sum(word in word_counts for word in words),
            sum(
                math.log10((word_counts[word] + 0.1) / smoothed_total) for word in words
            ),
            sum(
                math.log10(
                    transition_prob(a, b)
                    * (word_counts[word] + 0.1)
                    / smoothed_counts[b]
                )
                for word, (a, b) in zip(words, class_bigrams)
            ),
        )

    return score


def test_exchange_clustering_learns_parts_of_speech_and_word_order(spark):
    docs = make_documents_df(spark, ((n, sentences(n)) for n in range(100)))
    model = class_model.fit(docs, replace(SMALL_SHAPE, classes=4, sweeps=8))
    assert sorted(
        tuple(set(model.classes_of(word_class))) for word_class in GRAMMAR
    ) == [(1,), (2,), (3,)]
    reversed_text = " ".join(reversed(sentences(100).split()))
    scores = class_model.score(
        make_documents_df(spark, enumerate([sentences(100), reversed_text])), model
    )
    (_, base_score, perplexity), (_, reversed_base_score, reversed_perplexity) = (
        to_sorted_tuples(scores, "doc_id", "base_score", "perplexity")
    )
    assert base_score == pytest.approx(reversed_base_score)
    assert perplexity < 5 < 50 < reversed_perplexity


def test_frequent_words_are_clustered_by_their_own_contexts(spark):
    """Nouns and verbs share the same suffix, and both include very long words."""
    nouns, verbs = (
        [f"{prefix * (1 + n % 70)}{n}ing" for n in range(3000)] for prefix in "nv"
    )
    texts = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)] * 10
    docs = make_documents_df(spark, enumerate(texts))
    model = class_model.fit(docs)
    assert set(model.scorer.units.words.to_pylist()) == {
        "",
        "the",
        "will",
        *nouns,
        *verbs,
    }
    assert not set(model.classes_of(nouns)) & set(model.classes_of(verbs))
    reference_scorer = build_reference_scorer(
        texts, model, class_model.ModelConfig().classes
    )
    scores = class_model.score(docs.filter("doc_id = 2999"), model).drop(
        "doc_id", "perplexity"
    )
    assert np.allclose(
        to_sorted_tuples(scores), [reference_scorer(texts[2999])], rtol=1e-9
    )
    repartitioned_model = class_model.fit(docs.repartition(5))
    assert np.array_equal(repartitioned_model.scorer.class_of, model.scorer.class_of)


def test_frequent_suffixes_of_rare_words_become_clustering_units(spark):
    suffixes = [f"{n:03x}" for n in range(1500)]
    docs = make_documents_df(
        spark, enumerate(f"x{suffix} y{suffix}" for suffix in suffixes)
    )
    model = class_model.fit(docs, class_model.ModelConfig(least_count=2, sweeps=0))
    assert model.scorer.units.endings.to_pylist() == suffixes


@pytest.mark.parametrize("head_words", [0, 1 << 17])
def test_scores_match_reference_regardless_of_broadcast_vocab_size(spark, head_words):
    rows = with_edge_case_rows([*map(sentences, range(10)), *map(prose, range(30))])
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "parts", "rare", "score", "word", "n"
    )
    model = class_model.fit(
        docs.filter("doc_id % 3 > 0"), replace(SMALL_SHAPE, head_words=head_words)
    )
    reference_scorer = build_reference_scorer(train_texts, model, SMALL_SHAPE.classes)
    expected = sorted((doc_id or 0, *reference_scorer(text)) for doc_id, text in rows)
    actual = sorted(
        to_sorted_tuples(
            class_model.score(docs, model).drop("perplexity").fillna(0, "doc_id")
        )
    )
    assert np.allclose(actual, expected, rtol=1e-9)


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = class_model.fit(empty_df, SMALL_SHAPE)
    ((n_tokens, n_known, base_score, score),) = to_sorted_tuples(
        class_model.score(make_documents_df(spark, [(1, "two words")]), model).drop(
            "doc_id", "perplexity"
        )
    )
    assert (n_tokens, n_known, base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -10 < score <= 0
    assert class_model.score(empty_df, model).isEmpty()


def test_sample_scores_match_reference_sql_and_beat_unigram_on_held_out(
    spark, small_dir
):
    scores = queries.language_model_scores(spark, small_dir)
    expected = run_sql(small_dir, build_statement("unigram_scores"))
    assert_same_rows(scores, expected, ignoring=("score", "perplexity"))
    gain = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.2
