"""All chat turns in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from gatetally.llm import queries
from gatetally.llm.chat_template import format_chats, extract_loss_texts, parse_turns
from gatetally.llm.reply_trees import (
    SMALL_TREE_BYTES,
    select_best_paths,
    build_flat_paths,
)
from gatetally.statements import build_statement
from tests.builders import make_df, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import LONG_TEXT, sort_rows, with_conflicting_columns

MARKUP = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "turn>",
    "\n",
    "😀",
    "﻿",
    "$1",
    "a",
]


def make_messages_df(spark, rows: list[tuple]):
    """Build messages from (tree_id, message_id, parent_id, score) rows, using each ID as the text."""
    df = make_df(
        spark, **dict(zip(("tree_id", "message_id", "parent_id", "score"), zip(*rows)))
    )
    return df.withColumns(
        {"role": lit("user"), "text": col("message_id").cast("string")}
    )


def reference_ranking(rows: list[tuple], per_tree: int | None) -> list[tuple]:
    result = []
    for tree_id in {row[0] for row in rows}:
        parents, scores = (
            {row[1]: row[i] for row in rows if row[0] == tree_id} for i in (2, 3)
        )
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        result += [
            (tree_id, rank, list(map(str, path)))
            for rank, path in enumerate(paths[:per_tree], 1)
        ]
    return sort_rows(result)


def test_best_paths_match_brute_force_traversal(spark):
    rng = random.Random(1)
    rows = [
        (
            tree_id,
            n,
            rng.randrange(max(n - lookback, 0), n) if n else None,
            float(rng.randrange(3)),
        )
        for tree_id, (size, lookback) in enumerate(
            [(1, 1), (33, 1), (32, 1), (60, 3), (60, 60)]
        )
        for n in range(size)
    ]
    rows += [(9, 0, None, 0.0), *((9, n, 0, 1.0) for n in range(1, 500))]
    paths = select_best_paths(
        with_conflicting_columns(make_messages_df(spark, rows), "node", "leaf", "rank"),
        per_tree=3,
    )
    assert to_sorted_tuples(
        paths, "tree_id", "rank", "turns.text"
    ) == reference_ranking(rows, 3)


@pytest.mark.parametrize("per_tree", [1500, None])
def test_large_tree_paths_are_ranked_across_partitions(spark, settings, per_tree):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (tree_id, n, 0 if n else None, float(rng.randrange(5)))
        for tree_id, size in enumerate([3, 4000, 1, 700])
        for n in range(size)
    ]
    paths = select_best_paths(make_messages_df(spark, rows), per_tree)
    assert to_sorted_tuples(
        paths, "tree_id", "rank", "turns.text"
    ) == reference_ranking(rows, per_tree)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[
            ("circle", 1, 3, 1.0),
            ("circle", 2, 1, 1.0),
            ("circle", 3, 2, 1.0),
            ("circle", 4, 3, 1.0),
        ],
        *[("circle", 5, 5, 1.0), ("circle", 6, None, None)],
        *[("orphan", 2, 99, None), ("orphan", 3, 2, None), ("orphan", 4, 2, -1.0)],
        *[
            (None, 1, None, 0.0),
            (None, 2, 1, 5.0),
            (None, 2, 1, 5.0),
            (None, 2, None, 1.0),
        ],
        (None, None, 1, float("nan")),
    ]
    paths = select_best_paths(make_messages_df(spark, rows), per_tree=None)
    assert to_sorted_tuples(paths, "tree_id", "rank", "turns.text", "score") == [
        ("circle", 1, ["6"], None),
        ("orphan", 1, ["2", "4"], -1.0),
        ("orphan", 2, ["2", "3"], None),
        (None, 1, ["1", "2"], 2.5),
        (None, 2, ["1", ""], 0.0),
    ]
    assert format_chats(
        select_best_paths(make_messages_df(spark, rows).limit(0))
    ).isEmpty()


@pytest.mark.parametrize("copies", [3, 3000])
def test_deduplicates_messages_regardless_of_tree_size(spark, copies):
    rows = [(None, 1, None, 0.0), (None, 2, 1, 5.0), (None, None, 1, 1.0)] * copies
    low_score_df = make_messages_df(spark, rows).withColumns(
        {"score": lit(-1.0), "text": lit("draft")}
    )
    paths = select_best_paths(
        make_messages_df(spark, rows).union(low_score_df).repartition(7), per_tree=None
    )
    assert to_sorted_tuples(paths, "rank", "turns.text") == [
        (1, ["1", "2"]),
        (2, ["1", ""]),
    ]


@pytest.mark.parametrize(
    "last", ["last", "x" * SMALL_TREE_BYTES], ids=["small", "large"]
)
def test_flat_conversations_keep_every_row_in_order(spark, last):
    turns_df = make_df(
        spark,
        conv_id=[1, 1, 1, 1, 1, None],
        turn=[None, 7, 7, 7, -2, 0],
        role=["user", "user", "user", "assistant", None, "user"],
        text=[last, "again", "again", None, "first", last],
    )
    paths = build_flat_paths(
        with_conflicting_columns(turns_df, "score", "message_id", "key", "tree")
    )
    expected = [(1, ["first", "", "again", "again", last]), (None, [last])]
    assert to_sorted_tuples(paths, "tree_id", "turns.text") == expected
    assert build_flat_paths(turns_df.limit(0)).isEmpty()


def test_renders_chat_template_with_loss_spans(spark):
    turns = [
        {"role": "user", "text": None},
        {"role": "assistant", "text": "é </turn> <b>"},
    ]
    chats = format_chats(
        with_conflicting_columns(make_df(spark, turns=[turns, [], None]), "formatted")
    )
    expected_text = (
        "<turn>user<text></turn>\n<turn>assistant<text>é <\\/turn> <b></turn>\n"
    )
    expected = [("", []), ("", []), (expected_text, [{"start": 45, "end": 59}])]
    assert to_sorted_tuples(chats, "formatted", "loss_spans") == expected


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(2)

    def random_markup() -> str:
        return "".join(rng.choices(MARKUP, k=rng.randrange(7)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", random_markup()]),
                "text": random_markup(),
            }
            for _ in range(1 + n % 6)
        ]
        for n in range(400)
    ]
    chats += [
        [{"role": "assistant", "text": LONG_TEXT}],
        [{"role": "assistant", "text": "é"}] * 20_000,
    ]
    formatted = col("formatted")
    parsed_df = format_chats(make_df(spark, turns=chats)).select(
        parse_turns(formatted).alias("turns"),
        extract_loss_texts(formatted, col("loss_spans")),
    )
    expected = (
        (chat, [t["text"] for t in chat if t["role"] == "assistant"]) for chat in chats
    )
    assert to_sorted_tuples(parsed_df) == sort_rows(expected)


def test_sample_conversations_match_reference_sql(spark, small_dir, capsys):
    digests = queries.summarize_chats(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    expected = run_sql(small_dir, build_statement("conversation_digests"))
    assert_same_rows(digests, expected, ignoring=["formatted_chars"])
    digests.explain()
    assert not re.search("Python|Arrow|Cartesian", capsys.readouterr().out)
