import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Row

from gatetally.llm import queries
from gatetally.llm.decontamination import (
    BenchmarkBlock,
    SearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.builders import to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def apply_random_edits(item: str, n_edits: int, rng: random.Random) -> str:
    words = item.split()
    for index in rng.sample(range(len(words)), n_edits):
        new_word = f"new{rng.getrandbits(20)}"
        words[index] = rng.choice(["", new_word, f"{new_word} {words[index]}"])
    return " ".join(words)


def min_substring_edit_distance(item: str, text: str) -> int:
    """Return the minimum word edit distance from `item` to any span of `text`, using full DP."""
    item_words, text_words = (re.findall(r"[^\W_]+", s.lower()) for s in (item, text))
    row = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("lengths", [(5, 7, 9), (15, 20, 29), (40, 70), (150,)])
def test_meets_target_recall_at_max_allowed_edits(lengths):
    rng = random.Random(lengths[0])
    items = [prose(n, rng.choice(lengths)) for n in range(400)]
    texts = [
        f"{prose(n + 500, n % 30)} {apply_random_edits(item, len(item.split()) * 15 // 100, rng)} and so on"
        for n, item in enumerate(items)
    ]
    block = BenchmarkBlock(
        [Row(item_id=n, text=item) for n, item in enumerate(items)], SearchConfig()
    )
    leaks_per_text = block.leaks(pa.array(texts)).to_pylist()
    hits = [
        n in [leak["item_id"] for leak in leaks]
        for n, leaks in enumerate(leaks_per_text)
    ]
    assert sum(hits) >= 0.94 * len(hits)
    for text, leaks in zip(texts[:40], leaks_per_text):
        assert all(
            leak["edits"] == min_substring_edit_distance(items[leak["item_id"]], text)
            for leak in leaks
        )


def test_matches_exact_copy_at_any_offset_and_rejects_copies_over_edit_limit():
    item = prose(1, 40)
    block = BenchmarkBlock([Row(item_id=1, text=item)], SearchConfig())
    copies = [f"{prose(2, offset)} {item}" for offset in range(25)]
    assert (
        block.leaks(pa.array(copies)).to_pylist() == [[{"item_id": 1, "edits": 0}]] * 25
    )
    words = item.split()
    over_limit_texts = [
        " ".join(words[:33] + ["other"] * 7),
        " ".join(words[:30]),
        " ".join(words[30:]),
    ]
    assert block.leaks(pa.array(over_limit_texts)).to_pylist() == [[], [], []]


@pytest.mark.parametrize("block_chars", [200, 1 << 20])
def test_finds_leaks_among_edge_case_rows_regardless_of_block_size(spark, block_chars):
    short_item, long_item = prose(1, 16), prose(2, 90)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, prose(3, 20)),
    ]
    reformatted_item = "“" + short_item.upper().replace(" ", ",\n") + "!”"
    contaminated_texts = [
        reformatted_item,
        f"{LONG_TEXT} {long_item} {LONG_TEXT} {short_item} {short_item}",
        prose(3, 20),
    ]
    rows = with_edge_case_rows(contaminated_texts)
    docs = with_conflicting_columns(make_documents_df(spark, rows), "leaks")
    config = SearchConfig(block_chars=block_chars)
    leaks_df = find_leaks(docs, make_benchmark_df(spark, items), config).selectExpr(
        "doc_id", "leaks.item_id"
    )
    expected = dict(zip(contaminated_texts, ([1], [1, 2], [None])))
    assert to_sorted_tuples(leaks_df) == sort_rows(
        (i, expected.get(text, [])) for i, text in rows
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items), config)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows) - 4)


@pytest.mark.parametrize("block_chars", [1, 1 << 20])
def test_deduplicates_item_variants_keeping_min_edit_distance(spark, block_chars):
    item = prose(1, 30)
    items = make_benchmark_df(
        spark, [(7, f"{item} a"), (7, f"{item}...!"), (7, f"{item} and more")]
    )
    docs = make_documents_df(spark, [(1, item), (1, item), (2, prose(2))])
    leaks_df = find_leaks(docs, items, SearchConfig(block_chars=block_chars))
    actual_df = leaks_df.selectExpr("doc_id", "leaks.item_id", "leaks.edits")
    assert to_sorted_tuples(actual_df) == [(1, [7], [0]), (1, [7], [0]), (2, [], [])]


@pytest.mark.parametrize("block_chars", [30, 1 << 20])
def test_short_items_match_exactly_or_are_logged_as_skipped(spark, caplog, block_chars):
    # These questions are synthetic test data.
    questions = [
        "哪一颗行星离太阳最近？",
        "Define mitochondrial DNA.",
        "Define mitochondrial fission",
    ]
    items = make_benchmark_df(spark, enumerate([*questions, "Yes", "of the", "?!"]))
    expected = {
        "老师问哪一颗行星离太阳最近的时候": [0],
        "😀 DEFINE,\n mitochondrial  dna; define mitochondrial fission": [1, 2],
        "Yes, of the two: define mitochondrial": [],
        "DNA, or define mitochondrial RNA": [],
        None: [],
    }
    docs = make_documents_df(spark, enumerate(expected))
    config = SearchConfig(block_chars=block_chars)
    leaks_df = find_leaks(docs, items, config).selectExpr("doc_id", "leaks.item_id")
    assert to_sorted_tuples(leaks_df) == list(enumerate(expected.values()))
    assert "3 benchmark items are too short" in caplog.text
    assert to_sorted_tuples(drop_contaminated(docs, items, config), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_short_item_leaks_match_substring_search():
    texts = [prose(n, 30) for n in range(100)]
    items = [
        " ".join(text.split()[n % 27 :][: 1 + n % 4]) for n, text in enumerate(texts)
    ] * 2
    rows = [Row(item_id=n, text=item) for n, item in enumerate(items)]
    leaks_per_text = (
        BenchmarkBlock(rows, SearchConfig()).leaks(pa.array(texts)).to_pylist()
    )
    assert sum(map(len, leaks_per_text)) > 50
    for text, leaks in zip(texts, leaks_per_text):
        expected = {
            n for n, item in enumerate(items) if len(item) >= 16 and item in text
        }
        assert {leak["item_id"] for leak in leaks} == expected


def test_task_loads_one_block_regardless_of_block_count(spark, capsys):
    items = make_benchmark_df(spark, [(n, prose(n, 20)) for n in range(3)])
    docs = make_documents_df(spark, [(n, prose(n, 20)) for n in range(4)])
    clean_df = drop_contaminated(docs, items, SearchConfig(block_chars=1))
    clean_df.explain()
    assert capsys.readouterr().out.count("over_chunks(") == 1
    assert to_sorted_tuples(clean_df, "doc_id") == [(3,)]


def test_empty_tables(spark):
    rows, empty_rows = [(1, prose(1))], []
    assert to_sorted_tuples(
        find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, empty_rows))
    ) == [(1, [])]
    assert to_sorted_tuples(
        find_leaks(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, rows)
        )
    ) == [(1, [])]
    assert find_leaks(
        make_documents_df(spark, empty_rows), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_finds_benchmark_leaks_in_sample_documents(spark, small_dir):
    docs = to_sorted_tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    items = dict(to_sorted_tuples(spark.read.parquet(f"{small_dir}/benchmark.parquet")))
    leaks_by_doc = dict(
        to_sorted_tuples(queries.benchmark_leaks(spark, small_dir), "doc_id", "leaks")
    )
    assert any(leaks_by_doc.values())
    for doc_id, text in docs:
        leaks = {
            int(item_id): int(edits)
            for item_id, edits in re.findall(r"(\d+):(\d+)", leaks_by_doc[doc_id])
        }
        assert {
            item_id for item_id, item_text in items.items() if item_text in text
        } <= leaks.keys()
        assert all(
            min_substring_edit_distance(items[item_id], text) == edits
            for item_id, edits in leaks.items()
        )
