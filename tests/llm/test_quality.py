import re
from collections import Counter

from gatetally.llm import quality, queries
from gatetally.llm.columns import WORD_PATTERN
from gatetally.statements import build_statement
from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import (
    LONG_TEXT,
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rows = with_edge_case_rows(
        [
            "a b c d e f a b c d e",
            "a a a a a",
            "a a a a a a",
            "<#>",
            f"{LONG_TEXT} {LONG_TEXT}",
        ]
    )
    quality_df = quality.assess_quality(
        with_conflicting_columns(
            make_documents_df(spark, rows), "verdict", "n_words", "kept"
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert to_sorted_tuples(quality_df, *columns) == sort_rows(
        (i, *reference_quality_counts(text)) for i, text in rows
    )


def test_each_rule_rejects_only_its_target_document(spark):
    words = prose(1, 100).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 100, 10)]
    failing_text_by_rule = {
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 5 for word in words
        ),
        "symbols_per_word": " ".join(
            word if len(word) < 4 else f"{word}#" for word in words
        ),
        "stop_word_share": " ".join(word for word in words if len(word) > 3),
        "capital_share": " ".join(
            word if len(word) < 4 else word.upper() for word in words
        ),
        "non_letter_share": " ".join(
            f"{word} {n}.000.000" for n, word in enumerate(words)
        ),
        "duplicate_line_share": "\nmenu\n".join(lines),
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    assert failing_text_by_rule.keys() == {rule.signal for rule in quality.RULES}
    quality_df = quality.assess_quality(
        make_documents_df(
            spark, enumerate(["\n".join(lines), *failing_text_by_rule.values()])
        )
    )
    expected = [
        (0, True, []),
        *((i, False, [name]) for i, name in enumerate(failing_text_by_rule, 1)),
    ]
    assert to_sorted_tuples(quality_df, "doc_id", "kept", "failed_rules") == expected


def test_accepts_one_duplicate_line_out_of_three(spark):
    assert (
        quality.filter_by_quality(
            make_documents_df(spark, [(1, f"Title\n{prose(1)}\nTitle")])
        ).count()
        == 1
    )


def test_base_rules_apply_at_exact_thresholds_with_any_rule_set(spark):
    wrap_in_repeated_ngram = "a b c d e {} a b c d e".format
    texts = [
        prose(1, 9),
        prose(1, 10),
        wrap_in_repeated_ngram(prose(2, 39)),
        wrap_in_repeated_ngram(prose(2, 40)),
        None,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)), "kept")
    assert to_sorted_tuples(
        quality.filter_by_quality(docs, rules=()), "doc_id", "kept"
    ) == [(1, "mine"), (3, "mine")]
    assert to_sorted_tuples(
        quality.filter_by_quality(docs, [quality.Rule("n_words", most=10)]), "doc_id"
    ) == [(1,)]
    assert quality.assess_quality(make_documents_df(spark, [])).isEmpty()


def test_query_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    quality.assess_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1, "the text is split into words once"


def test_sample_documents_match_reference_sql_and_labels(spark, small_dir):
    quality_df = queries.quality_verdicts(spark, small_dir)
    expected = run_sql(small_dir, build_statement("quality_counts"))
    assert_same_rows(quality_df, expected, ignoring=("kept", "failed_rules"))
    labelled_df = quality_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
