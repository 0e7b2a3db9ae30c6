import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatetally.llm import queries, token_counts
from gatetally.llm.pretokens import ByteLevelBpe
from gatetally.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    fit_counter,
)
from tests.builders import to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'stmdaZ1²é日😀!_\n\t\r\x1c\x85\xa0 ​́\x00\U0001e4d0\U00016ea0",
    *(
        "'re",
        "'ve",
        "'ll",
        "'S",
        "'l",
        " ",
        " ",
        "  ",
        "<|endoftext|>",
        "<|endoftext",
        "the",
    ),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_edge_case_string_counts_match_reference_tokenizer(
    tokenizer_file, library_count
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(20_000)
    ]
    counter = TokenCounter(
        tokenizer_file.read_text("utf-8"), TokenCountTable([], []), cache_entries=8
    )
    assert counter.counts(pa.array(texts)).tolist() == list(map(library_count, texts))
    assert counter.counts(pa.array([""])).tolist() == [0]


def test_lookup_table_returns_stored_counts_and_zero_for_missing_keys():
    pretokens = [str(n).encode() for n in range(4096)]
    table = TokenCountTable(pretokens, [len(pretoken) for pretoken in pretokens])
    assert table.get([*pretokens, b"", b"-1"]).tolist() == [*map(len, pretokens), 0, 0]
    assert table.keys.nbytes + table.lengths.nbytes == 18 * 4096


def test_edge_case_rows_match_reference_tokenizer(
    spark, tokenizer_file, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_TASK", 2)
    rows = with_edge_case_rows([*map(prose, range(20)), "it's <|endoftext|> over  "])
    docs = with_conflicting_columns(make_documents_df(spark, rows), "n_tokens", "value")
    counter = fit_counter(docs, tokenizer_file, table_entries=4, cache_entries=100)
    lengths = counter.table.get([b" the", b" of", b" and", b" to", b" over"])
    assert lengths.tolist() == [1, 1, 1, 1, 0]
    expected = (
        (i, len((text or "").encode()), library_count(text)) for i, text in rows
    )
    assert to_sorted_tuples(count_tokens(docs, counter)) == sort_rows(expected)


def test_counter_fitted_on_empty_table_counts_unseen_texts(spark, tokenizer_file):
    counter = fit_counter(make_documents_df(spark, []), tokenizer_file)
    assert count_tokens(make_documents_df(spark, []), counter).isEmpty()
    assert to_sorted_tuples(
        count_tokens(make_documents_df(spark, [(1, "Hello world")]), counter)
    ) == [(1, 11, 2)]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(tokenizer_file.with_name("word_bpe_49k.json").read_text("utf-8"))


def test_sample_documents_match_reference_tokenizer(spark, small_dir, library_count):
    rows = to_sorted_tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = sort_rows((i, (n := library_count(text)), n > 512) for i, text in rows)
    assert (
        to_sorted_tuples(queries.document_tokens(spark, small_dir).drop("n_bytes"))
        == expected
    )
