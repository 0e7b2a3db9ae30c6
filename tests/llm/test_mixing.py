from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gatetally.llm.mixing import DRAW_COLUMNS, MixConfig, SourceSizeHistogram, mix
from tests.builders import to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

SHARES = SourceSizeHistogram(
    np.array([100.0, 900.0, 8100.0]), np.array([1.0, 2.0, 1.0])
)
SOURCES = ["hot"] * 810 + ["mild"] * 90 + [None] * 90 + ["rare"] * 10


def test_exponent_meets_target_entropy():
    weights = np.array([1, 3, 3, 9]) / 16
    config = MixConfig(target_entropy=-weights @ np.log2(weights), max_epochs=100)
    assert SHARES.exponent(config, 10_000) == pytest.approx(0.5)


def test_max_epochs_overrides_target_entropy():
    assert SHARES.exponent(
        MixConfig(gap_closed=1, max_epochs=6.25), 10_000
    ) == pytest.approx(0.5)
    assert SHARES.exponent(
        MixConfig(target_entropy=9, max_epochs=100), 10_000
    ) == pytest.approx(0)
    assert SHARES.exponent(MixConfig(target_entropy=0), 10_000) == 1
    with pytest.raises(ValueError, match="passes"):
        SHARES.exponent(MixConfig(max_epochs=2), 20_001)


def test_source_quotas_are_filled_by_full_epochs_and_one_partial_epoch(spark):
    docs = make_documents_df(
        spark, ((n, prose(n, 10), source) for n, source in enumerate(SOURCES))
    )
    config = MixConfig(budget_tokens=8000, gap_closed=1, max_epochs=5, block_tokens=70)
    draws = to_sorted_tuples(
        mix(docs, config), "source", "doc_id", "epoch", "progress", "block", "weight"
    )
    assert Counter(draw[0] for draw in draws) == {
        "hot": 450,
        "mild": 150,
        None: 150,
        "rare": 50,
    }
    draws_per_doc = Counter(draw[:2] for draw in draws)
    repeat_histogram = Counter(
        (source, count) for (source, _), count in draws_per_doc.items()
    )
    assert repeat_histogram == {
        ("hot", 1): 450,
        ("mild", 1): 30,
        ("mild", 2): 60,
        (None, 1): 30,
        (None, 2): 60,
        ("rare", 5): 10,
    }
    assert {draw[0]: draw[5] for draw in draws}["hot"] == pytest.approx(9 / 16)

    first_half_counts = Counter(draw[0] for draw in draws if draw[3] < 0.5)
    assert (
        225 <= first_half_counts["hot"] < 245 and 75 <= first_half_counts["mild"] < 95
    )
    mild_blocks = sorted({draw[2:5] for draw in draws if draw[0] == "mild"})
    block_orders = [
        [block for epoch, _, block in mild_blocks if epoch == n][:5] for n in (0, 1)
    ]
    assert block_orders[0] != block_orders[1]

    repartitioned_mix_df = mix(docs.repartition(7), config)
    assert (
        to_sorted_tuples(
            repartitioned_mix_df,
            "source",
            "doc_id",
            "epoch",
            "progress",
            "block",
            "weight",
        )
        == draws
    )


def test_exponent_one_samples_each_edge_case_row_once_if_source_has_tokens(spark):
    rows = with_edge_case_rows([prose(1)])
    docs = make_documents_df(spark, [*rows, (50, prose(2), "other"), (51, "", "blank")])
    docs = with_conflicting_columns(docs, "origin", "lot", "quota", "epoch")
    mixed_df = mix(docs, MixConfig(gap_closed=0, block_tokens=5000))
    assert mixed_df.columns == [*docs.drop("epoch").columns, *DRAW_COLUMNS]
    expected = sort_rows((*row, "mine", 0) for row in [*rows, (50, prose(2))])
    assert to_sorted_tuples(mixed_df, "doc_id", "text", "lot", "epoch") == expected


def test_supports_custom_token_column_and_empty_table(spark):
    docs = make_documents_df(spark, ((n, None, "only") for n in range(10)))
    assert mix(docs, MixConfig(budget_tokens=175), tokens=lit(7)).count() == 25
    assert mix(make_documents_df(spark, [])).isEmpty()
