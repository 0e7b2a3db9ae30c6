import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from gatetally.llm import queries, simhash
from tests.builders import evaluate_expression, make_df, to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_connected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(set(fingerprints), 2):
        if hamming_distance(left, right) <= 2:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    return sort_rows(
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in doc_fingerprints
                    if other_fp in components[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


@pytest.mark.parametrize(("most", "segments"), [(0, 2), (1, 8), (2, 4), (2, 8), (3, 8)])
def test_finds_all_pairs_within_max_hamming_distance(spark, most, segments):
    fingerprints = make_clustered_fingerprints()
    pairs = simhash.find_close_pairs(
        make_df(spark, fingerprint=fingerprints), most, segments
    )
    expected = {
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= most
    }
    assert set(to_sorted_tuples(pairs)) == expected


def test_chain_over_distance_threshold_is_pruned_before_full_comparison(spark):
    def count_candidates(fingerprint: int) -> int:
        return simhash.find_chain_candidates(
            make_df(spark, fingerprint=[0, fingerprint]), 2
        ).count()

    assert count_candidates(0b11 << 32 | 0b11) == 0
    assert count_candidates(0b01 << 32 | 0b11) > 0


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = evaluate_expression(spark, xxhash64("x"), ["one two é"]).values()
    assert simhash.fingerprint("ONE\ttwo  é\n".encode(), 3) == expected


def test_connected_components_match_all_pairs_reference(spark):
    words = prose(1, 700).split()
    overlapping_texts = [" ".join(words[start : start + 600]) for start in range(40)]
    rows = with_edge_case_rows(
        [prose(2), prose(2).title(), *overlapping_texts, prose(3)]
    )
    expected = reference_connected_components(rows)
    fingerprints = {doc_id: fp for doc_id, fp, _ in expected}
    assert any(
        min_doc_id and hamming_distance(fp, fingerprints[min_doc_id]) > 2
        for _, fp, min_doc_id in expected
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "family", "identity"
    )
    assert to_sorted_tuples(simhash.find_near_duplicates(docs)) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, text_a, "b"),
        (5, text_a, "a"),
        (7, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (8, ""), (5, prose(3))]), "identity"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text_a, "a"),
        (5, prose(3), None),
        (8, "", None),
        (None, text_b, None),
    ]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "source") == sort_rows(
        expected
    )
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_document_groups_match_reference(spark, tiny_dir):
    rows = to_sorted_tuples(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (i, f"{fp % 2**64:016x}", min_doc_id)
        for i, fp, min_doc_id in reference_connected_components(rows)
    ]
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, tiny_dir)
    ) == sort_rows(expected)
