"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Split the 64 bits into a ring of m segments. If two fingerprints are within Hamming distance t, then
from some starting segment, every chain of l consecutive segments differs in at most l * t / m bits
(Qin and Xiao, "Pigeonring", 2018). Only pairs with such a chain need the full comparison.

A chain's distance thresholds allow only a few segments to differ, and the rest form the join key.
By default the key is 48 bits, which keeps buckets small across billions of fingerprints and within
large near-duplicate clusters. Identical fingerprints are deduplicated before the join.
"""

import operator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from gatetally.llm.batches import make_text_udf
from gatetally.llm.columns import pack_rows
from gatetally.operators.components import connected_components
from gatetally.operators.dedup import top_n_by
from gatetally.operators.joins import join_many_to_one
from gatetally.session import staged

BITS = 64
SEED = 42

_SHINGLES_PER_BATCH = 0xFFFF


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 8,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each row.

    Fingerprints within `max_distance` bits are connected, and `component_id` is the minimum id in
    the component, or null if all its ids are null. Null or empty text has fingerprint zero and is
    matched normally. Duplicate rows are preserved, and other columns are not read.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = _with_connected_component(fingerprints, max_distance, num_segments)
    component_ids = clustered.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    joined = join_many_to_one(clustered, component_ids, ["family"], "inner")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 8,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each component, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    clustered = _with_connected_component(
        _compute_fingerprints(docs, shingle_words), max_distance, num_segments
    )
    key_cols = list(_row_identity_columns())
    min_key = F.min(struct(isnull("doc_id"), *key_cols))
    representatives = clustered.groupBy("family").agg(
        *(min_key[name].alias(name) for name in key_cols)
    )
    # Duplicates are dropped map-side before a single shuffle, which the join then reuses.
    tiebreaker = to_json(col("row").dropFields("text"))
    deduped = top_n_by(
        pack_rows(docs, **_row_identity_columns()), key_cols, [tiebreaker], 1
    )
    return deduped.join(representatives, key_cols, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: each bit is set if it is set in more than half of the shingle hashes.

    ASCII letters are lowercased. Text with fewer than `shingle_words` words forms one shingle.
    """
    tokens = text.lower().split()
    shifted = [tokens[i:] for i in range(min(shingle_words, len(tokens)))]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int = 8
) -> DataFrame:
    """Return all fingerprint pairs (`low` < `high`) within `max_distance`. Pairs may repeat."""
    candidates = find_chain_candidates(fingerprints, max_distance, num_segments)
    return candidates.filter(
        bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance
    )


def find_chain_candidates(
    fingerprints: DataFrame, max_distance: int, num_segments: int = 8
) -> DataFrame:
    """Return pairs with a chain of `num_segments - 1` segments within every prefix threshold."""
    if BITS % num_segments or not 0 <= max_distance < num_segments or num_segments < 2:
        raise ValueError("segments must divide 64, and exceed both 1 and max_distance")
    width = BITS // num_segments
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments)
    ]
    probes = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("turn", explode(lit(list(range(0, BITS, width)))))
        .select("*", posexplode(_key_masks(thresholds, width)).alias("shape", "mask"))
    )
    rotated = _rotate_bits(col("fingerprint"), col("turn"))
    probes = probes.withColumn("key", rotated.bitwiseAND(col("mask"))).drop("mask")
    low, high = (
        probes.withColumnRenamed("fingerprint", side) for side in ("low", "high")
    )
    diff_bits = _rotate_bits(col("low").bitwiseXOR(col("high")), col("turn"))
    prefix_checks = (
        bit_count(diff_bits.bitwiseAND((1 << length * width) - 1)) <= threshold
        for length, threshold in enumerate(thresholds, 1)
    )
    pairs = low.join(high.hint("merge"), ["key", "turn", "shape"])
    is_candidate = reduce(operator.and_, prefix_checks, col("low") < col("high"))
    return pairs.filter(is_candidate).select("low", "high")


def _key_masks(thresholds: list[int], width: int) -> Column:
    """Return a bitmask of the segments that must match, for each allowed set of differing ones."""
    masks = []
    for differing in combinations(range(len(thresholds)), thresholds[-1]):
        if all(
            n_diffs <= thresholds[segment]
            for n_diffs, segment in enumerate(differing, 1)
        ):
            matching = set(range(len(thresholds))) - set(differing)
            masks.append(
                sum(((1 << width) - 1) << segment * width for segment in matching)
            )
    return lit(masks).cast("array<long>")


def _rotate_bits(bits: Column, shift: Column) -> Column:
    low_bits = call_function("shiftrightunsigned", bits, shift)
    return low_bits.bitwiseOR(call_function("shiftleft", bits, BITS - shift))


def _row_identity_columns() -> dict[str, Column]:
    """Return non-null key columns that distinguish rows even when ids are duplicated or null."""
    return {"id": zeroifnull("doc_id"), "content": xxhash64("doc_id", "text")}


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, "long")
    columns = _row_identity_columns() | {"fingerprint": fingerprint_udf("text")}
    return staged(docs.select("doc_id", "text").withColumns(columns).drop("text"))


def _with_connected_component(
    fingerprints: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Add `family`, the minimum fingerprint in each row's connected component."""
    components = connected_components(
        find_close_pairs(fingerprints, max_distance, num_segments), "low", "high"
    )
    joined = join_many_to_one(
        fingerprints, components.toDF("fingerprint", "family"), ["fingerprint"]
    )
    return joined.withColumn("family", coalesce("family", "fingerprint"))
