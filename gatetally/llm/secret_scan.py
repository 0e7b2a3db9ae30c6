"""Detect and redact credentials using only built-in functions.

Three regex patterns match likely credentials. In addition, every long token is tested for
randomness and reported if it is indistinguishable from a random key. Long substrings of a token
are tested too, since a key may follow a prefix or be embedded in a path.

P-value cutoffs are computed over the whole corpus with the Benjamini-Hochberg procedure: of the
tokens dismissed as non-random, at most `false_discovery_rate` are expected to be random keys. Test
power grows with length, so cutoffs are stratified by encoding and power-of-two length bucket.
Substrings, and tokens missing digits or a letter case, are mostly words. They get separate strata
so that their volume does not cause more real keys to be dismissed.

Texts are scanned twice and never shuffled; only a histogram of p-values is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gatetally.llm.columns import (
    extract_span_texts,
    let,
    extract_match_spans,
    extract_matches,
    empty_if_null,
    make_struct,
    cumulative_scan,
    span,
)
from gatetally.llm.randomness import run_randomness_tests

# Patterns for assignments to credential-like names, cloud access keys and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_RUN_PATTERN = "(?<![0-9a-f])[0-9a-f]{16,}"
MIN_ASSIGNED_VALUE_LENGTH = 12

# Matches any token long enough to be a key, regardless of the name it is assigned to.
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# Matches long substrings of a token that fit a single encoding's alphabet.
_KEY_RUN_PATTERNS = [
    f"(?<![{chars}])[{chars}]{{20,}}"
    for chars in ("A-Za-z0-9+/", "A-Za-z0-9_-", "A-Za-z0-9")
]

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Number of p-value bins. Bounds the histogram size; rounding up preserves the FDR guarantee.
_P_VALUE_STEPS = 10_000


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` (`kind`, `start`, `end`) for each row.

    Spans cover whole matches, use 0-based code point offsets, and are sorted by start, then kind:
    assign, access, hex, random. They may overlap, but random spans are never nested in each other.
    Null or empty text has no spans. Duplicate rows are scanned separately, null ids pass through,
    and other columns are not read.
    """
    cutoffs = compute_p_value_cutoffs(docs, false_discovery_rate)
    return docs.select(
        "doc_id", _find_secret_spans(empty_if_null("text"), cutoffs).alias("spans")
    )


def redact(
    docs: DataFrame, false_discovery_rate: float = 0.05, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of text detected by `find_secrets` with `placeholder`.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        gap_starts = concat(array(lit(0)), cumulative_scan(spans["end"], greatest))
        gap_ends = concat(spans["start"], array(length(text)))
        gaps = F.filter(
            zip_with(gap_starts, gap_ends, span),
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        redacted = array_join(extract_span_texts(text, gaps), placeholder)
        return when(size(spans) > 0, redacted).otherwise(text)

    spans = _find_secret_spans(
        empty_if_null(text), compute_p_value_cutoffs(docs, false_discovery_rate)
    )
    return docs.withColumn("text", let(spans, redact_spans))


def compute_p_value_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the largest p-value bin considered non-random, per encoding and length bucket.

    There are at most 8 encodings x 27 buckets, doubled for `partial` tokens and substrings.
    Strata with no significant p-values are omitted.
    """
    tokens = docs.select(
        explode_outer(extract_matches(col("text"), CANDIDATE_PATTERN)).alias("token")
    )
    token = col("token")
    candidates = tokens.filter(token.isNotNull()).select(
        inline_outer(_score_key_candidates(token))
    )
    scored = candidates.filter(col("test").isNotNull())
    histogram = scored.groupBy("test").count().select("test.*", "count")
    window = Window.partitionBy("stratum")
    ecdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
    significant = when(
        col("step") / _P_VALUE_STEPS <= false_discovery_rate * ecdf, col("step")
    )
    cutoffs = (
        histogram.select("stratum", significant.alias("step"))
        .groupBy("stratum")
        .max("step")
    )
    return {
        stratum: cutoff for stratum, cutoff in cutoffs.collect() if cutoff is not None
    }


def _score_key_candidates(token: Column) -> Column:
    """Return `start`, `end` and `test` for each candidate substring, including the whole token."""

    def score_span(s: Column) -> Column:
        return make_struct(
            start=s.start, end=s.end, test=_score_token(s.match, s.match == token)
        )

    spans = concat(
        *(extract_match_spans(token, pattern) for pattern in _KEY_RUN_PATTERNS)
    )
    return transform(_deduplicate_sorted(sort_array(spans)), score_span)


def _deduplicate_sorted(sorted_items: Column) -> Column:
    """Deduplicate a sorted array. Avoids `array_distinct`, which compares all pairs of structs."""
    return let(
        sorted_items,
        lambda items: F.filter(items, lambda x, i: ~x.eqNullSafe(get(items, i - 1))),
    )


def _score_token(token: Column, is_whole_token: Column) -> Column:
    def assign_bin(result: Column) -> Column:
        length_bucket = length(F.bin(length(token)))
        suffix = when(is_whole_token & result["complete"], "").otherwise(" partial")
        return make_struct(
            stratum=concat(
                result["encoding"], lit(" "), length_bucket.cast("string"), suffix
            ),
            step=ceil(result["p_value"] * _P_VALUE_STEPS),
        )

    return let(run_randomness_tests(token), assign_bin)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are fully contained in another span."""

    def filter_outermost(sorted_spans: Column) -> Column:
        max_ends = concat(array(lit(0)), cumulative_scan(sorted_spans["end"], greatest))
        return let(
            max_ends, lambda ends: F.filter(sorted_spans, lambda s, i: s.end > ends[i])
        )

    keyed = transform(
        spans, lambda s: make_struct(start=s.start, longest_first=-s.end, end=s.end)
    )
    return let(sort_array(keyed), filter_outermost)


def _find_secret_spans(text: Column, cutoffs: dict[str, int]) -> Column:
    map_args = (lit(item) for entry in cutoffs.items() for item in entry)
    cutoff_map = create_map(*map_args).cast("map<string, long>")

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def exceeds_cutoff(result: Column) -> Column:
        return result["step"] > coalesce(
            try_element_at(cutoff_map, result["stratum"]), lit(0)
        )

    def find_random_spans(token: Column) -> Column:
        flagged = _drop_nested_spans(
            F.filter(
                _score_key_candidates(token.match), lambda s: exceeds_cutoff(s.test)
            )
        )
        return transform(
            flagged, lambda s: span(token.start + s.start, token.start + s.end)
        )

    def add_rank(rank: int, spans: Column) -> Column:
        return transform(
            spans, lambda s: make_struct(start=s.start, rank=lit(rank), end=s.end)
        )

    spans_by_kind = (
        F.filter(
            extract_match_spans(text, ASSIGNMENT_PATTERN),
            lambda s: has_long_value(s.match),
        ),
        extract_match_spans(text, ACCESS_KEY_PATTERN),
        extract_match_spans(text, HEX_RUN_PATTERN),
        flatten(
            transform(extract_match_spans(text, CANDIDATE_PATTERN), find_random_spans)
        ),
    )
    sorted_spans = sort_array(
        concat(*(add_rank(*entry) for entry in enumerate(spans_by_kind)))
    )
    kinds = lit([*PATTERN_KINDS, RANDOM_KIND])
    return transform(
        sorted_spans,
        lambda s: make_struct(kind=kinds[s.rank], start=s.start, end=s.end),
    )
