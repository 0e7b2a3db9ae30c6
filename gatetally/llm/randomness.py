"""Statistical tests of whether a string could be a uniform random sample from its alphabet.

Each test returns a z-score that is approximately standard normal for random strings of any length
and encoding. The tests follow Knuth, "The Art of Computer Programming", section 3.3.2.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    sqrt,
    transform,
    when,
)

from gatetally.llm.columns import let, make_struct

_BASE62 = ascii_uppercase + ascii_lowercase + digits

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "base16": digits + "abcdef",
    "base16_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

_CHAR_CLASSES = {"[0-9]": digits, "[a-z]": ascii_lowercase, "[A-Z]": ascii_uppercase}
_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"

# A token may be megabytes long, so it is split into chunks that overlap by one character.
_OVERLAPPING_CHUNK_PATTERN = "(?=(.{2,129})).{1,128}"


def run_randomness_tests(token: Column) -> Column:
    """Return the token's `encoding` and randomness `p_value`, both null if no encoding matches.

    `complete` is true if it uses every alphanumeric class of that encoding, as most keys do.
    The smallest of the three p-values is Bonferroni-corrected, which is valid for dependent tests.
    """

    def run_tests(encoding: Column) -> Column:
        z_scores = (
            test(token, encoding)
            for test in (_uniformity_test, _runs_test, _serial_correlation_test)
        )
        max_abs_z = least(greatest(*map(F.abs, z_scores)), lit(20.0))
        p_value = least(3 * let(max_abs_z, _two_tailed_p_value), lit(1.0))
        return make_struct(
            encoding=encoding["name"],
            complete=encoding["complete"],
            p_value=when(encoding.isNotNull(), p_value),
        )

    return let(_infer_encoding(token), run_tests)


def _infer_encoding(token: Column) -> Column:
    """Return the smallest matching alphabet whose alphanumeric classes all occur in the token.

    Falls back to the smallest matching alphabet. `pair` and `triple` are the probabilities that
    two or three random characters belong to the same character class.
    """
    complete_matches, fallbacks = [], []
    for name, alphabet in ENCODINGS.items():
        sizes = {
            pattern: len(set(alphabet) & set(chars))
            for pattern, chars in _CHAR_CLASSES.items()
        }
        lookaheads = "".join(
            f"(?=.*?{pattern})" for pattern, size in sizes.items() if size
        )
        probs = [
            n / len(alphabet)
            for n in (*sizes.values(), len(alphabet) - sum(sizes.values()))
        ]
        encoding = make_struct(
            name=lit(name),
            alphabet=lit(alphabet),
            pair=lit(sum(prob**2 for prob in probs)),
            triple=lit(sum(prob**3 for prob in probs)),
        )
        alphabet_pattern = rf"[\Q{alphabet}\E]++\z"
        complete, partial = (
            encoding.withField("complete", lit(flag)) for flag in (True, False)
        )
        complete_matches.append(
            when(token.rlike(f"^{lookaheads}{alphabet_pattern}"), complete)
        )
        fallbacks.append(when(token.rlike(f"^{alphabet_pattern}"), partial))
    return coalesce(*complete_matches, *fallbacks)


def _uniformity_test(token: Column, encoding: Column) -> Column:
    """Return the chi-squared statistic of character counts as a Wilson-Hilferty z-score."""
    n = length(token).cast("double")
    k = length(encoding["alphabet"])
    sum_squares = aggregate(
        split(encoding["alphabet"], ""),
        lit(0.0),
        lambda acc, char: acc + F.pow(n - length(replace(token, char)), 2),
    )
    variance = 2 / (9 * (k - 1))
    return (cbrt((sum_squares * k / n - n) / (k - 1)) - 1 + variance) / sqrt(variance)


def _runs_test(token: Column, encoding: Column) -> Column:
    """Return the z-score of the character class transition count, which is low for identifiers."""
    n = length(token).cast("double")
    p_same = encoding["pair"]
    transitions = regexp_count(token, lit(_CHAR_CLASS_RUN_PATTERN)) - 1
    variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        encoding["triple"] - p_same * p_same
    )
    return (transitions - (n - 1) * (1 - p_same)) / sqrt(variance)


def _serial_correlation_test(token: Column, encoding: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the characters' alphabet indices."""
    alphabet = encoding["alphabet"]
    k = length(encoding["alphabet"])

    def sum_lag_products(centred: Column) -> Column:
        terms = transform(
            centred, lambda x, i: x * coalesce(get(centred, i + 1), lit(0.0))
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def add_chunk(acc: Column, chunk: Column) -> Column:
        indices = transform(
            split(chunk, ""), lambda c: instr(alphabet, c) - (k + 1) / 2
        )
        return acc + let(indices, sum_lag_products)

    chunks = regexp_extract_all(token, lit(_OVERLAPPING_CHUNK_PATTERN), 1)
    stddev = (k * k - 1) / 12 * sqrt(length(token) - 1)
    return aggregate(chunks, lit(0.0), add_chunk) / stddev


def _two_tailed_p_value(score: Column) -> Column:
    """Approximate the p-value with Page's logistic formula (1977), since Spark has no `erf`."""
    return 2 / (1 + exp(1.5976 * score + 0.070566 * F.pow(score, 3)))
