"""Text quality filters: threshold rules compiled into a single projection of built-in functions.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is needed,
and a text of n words costs O(n log n).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gatetally.llm.columns import (
    WORD_PATTERN,
    let,
    empty_if_null,
    make_struct,
    window_starts,
    words,
)

# Base checks applied with every rule set: minimum word count and maximum n-gram repetition.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on are as with be by at this from have "
    "der die das und ist den von zu mit sich des auf für nicht ein eine dem im "
    "le la les de et un une du en que qui est pas dans pour avec au "
    "el los las y del se por con para una es no al lo su"
).split()

# Each signal is a ratio of two counts: (numerator, denominator).
SIGNALS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Allowed range for a signal or count, applied only to texts with enough words and lines."""

    signal: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0
    from_lines: int = 0

    def broken(self, counts: Column) -> Column:
        if self.signal in SIGNALS:
            value = try_divide(*(counts[name] for name in SIGNALS[self.signal]))
        else:
            value = counts[self.signal]
        applies = (counts["n_words"] >= self.from_words) & (
            counts["n_lines"] >= self.from_lines
        )
        return applies & ~value.between(self.least, self.most)


RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02, from_words=50),
    Rule("capital_share", most=0.5),
    Rule("non_letter_share", most=0.5),
    Rule("duplicate_line_share", most=0.3, from_lines=10),
    Rule("bullet_line_share", most=0.9, from_lines=10),
    Rule("ellipsis_line_share", most=0.3, from_lines=10),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `failed_rules` for each row.

    Null text has zero words and is rejected. A ratio with a zero denominator never fails a rule.
    Duplicate rows are assessed separately, null ids pass through, and other columns are not read.
    """
    result = _evaluate_rules(F.col("text"), rules, stop_words)
    return docs.select("doc_id", result.alias("verdict")).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    return docs.filter(_evaluate_rules(F.col("text"), rules, stop_words)["kept"])


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        violations = array(*(when(rule.broken(counts), rule.signal) for rule in rules))
        failed_rules = array_compact(violations.cast("array<string>"))
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (size(failed_rules) == 0))
            .withField("failed_rules", failed_rules)
        )

    text = empty_if_null(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = make_struct(
        words=words(text), lines=lines, rest=regexp_replace(text, "[a-z ]+", "")
    )
    return let(
        let(parsed, lambda col: _compute_text_stats(col, stop_words)), apply_rules
    )


def _compute_text_stats(parsed: Column, stop_words: Sequence[str]) -> Column:
    """Compute text statistics. For speed, character counts scan text stripped of a-z and spaces."""
    tokens = parsed["words"]
    lines = parsed["lines"]
    stripped_text = parsed["rest"]

    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(stripped_text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(tokens),
        "n_stop_words": count_if(tokens, lambda word: word.isin(list(stop_words))),
        "n_capitals": regexp_count(stripped_text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(stripped_text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size(lines),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")),
        "n_ellipsis_lines": count_if(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return make_struct(**{name: count.cast("long") for name, count in counts.items()})


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Materializing every n-gram would cost more than all other counts combined, so only those that
    collide on a hash of their first, middle and last word are materialized and compared.
    """

    def pack_hash_and_start(first: Column, start: Column) -> Column:
        middle, last = (
            get(tokens, start + n) for n in (REPEAT_WINDOW // 2, REPEAT_WINDOW - 1)
        )
        return shiftleft(xxhash64(first, middle, last), 32) + start

    def build_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return make_struct(
            text=concat_ws(" ", F.slice(tokens, start + 1, REPEAT_WINDOW)), start=start
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashed = transform(window_starts(tokens, REPEAT_WINDOW), pack_hash_and_start)
    candidates = _filter_to_duplicate_keys(
        hashed, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, build_ngram), lambda ngram: ngram["text"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate key. Sorting them must make equal keys adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), filter_duplicates)
