r"""A losslessly reversible chat template, with a loss mask for training.

    <turn>user<text>Hello</turn>
    <turn>assistant<text>Write <\/turn> to end a turn.</turn>

Markers inside a role or text are escaped with a backslash after the `<`. Markers that already have
backslashes there get one more, which makes the escaping reversible. Other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from gatetally.llm.columns import (
    extract_span_texts,
    let,
    empty_if_null,
    make_struct,
    cumulative_scan,
    span,
)

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def format_chats(
    chats_df: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Replace the `turns` (`role`, `text`) column with `formatted` and `loss_spans`.

    Each turn with a role in `loss_roles` gets a span (`start`, `end`, in code points) over its
    escaped text. A null role or text is treated as empty, and null or empty `turns` produce an
    empty string. Existing `formatted` and `loss_spans` columns are overwritten.
    """

    def format_header(turn: Column) -> Column:
        return concat(lit(OPEN), escape(empty_if_null(turn["role"])), lit(TEXT))

    def format_turn(turn: Column) -> Column:
        return make_struct(
            whole=concat(
                format_header(turn), escape(empty_if_null(turn["text"])), lit(CLOSE)
            ),
            lead=length(format_header(turn)),
            learned=turn["role"].isin(list(loss_roles)),
        )

    def loss_span(segment: Column, end: Column) -> Column:
        start = end - length(segment["whole"]) + segment["lead"]
        return when(segment["learned"], span(start, end - len(CLOSE)))

    def assemble_chat(segments: Column) -> Column:
        ends = cumulative_scan(
            transform(segments, lambda segment: length(segment["whole"]))
        )
        spans = array_compact(zip_with(segments, ends, loss_span))
        return make_struct(
            formatted=array_join(segments["whole"], ""), loss_spans=spans
        )

    segments = coalesce(transform("turns", format_turn), array())
    rendered_df = chats_df.drop("formatted", "loss_spans").withColumn(
        "turns", let(segments, assemble_chat)
    )
    return rendered_df.select("*", "turns.*").drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat back into its turns (`role`, `text`)."""

    def to_turn(parts: Column) -> Column:
        return make_struct(role=unescape(parts[1]), text=unescape(parts[2]))

    segments = array_remove(split(formatted, CLOSE), "")
    return transform(
        segments, lambda segment: let(split(segment, f"{OPEN}|{TEXT}"), to_turn)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(extract_span_texts(formatted, loss_spans), unescape)


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
