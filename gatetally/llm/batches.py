"""Run vectorized code on Arrow batches of text inside Spark tasks, with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gatetally.session import new_scratch_path
from gatetally.storage.files import Folder

# Intermediate arrays use tens of bytes per character and are fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 19

_ARCHIVE_NAME = "gatetally.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.create(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(f"{folder.full_path}/{_ARCHIVE_NAME}")


def _zip_package() -> bytes:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps a chunk of texts to one value per text."""
    ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `chunk_bytes` without splitting texts. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def partial_value_counts(
    arrays: Iterable[pa.Array], max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield partial value counts (`value`, `n`) across the arrays for Spark to aggregate.

    Buffers about `max_rows` counts at a time, so a value may be emitted more than once.
    """
    buffer: list[pa.RecordBatch] = []
    for values in arrays:
        buffer.append(
            pa.record_batch(pc.value_counts(values).flatten(), ["value", "n"])
        )
        if sum(map(len, buffer)) > max_rows:
            buffer = merge_counts(buffer).to_batches()
            if sum(map(len, buffer)) > max_rows * 0.7:
                yield from buffer
                buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches()


def merge_counts(counts: list[pa.RecordBatch]) -> pa.Table:
    """Sum batches of partial counts into one row (`value`, `n`) per value."""
    groups = pa.Table.from_batches(counts).group_by("value", use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns(["value", "n"])


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8, replacing invalid bytes (which Spark strings can contain) with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into an array of lowercase code points, with non-alphanumerics zeroed.

    Also returns each text's start offset. Each text starts with a zero and the array ends with one.
    """
    strings = decode_utf8(texts)
    starts = np.cumsum([0, *(len(text) + 1 for text in strings)])[:-1]
    return (
        _normalization_table().take(to_code_points(" ".join(["", *strings, ""]))),
        starts,
    )


@cache
def _normalization_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(np.strings.isalnum(characters), code_points, 0)
    for code_point in np.flatnonzero(np.strings.isupper(characters) & (table > 0)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def concat_ranges(
    starts: np.ndarray, counts: np.ndarray, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate arithmetic ranges, returning the values and each value's range index."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    offsets = np.arange(len(range_ids)) - (np.cumsum(counts) - counts)[range_ids]
    return starts[range_ids] + offsets * step, range_ids
