"""The pages and archive corruption in this module are synthetic test data."""

import gzip
import hashlib
import shutil
from base64 import b32encode, b64encode
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from gatetally.llm import fixity
from gatetally.llm.warc import read_warc, write_warc
from tests.builders import utc_timestamp, make_df, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, sort_rows, prose, with_conflicting_columns

CAPTURED_AT = utc_timestamp("2026-09-15 08:00")
RANGE_SIZES = (1 << 11, 1 << 14)


def make_uncompressed_record(block: bytes, digest: str | None = None) -> bytes:
    digest_header = f"WARC-Block-Digest: {digest}\r\n" if digest else ""
    header = f"WARC/1.0\r\nwarc-type: response\r\n{digest_header}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def corrupt_byte(file: Path, offset: int) -> None:
    content = bytearray(file.read_bytes())
    content[offset] ^= 0x10
    file.write_bytes(content)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "sound"
    pages = make_df(spark, page_id=range(400), html=map(prose, range(400)))
    write_warc(
        pages.withColumn("url", col("page_id").cast("string")).repartition(2),
        archive_dir,
        CAPTURED_AT,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "one", make_uncompressed_record(b"inner").decode()]
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: x",
        *["http://example.com/é"] * (len(texts) - 2),
    ]
    pages = with_conflicting_columns(
        make_df(spark, page_id=[None, *[1] * len(urls[1:])], url=urls, html=texts),
        "record",
    )
    archive_dir = tmp_path / "with space"
    assert write_warc(pages.repartition(2), archive_dir, CAPTURED_AT) == len(texts)

    urls[:2] = "about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20x"
    expected = sort_rows(
        (url, (text or "").encode(), True) for url, text in zip(urls, texts)
    )
    records = read_warc(spark, archive_dir)
    assert to_sorted_tuples(records, "url", "block", "readable") == expected
    for file, offset, length, digest in to_sorted_tuples(
        records, "file", "offset", "length", "sha256"
    ):
        record_bytes = (archive_dir / file).read_bytes()[offset : offset + length]
        assert hashlib.sha256(record_bytes).digest() == digest
        assert b"\r\nWARC-Date: 2026-09-15T08:00:00Z\r\n" in gzip.decompress(
            record_bytes
        )
    with pytest.raises(FileExistsError):
        write_warc(pages, archive_dir, CAPTURED_AT)


def test_reader_recovers_after_malformed_record(spark, tmp_path):
    parts = [
        make_uncompressed_record(b"\xff"),
        b"WARC/1.0 \x1f\x8b\x08 junk",
        make_uncompressed_record(b"b"),
        make_uncompressed_record(b"c")[:-1],
    ]
    (tmp_path / "foreign.warc").write_bytes(b"".join(parts))
    rows = sorted(
        to_sorted_tuples(read_warc(spark, tmp_path), "offset", "length", "block")
    )
    assert [row[1:] for row in rows] == list(
        zip(map(len, parts), [b"\xff", None, b"b", None])
    )


def test_locates_bit_flip_by_traversing_one_merkle_branch(spark, archive, tmp_path):
    mirror = shutil.copytree(archive, tmp_path / "mirror")
    ((file, offset, length),) = to_sorted_tuples(
        read_warc(spark, archive).filter("url = '123'"), "file", "offset", "length"
    )
    corrupt_byte(mirror / file, offset + length // 2)
    intact_df, corrupted_df = (
        read_warc(spark, replica_dir).withColumn("replica", lit(replica_dir.name))
        for replica_dir in (archive, mirror)
    )
    levels = fixity.build_merkle_trees(intact_df.union(corrupted_df), RANGE_SIZES)
    assert (
        levels[-1].count() == 4 and levels[-1].select("sha256").distinct().count() == 3
    )
    assert fixity.find_suspect_records(levels, 2).count() <= 10
    corruption_df = fixity.locate_corruption(levels, ["mirror", "sound"]).drop(
        "record_id"
    )
    assert to_sorted_tuples(corruption_df) == [
        ("mirror", file, offset, "unreadable", length, "123", "sound")
    ]


def test_majority_vote_identifies_altered_missing_and_extra_records(
    spark, archive, tmp_path
):
    first, second = (
        shutil.copytree(archive, tmp_path / name) for name in ("first", "second")
    )
    file, last_offset = max(
        to_sorted_tuples(read_warc(spark, archive), "file", "offset")
    )
    # Offset 4 is the gzip header's MTIME field, which no checksum covers.
    corrupt_byte(first / file, 4)
    (second / file).write_bytes((archive / file).read_bytes()[:last_offset])
    (second / "stray.warc").write_bytes(make_uncompressed_record(b"stray"))
    audit_df = fixity.audit_replicas(
        spark, {"first": first, "second": second, "third": archive}, RANGE_SIZES
    )
    assert to_sorted_tuples(
        audit_df, "replica", "file", "offset", "problem", "repair_from"
    ) == [
        ("first", file, 0, "altered", "second"),
        ("second", file, last_offset, "missing", "first"),
        ("second", "stray.warc", 0, "extra", None),
    ]


def test_block_digest_identifies_which_of_two_uncompressed_replicas_is_corrupt(
    spark, tmp_path
):
    block = prose(1).encode()
    sha1 = hashlib.sha1(block).digest()
    records = [
        make_uncompressed_record(block, f"sha1:{b32encode(sha1).decode()}"),
        make_uncompressed_record(block, f"sha1:{b64encode(sha1).decode()}"),
        make_uncompressed_record(block, f"SHA-256:{hashlib.sha256(block).hexdigest()}"),
        make_uncompressed_record(block, "unheard-of:1234"),
    ]
    third_record_offset = len(records[0]) + len(records[1])
    replicas = {name: tmp_path / name for name in ("east", "west")}
    for replica_dir, offset in zip(replicas.values(), (0, third_record_offset)):
        replica_dir.mkdir()
        (replica_dir / "crawl.warc").write_bytes(b"".join(records))
        corrupt_byte(replica_dir / "crawl.warc", offset + len(block))
    audit_df = fixity.audit_replicas(spark, replicas, RANGE_SIZES)
    assert to_sorted_tuples(
        audit_df, "replica", "offset", "problem", "repair_from"
    ) == [
        ("east", 0, "unreadable", "west"),
        ("west", third_record_offset, "unreadable", "east"),
    ]


def test_identical_replicas_pass_audit_and_empty_replica_is_missing_all_records(
    spark, archive, tmp_path
):
    empty_dir = tmp_path / "empty"
    assert (
        write_warc(
            make_df(spark, page_id=[1], url=[""], html=[""]).limit(0),
            empty_dir,
            CAPTURED_AT,
        )
        == 0
    )
    assert fixity.audit_replicas(spark, {"a": empty_dir, "b": empty_dir}).isEmpty()
    assert fixity.audit_replicas(spark, {"a": archive, "b": archive}).isEmpty()
    audit_df = fixity.audit_replicas(spark, {"a": empty_dir, "b": archive})
    assert to_sorted_tuples(audit_df.groupBy("replica", "problem").count()) == [
        ("a", "missing", 400)
    ]
