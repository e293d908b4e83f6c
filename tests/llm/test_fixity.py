"""Fixity audit tests using synthetic pages and deliberately corrupted archives."""

import gzip
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liveboard.llm import fixity
from liveboard.llm.fixity import audit_replicas
from liveboard.llm.warc import (
    find_replicas,
    open_archive,
    pack_archives,
    build_response_record,
    segments,
)
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset


def record(
    number: int, body: bytes = b"WARC/1.0\r\n\r\n\r\nlooks like a record"
) -> bytes:
    header = b"WARC/1.0\r\nWARC-Record-ID: <r%03d>\r\nContent-Length: %d" % (
        number,
        len(body),
    )
    return header + b"\r\n\r\n" + body + b"\r\n\r\n"


RECORD_SIZE = len(record(0))
ARCHIVE = b"".join(map(record, range(200)))


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_archives_df(spark, rows):
    df = create_small_table(
        spark, rows, "replica string, archive string, content binary"
    )
    return with_clashing_columns(df)


@pytest.mark.parametrize("store", [bytes, gzip.compress])
@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 40))
def test_segments_cover_every_byte_and_resync_after_corruption(
    store, position, deleted_bytes
):
    original = b"".join(store(record(number, b"body")) for number in range(6))
    offset = position % len(original)
    corrupted = (
        flip_bit(original, offset)[: offset + 1]
        + original[offset + 1 + deleted_bytes :]
    )
    parsed = list(segments(open_archive(corrupted)))
    assert (
        b"".join(corrupted[start : start + length] for start, length, *_ in parsed)
        == corrupted
    )
    assert (
        len(
            {f"<r{n:03}>" for n in range(6)} & {segment.record_id for segment in parsed}
        )
        >= 3
    )


def test_pages_round_trip_through_archives(spark):
    pages = [
        (1, "http://a/\r\nb", "é\r\n\r\n" * 50_000),
        (2, None, None),
        (None, "", "<p>"),
    ]
    pages_df = create_small_table(
        spark, pages, "id long, url string, html string"
    ).coalesce(1)
    record_col = build_response_record(
        F.col("id"), F.col("url"), F.col("html"), datetime(2024, 1, 1)
    )
    archives = pack_archives(
        pages_df.select(record_col.alias("record")), archive_bytes=400
    ).collect()
    decompressed = b"".join(gzip.decompress(row.content) for row in archives)
    assert len(archives) == 2 and b"WARC-Target-URI: http://a/b\r\n" in decompressed
    records = [
        decompressed[start : start + length]
        for start, length, *_ in segments(open_archive(decompressed))
    ]
    bodies = [
        raw_record[:-4].split(b"\r\n\r\n", 2)[2].decode() for raw_record in records
    ]
    assert bodies == [html or "" for *_, html in pages]


@pytest.mark.parametrize("load", [False, True])
def test_audit_locates_corruption_and_skips_intact_subtrees(
    spark, tmp_path, monkeypatch, load
):
    tmp_path /= "odd name, 100%"
    files = {
        "a": {"x.warc": ARCHIVE, "d/y.warc": ARCHIVE, "z.warc": ARCHIVE},
        "b": {
            "x.warc": flip_bit(ARCHIVE, 78 * RECORD_SIZE - 9),
            "d/y.warc": ARCHIVE + b"junk",
        },
        "c": {
            "x.warc": ARCHIVE[: -RECORD_SIZE - 5],
            "d/y.warc": ARCHIVE,
            "z.warc": flip_bit(ARCHIVE, 70),
        },
    }
    for replica, contents in files.items():
        (tmp_path / replica / "d").mkdir(parents=True)
        for name, content in contents.items():
            (tmp_path / replica / name).write_bytes(content)
    leaf_counts = []
    original_findings = fixity._findings

    def spy_findings(leaves):
        leaf_counts.append(leaves.count())
        return original_findings(leaves)

    monkeypatch.setattr(fixity, "_findings", spy_findings)
    archives = find_replicas(
        spark, {replica: str(tmp_path / replica) for replica in files}, load
    )
    report = audit_replicas(archives, list(files), widths=(2 * RECORD_SIZE, 8))
    assert to_multiset(
        report, "archive", "replica", "verdict", "offset", "record_id"
    ) == dict.fromkeys(
        [
            ("x.warc", "a", "intact", None, None),
            ("x.warc", "b", "altered", 77 * RECORD_SIZE, "<r077>"),
            ("x.warc", "c", "altered", 198 * RECORD_SIZE, "<r198>"),
            ("x.warc", "c", "missing", 199 * RECORD_SIZE, "<r199>"),
            ("d/y.warc", "a", "intact", None, None),
            ("d/y.warc", "b", "unexpected", 200 * RECORD_SIZE, None),
            ("d/y.warc", "c", "intact", None, None),
            ("z.warc", "a", "disputed", 0, "<r000>"),
            ("z.warc", "b", "absent", None, None),
            ("z.warc", "c", "disputed", 0, "<r000>"),
        ],
        1,
    )
    assert leaf_counts[0] < 20


def test_audit_handles_edge_case_rows(spark):
    swapped = record(1) + record(0)
    rows = [("a", "e", None), ("b", "e", b""), ("b", "e", b"")]
    rows += [(None, "e", b"x"), ("a", None, b"x")]
    rows += [
        ("a", "s", ARCHIVE[: 2 * RECORD_SIZE]),
        ("b", "s", swapped),
        ("unlisted", "s", swapped),
    ]
    report = audit_replicas(make_archives_df(spark, rows), ["a", "b"])
    assert to_multiset(report, "archive", "verdict") == {
        ("e", "intact"): 2,
        ("s", "disputed"): 4,
    }
    assert audit_replicas(make_archives_df(spark, []), ["a", "b"]).collect() == []
