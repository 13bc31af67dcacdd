import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from landfall.llm import warc
from tests.compare import assert_rows
from tests.llm.corpora import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED, SMALL = "é" * 50, "x" * 99
# Each page row paired with the page ID its revisit record should reference (None for a response).
CASES = [
    ((5, "http://a.test/5", SHARED), 2),
    ((2, "http://a.test/ü 2\r\nWARC-Type: fake", SHARED), None),
    ((None, None, SHARED), 2),
    ((3, "http://a.test/3", SMALL), None),
    ((4, "http://a.test/4", SMALL), None),
    ((6, "", None), None),
    ((7, "http://a.test/7", ""), None),
    ((8, "http://a.test/8", "\r\n\r\nWARC/1.1\r\n\r\n" + prose(0, 600_000)), None),
    *(((9, "http://a.test/9", prose(9)), refers_to) for refers_to in (None, 9, 9)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("with space")


@pytest.fixture(scope="module")
def index(spark, folder):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row for row, _ in CASES], PAGES_SCHEMA),
        "page payload count",
    )
    return warc.write_archives(pages_df, str(folder), max_file_bytes=1500)


def test_pages_round_trip_and_payloads_are_deduplicated(index, folder):
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            hashlib.sha256(payload).hexdigest(),
            payload,
        )
        for (page_id, _, html), refers_to in CASES
        for payload in [(html or "").encode()]
    ]
    assert_rows(warc.read_pages(index, index).drop("url"), expected)
    assert_rows(index.select("page_id", "url"), [row[:2] for row, _ in CASES])
    archives = [gzip.decompress(path.read_bytes()) for path in folder.iterdir()]
    assert len(archives) > 2 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for archive in archives
    )
    assert b"".join(archives).count(SHARED.encode()) == 1


def test_revisit_resolves_to_response_outside_selection(index):
    selected_df = index.where("page_id IN (4, 5)")
    assert_rows(
        warc.read_records(selected_df).select("page_id", "payload"),
        [(4, SMALL.encode()), (5, None)],
    )
    assert_rows(
        warc.read_pages(selected_df, index).select("payload"),
        [(SMALL.encode(),), (SHARED.encode(),)],
    )


def test_coalesce_ranges_respects_max_gap_and_max_range():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_range=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_reads_only_indexed_bytes_and_detects_corruption(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a.test", prose(n)) for n in range(3)], PAGES_SCHEMA
    ).coalesce(1)
    index_df = warc.write_archives(pages_df, str(tmp_path))
    entry = index_df.where("page_id = 1").first()
    # Deliberately corrupt the middle of one record.
    with Path(entry.file.removeprefix("file:")).open("r+b") as archive:
        archive.seek(entry.offset + entry.length // 2)
        archive.write(bytes(8))
    assert_rows(
        warc.read_records(index_df.where("page_id != 1")).select("page_id"),
        [(0,), (2,)],
    )
    with pytest.raises(PythonException):
        warc.read_records(index_df).collect()


def test_rebuilt_index_matches_write_time_index(spark, index, folder):
    assert_rows(
        warc.index_archives(spark, str(folder)).drop("url"),
        list(map(tuple, index.drop("url").collect())),
    )


def test_record_ids_are_unique_and_revisits_reference_responses(index, folder):
    archive_text = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.iterdir()
    ).decode()
    records = re.findall(r"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", archive_text)
    type_by_id = {record_id: record_type for record_type, record_id in records}
    assert len(type_by_id) == len(records)
    assert [
        type_by_id[target_id]
        for target_id in re.findall(r"WARC-Refers-To: (\S+)", archive_text)
    ] == ["response"] * 4


def test_multi_crawl_index_does_not_duplicate_revisits(spark, index, tmp_path):
    second_index_df = warc.write_archives(
        spark.createDataFrame([(20, "http://b.test", SHARED)], PAGES_SCHEMA),
        str(tmp_path),
    )
    pages_df = warc.read_pages(index.where("page_id = 5"), index.union(second_index_df))
    assert_rows(pages_df.select("page_id", "payload"), [(5, SHARED.encode())])


def _make_warc_record(fields, block=b""):
    """Build a gzipped WARC record with synthetic fields, mimicking a third-party crawler."""
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    http_fields = [
        "Content-Type: application/http;\r\n\tmsgtype=response",
        "WARC-Payload-Digest: sha1:ABCD",
    ]
    members = [
        _make_warc_record(["WARC-Type: warcinfo"], b"software: other"),
        _make_warc_record(
            ["warc-type: response", "WARC-Target-URI: <http://a.test/>", *http_fields],
            b"HTTP/1.1 200\r\n\r\n\xff",
        ),
        _make_warc_record(["WARC-Type: metadata"], b"one\r\n\r\ntwo"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc.gz").write_bytes(
        _make_warc_record(
            ["WARC-Type: revisit", "WARC-Target-URI: http://b.test/", *http_fields]
        )
    )
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    index_df = warc.index_archives(spark, str(tmp_path))
    assert_rows(
        warc.read_pages(index_df, index_df).select(
            "page_id", "url", "record_type", "payload_digest", "payload"
        ),
        [
            (None, "http://a.test/", "response", "sha1:ABCD", b"\xff"),
            (None, "http://b.test/", "revisit", "sha1:ABCD", b"\xff"),
            (
                None,
                None,
                "metadata",
                hashlib.sha256(b"one\r\n\r\ntwo").hexdigest(),
                b"one\r\n\r\ntwo",
            ),
        ],
    )


@pytest.mark.parametrize(
    ("kept", "complaint"), [(20, "cut short"), (None, "more than 100 bytes")]
)
def test_indexing_error_includes_archive_name(spark, tmp_path, kept, complaint):
    # The record is deliberately truncated or larger than max_record_bytes.
    (tmp_path / "bad.warc.gz").write_bytes(
        _make_warc_record(["WARC-Type: resource"], bytes(200))[:kept]
    )
    with pytest.raises(PythonException, match=f"bad.warc.gz.*{complaint}"):
        warc.index_archives(spark, str(tmp_path), max_record_bytes=100)


def test_empty_table_writes_no_archives(spark, tmp_path):
    index_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert warc.read_pages(index_df, index_df).collect() == [] and not list(
        tmp_path.iterdir()
    )
