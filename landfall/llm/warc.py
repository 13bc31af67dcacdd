"""Write, index and selectively read WARC archives.

Writing returns an index with the file, offset, length, URL and digest of every record; external
archives can be indexed in a single scan. Reading takes any subset of index rows, sorts them by
position, and fetches neighbouring records with one byte-range request, so the cost scales with the
selection rather than with the archive size.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.folders import Folder
from landfall.functions.basics import floor_div, or_default
from landfall.llm.grouped import broadcast_if_small, with_group_aggregates
from landfall.llm.warc_records import (
    IDENTICAL_PAYLOAD,
    gzip_members,
    build_http_headers,
    http_payload,
    pack_record,
    parse_record,
)
from landfall.operators.joins import salted_join
from landfall.operators.partitions import repartition_small_input
from landfall.session import materialize

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HEX_SHA256 = re.compile("sha256:([0-9a-f]{64})", re.IGNORECASE)
_MAX_RECORDS_PER_FILE = 100_000
_MAX_RECORDS_PER_RANGE = 1_000
_ROWS_PER_CHUNK = 256


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _target(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def _arrow_uri(path: str) -> str:
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")


def _fields(
    kind: str, date: str, record_id: uuid.UUID | None = None
) -> dict[str, object]:
    return {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{(record_id or uuid.uuid4()).urn}>",
        "WARC-Date": date,
    }


def _build_record(
    row: dict, date: str, crawl_id: uuid.UUID, min_revisit_bytes: int
) -> tuple[dict, bytes]:
    """Build the index entry and the compressed WARC record for a page.

    A response eligible for revisits derives its id from the crawl id and payload digest, so any task
    can reference it.
    """
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    kind = "revisit" if original else "response"
    response_id = (
        uuid.uuid5(crawl_id, page["payload_digest"])
        if len(payload) >= min_revisit_bytes
        else None
    )
    fields = _fields(kind, date, None if original else response_id) | {
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{response_id.urn}>",
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    entry = page | {"record_type": kind, "refers_to": original and original["page_id"]}
    return entry, pack_record(
        fields, build_http_headers(len(payload)) + (b"" if original else payload)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and, for revisits, the `original` page it duplicates.

    Payloads are compared by digest, and only pages with a duplicate payload are joined back.
    """
    payload = or_default("html", "").cast("binary")
    page = F.struct(
        F.isnull("page_id").alias("unnamed"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.sha2(payload, 256).alias("payload_digest"),
    )
    rows = repartition_small_input(pages.select("page_id", "url", "html")).select(
        page.alias("page"), payload.alias("payload")
    )
    page_counts = (
        rows.where(F.length("payload") >= min_revisit_bytes).groupBy("page").count()
    )
    aggregates = {"original": (F.min, "page"), "copies": (F.sum, "count")}
    by_digest = page_counts.withColumn("digest", F.col("page.payload_digest"))
    duplicates = broadcast_if_small(
        with_group_aggregates(
            by_digest, "digest", "page", aggregates, F.col("copies") > 1
        )
    )

    # If the original row itself is duplicated, one copy becomes the response and the rest become revisits.
    is_original = F.col("page") == F.col("original")
    is_duplicate_row = F.col("count") > 1
    joined = rows.join(duplicates, "page", "left")
    other_pages = joined.where(
        ~or_default(is_original & is_duplicate_row, False)
    ).withColumn("revisits", ~is_original)
    duplicated_originals = (
        rows.join(duplicates.where(is_original & is_duplicate_row), "page")
        .distinct()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn("revisits", F.col("copy") > 1)
    )
    original = F.when(F.col("revisits"), F.col("original")).alias("original")
    return other_pages.unionByName(duplicated_originals.drop("copy")).select(
        "page", "payload", original
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row's `page_id`, `url` and `html` as a WARC record and return the index (`INDEX_SCHEMA`).

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest page id (nulls last) is written as a response,
    and the rest, including duplicates of that row, as revisits of it. A missing URL is written as
    `about:blank`, and characters not allowed in a URI are percent-encoded; the index keeps the
    original URL. Other columns are not read. Each page is one record regardless of size, and empty
    input writes no files.

    Each task attempt writes its own files to `folder`, which all executors must share. Only files
    from successful attempts are indexed, so losing an executor adds no duplicates to the index.
    """
    uri = _arrow_uri(Folder(pages.sparkSession, folder).uri)
    crawl_id = uuid.uuid4()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        records = (
            _build_record(row, date, crawl_id, min_revisit_bytes)
            for row in _iter_rows(batches)
        )
        for first_record in records:
            name, entries = f"{uuid.uuid4().hex}.warc.gz", []
            warcinfo_fields = {
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as stream:
                stream.write(
                    pack_record(
                        _fields("warcinfo", date) | warcinfo_fields,
                        b"software: landfall\r\n",
                    )
                )
                for entry, record in chain([first_record], records):
                    entries.append(
                        entry
                        | {
                            "file": f"{uri}/{name}",
                            "offset": stream.tell(),
                            "length": len(record),
                        }
                    )
                    stream.write(record)
                    if (
                        stream.tell() >= max_file_bytes
                        or len(entries) >= _MAX_RECORDS_PER_FILE
                    ):
                        break
            yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_files, from_arrow_schema(INDEX_SCHEMA)
    )
    return materialize(index, "warc-index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_range: int
) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by `offset`, so that each group needs one byte-range request."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_range
            or len(group) >= _MAX_RECORDS_PER_RANGE
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _parse_record_row(record: bytes) -> dict:
    """Parse a record into a `RECORD_SCHEMA` row.

    Hexadecimal SHA-256 digests are verified, other digests are kept, and missing ones are computed.
    """
    fields, block = parse_record(record)
    kind, digest, url = map(
        fields.get, ("warc-type", "warc-payload-digest", "warc-target-uri")
    )
    if sha256_match := _HEX_SHA256.fullmatch(digest or ""):
        digest = sha256_match[1].lower()
    payload = None
    if kind != "revisit":
        payload = (
            http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
        actual_digest = hashlib.sha256(payload).hexdigest()
        if sha256_match and actual_digest != digest:
            raise ValueError(
                f"The payload of record {fields.get('warc-record-id')} does not match its digest"
            )
        digest = digest or actual_digest
    id_fields = {"page_id": "warc-page-id", "refers_to": "warc-refers-to-page-id"}
    return {
        name: int(fields[field]) for name, field in id_fields.items() if field in fields
    } | {
        "url": url and url.strip("<>"),
        "record_type": kind,
        "payload_digest": digest,
        "payload": payload,
    }


def index_archives(
    spark: SparkSession, pattern: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Index the `.warc.gz` files in a folder or glob as `INDEX_SCHEMA` rows, skipping `warcinfo` records.

    Files are assigned to tasks by size and streamed record by record. Each record must be a separate
    gzip member, as is conventional. A member that is corrupt or exceeds `max_record_bytes` fails the
    job with an error naming the file. Records from other writers have null page ids, and digests other
    than hexadecimal SHA-256 keep their prefix, as in `sha1:...`. Empty files produce no rows. Scanning
    `write_archives` output also picks up files from failed task attempts, so prefer the index it returns.
    """

    def index_file(file: str) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(file)
        with fs.open_input_stream(
            path, compression=None, buffer_size=1 << 22
        ) as stream:
            try:
                for offset, length, record in gzip_members(stream, max_record_bytes):
                    yield _parse_record_row(record) | {
                        "payload": None,
                        "file": file,
                        "offset": offset,
                        "length": length,
                    }
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Cannot index {file}: {error}") from error

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            index_file(_arrow_uri(row["path"])) for row in _iter_rows(batches)
        )
        for chunk in batched(entries, _MAX_RECORDS_PER_RANGE):
            yield pa.RecordBatch.from_pylist(list(chunk), INDEX_SCHEMA)

    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(pattern)
        .select("path")
    )
    records = paths.mapInArrow(scan_files, from_arrow_schema(INDEX_SCHEMA))
    return materialize(
        records.where("record_type IS DISTINCT FROM 'warcinfo'"), "warc-index"
    )


def read_records(
    selection: DataFrame, max_gap: int = 1 << 16, max_range: int = 1 << 21
) -> DataFrame:
    """Read the record at each `file`, `offset` and `length` in `selection` as a `RECORD_SCHEMA` row.

    All output values are read from the archives. Revisits have a null payload, and a corrupt record
    fails the job. Each request fetches at most `max_range` bytes, or a single larger record, and
    spans gaps of at most `max_gap` bytes between selected records.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, entries in groupby(_iter_rows(batches), itemgetter("file")):
            fs, path = FileSystem.from_uri(file)
            with fs.open_input_file(path) as archive:
                for group in coalesce_ranges(entries, max_gap, max_range):
                    start = group[0]["offset"]
                    data = archive.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                    spans = (
                        (entry["offset"] - start, entry["length"]) for entry in group
                    )
                    records = [
                        _parse_record_row(gzip.decompress(data[pos : pos + length]))
                        for pos, length in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # The index is far smaller than the records, so base the partition count on the bytes to fetch.
    locations = selection.select("file", "offset", "length")
    (total_bytes,) = locations.agg(or_default(F.sum("length"), 0)).first()
    num_partitions = max(
        selection.sparkSession.sparkContext.defaultParallelism, total_bytes >> 26
    )
    partitioned = locations.repartition(
        num_partitions, "file", floor_div(F.col("offset"), max_range)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(
    selection: DataFrame, index: DataFrame, content: Column | None = None
) -> DataFrame:
    """Read records like `read_records`, resolving each revisit's payload from its response in `index`.

    `content` is an optional expression over `payload` that replaces it. It is evaluated before the
    join with revisits, so only the required part of each payload is shuffled. `index` may span several
    crawls: a payload indexed more than once is read once, and one missing from the index is null.
    """
    is_revisit = F.col("record_type") == "revisit"

    def read_responses(entries: DataFrame) -> DataFrame:
        records = read_records(entries.where(~is_revisit))
        return records if content is None else records.withColumn("payload", content)

    revisits = selection.where(is_revisit)
    referenced_entries = index.where(~is_revisit).join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    unique_entries = materialize(
        referenced_entries.dropDuplicates(["payload_digest"]), "originals"
    )
    originals = read_responses(unique_entries).select("payload_digest", "payload")
    resolved = salted_join(
        read_records(revisits).drop("payload"),
        originals,
        ["payload_digest"],
        ["page_id"],
    )
    return read_responses(selection).unionByName(resolved)
