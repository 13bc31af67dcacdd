"""Test CSV and ZIP jobs against Python's standard library readers. Malformed files are synthetic."""

import csv
import hashlib
import io
import json
import re
import tracemalloc
import zipfile
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.functions.text import snake_case_name
from landfall.functions.times import utc
from landfall.packs import attribution, imaging, product, surveys
from landfall.queries import extraction, reshaping, syncs
from landfall.sinks.blobs import write_blobs
from landfall.sources import decoding, files
from landfall.sources.landing import read_landing
from landfall.sources.pages import extract_page_records
from tests.builders import make_landing_df
from tests.compare import assert_rows, collect_rows


def _make_zip(method=zipfile.ZIP_DEFLATED, **members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


TIME = "2024-10-01 10:00:00"
EDGE_CASE_CSV = (
    f'\N{BYTE ORDER MARK}"Event Time",Campaign,DEVICE ID,Event Name,Event Revenue\r\n'
    f'{TIME},"a,""b""\r\nc",d1,open,1e2\r\n\r\n{TIME},5" disk,d1,close,NaN,extra\n'
    f'{TIME},"",d2\nnever,x,d3,open\n{TIME}, {"long " * 20_000},d4,open'
)
EDGE_CASE_RESPONSES = """{"responses": [
    {"responseId": "", "progress": "7.9", "finished": "Y", "values": {
        "_recordId": {"textEntry": "R1"}, "recordedDate": {"textEntry": "2024-10-01T10:00:00+02:00"},
        "q_a": 1, "qA": 1.50, "QID2": null, "QID3": {"choiceId": 1e2}, "QID4": "", "Status": true}},
    null, {"values": 5}, {"duration": null, "values": {"duration": 3, "finished": 2}}]}"""
EDGE_CASE_FILES = [
    ("in_app_events_report", EDGE_CASE_CSV.encode()),
    ("installs_report", EDGE_CASE_CSV.encode()),
    ("Blocked installs_report", EDGE_CASE_CSV.encode()),
    ("installs_report", EDGE_CASE_CSV.encode() + b"\xff"),
    ("installs_report", b""),
    ("installs_report", None),
    (
        "survey_zip",
        _make_zip(
            notes_txt="x", z_json=EDGE_CASE_RESPONSES, a_json='{"responses": [{}]}'
        ),
    ),
    ("survey_zip", _make_zip(a_json='{"responses": [{}')),
    ("survey_zip", _make_zip(a_json='{"responses": []}')),
    (
        "survey_zip",
        _make_zip(a_json=EDGE_CASE_RESPONSES)[:60]
        + bytes(20)
        + _make_zip(a_json=EDGE_CASE_RESPONSES)[80:],
    ),
    *(
        ("survey_zip", archive[:45] + b"\xff" * 30 + archive[75:])
        for method in (zipfile.ZIP_LZMA, zipfile.ZIP_BZIP2)
        for archive in [_make_zip(method, a_json=EDGE_CASE_RESPONSES)]
    ),
    ("survey_zip", b"PK"),
    ("survey_zip", None),
]


@pytest.fixture(scope="module")
def folder(landing, tmp_path_factory):
    """Create a landing folder containing the sample export files and the edge-case files."""
    table = pq.read_table(f"{landing}/export_files.parquet")
    edge_case_rows = [
        dict(
            zip(
                table.column_names,
                (run * 100 + n, run, kind, f"odd {n}+{run}/é", content),
            )
        )
        for n, (kind, content) in enumerate(EDGE_CASE_FILES)
        for run in (1, 5)
    ]
    path = tmp_path_factory.mktemp("landing")
    extended = pa.concat_tables(
        [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    pq.write_table(extended, path / "export_files.parquet")
    return str(path)


def _files(folder, kind_suffix):
    rows = (
        pq.read_table(f"{folder}/export_files.parquet").sort_by("file_id").to_pylist()
    )
    return [row for row in rows if row["file_kind"].endswith(kind_suffix)]


def _try_convert(convert, text):
    with suppress(TypeError, ValueError):
        return convert(text)


def _parse_number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?\d+(\.\d+)?(e[+-]?\d+)? *", text or "")
        else None
    )


def _iter_csv_rows(folder):
    for file in _files(folder, "_report"):
        text = (
            _try_convert(lambda data: str(data, "utf-8-sig"), file["file_bytes"]) or ""
        )
        for record in csv.DictReader(io.StringIO(text, newline=""), restkey="rest"):
            get = {
                name.lower().replace(" ", "_"): value or None
                for name, value in record.items()
            }.get
            yield (
                file["file_kind"],
                file["owner_key"],
                get("device_id"),
                _try_convert(utc, get("event_time")),
                get("event_name"),
                _try_convert(utc, get("install_time")),
                get("media_source"),
                get("campaign"),
                get("event_value"),
                _parse_number(get("event_revenue")),
                {"true": True, "false": False}.get(
                    (get("is_receipt_validated") or "").lower()
                ),
            )


def test_csv_reports(spark, folder):
    rows_by_key = {
        row[: 5 if "in_app" in row[0] else 4]: row for row in _iter_csv_rows(folder)
    }
    synced_df = syncs.attribution_reports_sync(spark, folder)
    assert_rows(synced_df, [row for key, row in rows_by_key.items() if None not in key])
    assert_rows(
        reshaping.read_csv_report(spark, folder).select(synced_df.columns),
        _iter_csv_rows(folder),
    )


def test_preserves_undeclared_csv_columns(spark):
    exports = spark.createDataFrame(
        [(b'A,New One,b,New One,c\n1,2,,"3,"\n',)], "file_bytes binary"
    )
    records = files.parse_csv_records(exports, ["a"]).select("a", "other_fields")
    assert_rows(records, [("1", [("new_one", "3,"), ("b", None), ("c", None)])])


def _parse_responses(file):
    """Return an archive's responses with numbers as raw text, or None if it is unreadable."""
    with suppress(Exception):
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        name = next(name for name in archive.namelist() if name.endswith(".json"))
        responses = json.loads(archive.read(name), parse_int=str, parse_float=str)[
            "responses"
        ]
        return [response or {} for response in responses]


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parse_answer(value):
    fields = value if isinstance(value, dict) else {"textEntry": value}
    return [_text(fields.get(name)) for name in ("choiceId", "choiceText", "textEntry")]


def _values(response):
    return response["values"] if isinstance(response.get("values"), dict) else {}


def _get_response_field(response, name):
    top_level_value = response.get(name)
    return (
        _parse_answer(_values(response).get(name))[2]
        if top_level_value is None
        else _text(top_level_value)
    )


def _enumerate_responses(folder):
    for file in _files(folder, "survey_zip"):
        for position, response in enumerate(_parse_responses(file) or []):
            yield file["file_id"], position, file["owner_key"], response


def test_zipped_responses(spark, folder):
    boolean_tokens = dict.fromkeys("true t yes y 1".split(), True)
    boolean_tokens |= dict.fromkeys("false f no n 0".split(), False)
    expected = [
        (
            *metadata,
            _get_response_field(response, "responseId")
            or _get_response_field(response, "_recordId"),
            _try_convert(utc, _get_response_field(response, "recordedDate")),
            *(
                _try_convert(int, _parse_number(_get_response_field(response, name)))
                for name in ("progress", "duration")
            ),
            boolean_tokens.get(
                (_get_response_field(response, "finished") or "").lower()
            ),
            _get_response_field(response, "userLanguage"),
        )
        for *metadata, response in _enumerate_responses(folder)
    ]
    assert_rows(syncs.survey_exports_sync(spark, folder), expected)


def test_unreadable_archives_are_reported(spark, folder):
    expected_rejects = [
        (f["file_id"], None, True)
        for f in _files(folder, "survey_zip")
        if _parse_responses(f) is None
    ]
    result_df = reshaping.read_zip_json(spark, folder).select(
        "file_id", "position", F.isnotnull("reject_reason")
    )
    assert_rows(
        result_df,
        expected_rejects + [(*row[:2], False) for row in _enumerate_responses(folder)],
    )


def test_response_preserves_raw_text_and_presentation_fields(spark):
    text = '{"n": 2.0, "labels": {"Q1": 1.50}, "displayedFields": ["Q1"], "embeddedData": {"k": "v"}}'
    exports = make_landing_df(
        spark,
        "export_files",
        [(1, 1, "survey_zip", "s", _make_zip(a_json=f'{{"responses": [{text}]}}'))],
    )
    assert_rows(surveys.raw_responses(exports).select("record_text"), [(text,)])
    presentation_df = surveys.responses(exports).select(*surveys.PRESENTATION)
    assert_rows(presentation_df, [([("Q1", "1.50")], ["Q1"], None, [("k", "v")])])


def test_150_mib_zip_member_loads_fully_with_bounded_memory(spark):
    response = json.dumps({"values": {"Q1": "long answer " * 870}})
    count = 150 * 2**20 // len(response) + 1
    archive = _make_zip(a_json=f'{{"responses": [{",".join([response] * count)}]}}')
    tracemalloc.start()
    assert (
        sum(1 for _ in decoding.zipped_records(io.BytesIO(archive), "responses"))
        == count
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2**21
    responses_df = surveys.raw_responses(
        make_landing_df(spark, "export_files", [(1, 1, "survey_zip", "s", archive)])
    )
    assert_rows(
        responses_df.selectExpr("count(raw_record)", "count(reject_reason)"),
        [(count, 0)],
    )


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_json_array_parsing_is_strict_and_independent_of_chunk_size(monkeypatch, chunk):
    monkeypatch.setattr(decoding, "_CHUNK_CHARS", chunk)
    items = [
        "-12.50e+10",
        '"a \\" \\u00e9 ] string that is long"',
        '{"r": [true, null]}',
        "[]",
    ]
    text = f' {{"other": {{"r": [0]}}, "r" : [ {" , ".join(items)} ], "n": 1}} '
    assert list(decoding.iter_json_array(io.StringIO(text), "r")) == items
    duplicate_key_cases = ['{"r": [], "r": []}', '{"r": [{"a": 1, "a": 1}]}']
    for malformed in (
        "",
        text[:-2],
        f"{text}x",
        '{"r": [1,]}',
        '{"r": [NaN]}',
        *duplicate_key_cases,
    ):
        with pytest.raises(ValueError):
            list(decoding.iter_json_array(io.StringIO(malformed), "r"))


def test_normalizes_answers_into_rows(spark, folder):
    expected = {
        (file_id, position, snake_case_name(key), owner): _parse_answer(value)
        for file_id, position, owner, response in _enumerate_responses(folder)
        for key, value in _values(response).items()
        if key not in surveys.NOT_ANSWERS
    }
    assert_rows(
        reshaping.normalize_responses(spark, folder),
        [(*k, *v) for k, v in expected.items()],
    )


def test_cursors_per_survey(spark, folder):
    def get_recorded_times(exports):
        timestamps = [
            _try_convert(utc, _get_response_field(r, "recordedDate"))
            for responses in exports
            for r in responses or []
        ]
        return list(filter(None, timestamps))

    archives = _files(folder, "survey_zip")
    expected = []
    for owner in {file["owner_key"] for file in archives}:
        owner_files = [file for file in archives if file["owner_key"] == owner]
        cursor = max(
            get_recorded_times(
                _parse_responses(file) for file in owner_files if file["sync_run"] <= 3
            ),
            default=None,
        )
        new_exports = [
            _parse_responses(file) for file in owner_files if file["sync_run"] > 3
        ]
        new_times = (
            []
            if None in new_exports
            else [
                time
                for time in get_recorded_times(new_exports)
                if cursor is None or time > cursor
            ]
        )
        expected.append(
            (
                owner,
                cursor,
                None in new_exports,
                len(new_times),
                max(new_times, default=cursor),
            )
        )
    assert_rows(extraction.incremental_per_parent(spark, folder), expected)


def test_export_folder_round_trip(spark, folder, tmp_path):
    target = str(tmp_path / "with space")
    exports = read_landing(spark, folder, "export_files")
    write_blobs(
        exports.withColumn("path", files.export_path()), target, "path", "file_bytes"
    ).collect()
    reloaded_df = files.read_export_folder(spark, target)
    non_empty_df = exports.where("length(file_bytes) > 0")
    assert_rows(reloaded_df.drop(files.FILE_URI), collect_rows(non_empty_df))
    for parse in (attribution.report_rows, surveys.raw_responses):
        assert_rows(
            parse(reloaded_df).drop("raw_record"),
            collect_rows(parse(non_empty_df).drop("raw_record")),
        )


@pytest.mark.parametrize("path", ["../x", "/x", "a/../../x"])
def test_write_blobs_rejects_path_traversal(spark, tmp_path, path):
    df = spark.createDataFrame([(path, b"x")], "path string, content binary")
    with pytest.raises(Exception, match="leads out of the output folder"):
        write_blobs(df, str(tmp_path), "path", "content").collect()


def test_writes_preferred_image_and_skips_later_lower_priority_downloads(
    spark, warehouse, tmp_path
):
    downloads = [
        (2, 1, "image_full", "1/2/3", b"full"),
        (3, 1, "image_full", "1/2/3", None),
        (4, 1, "image_full", "1/../3", b"escape"),
        (5, 1, "image_frame", "1/2/4", None),
        (1, 2, "image_full", "1/2/3", b"older"),
        (6, 2, "image_frame", "1/2/3", b"frame"),
        (7, 2, "image_frame", "1/2/4", b""),
    ]
    exports = make_landing_df(spark, "export_files", downloads)
    output = tmp_path / "images"
    for batch_df in (exports.where("sync_run = 1"), exports):
        imaging.files_job(str(output)).run(batch_df, warehouse)
    on_disk = {
        str(p.relative_to(output)): p.read_bytes()
        for p in output.rglob("*")
        if p.is_file()
    }
    assert on_disk == {"1/2/3.dcm": b"full", "1/2/4.jpg": b""}
    assert_rows(
        warehouse.read("imaging.files").select("relative_path", "sha256_hex"),
        [
            (None, None),
            *(
                (path, hashlib.sha256(data).hexdigest())
                for path, data in on_disk.items()
            ),
        ],
    )
    with pytest.raises(ValueError, match="output folder"):
        imaging.files_job("")


def _write_text(path: Path, text: str):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_events_load_from_line_delimited_files(spark, warehouse, tmp_path):
    for run in (1, 2):
        event = json.dumps(
            {"event": f"run {run}", "properties": {"$insert_id": "i", "time": 5}}
        )
        _write_text(
            tmp_path / "event_lines" / f"sync_run={run}" / "export.jsonl",
            f"{event}\n\n{event[:9]}\n",
        )
    product.PACK.run(str(tmp_path), warehouse)
    assert_rows(warehouse.read("product.events").select("event"), [("run 2",)])
    rejects_df = warehouse.read("product.events_rejects").select(
        F.get_json_object("record", "$.raw_record")
    )
    assert_rows(rejects_df, [('{"event":',)] * 2)


def test_reads_saved_responses_as_pages(spark, tmp_path):
    _write_text(
        tmp_path / "sync_run=1" / "account=007" / "12.json", '{\n"data": [{"id": 1}]\n}'
    )
    records = extract_page_records(
        files.read_page_folder(spark, str(tmp_path), "e"), "data", "id int"
    )
    assert_rows(records.select("page_id", "account", "id"), [(12, "007", 1)])
