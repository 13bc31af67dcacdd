"""Parse export files into records and read raw file directories with the landing table schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.basics import evaluate_once
from landfall.functions.json import Json, keep_number_text, parse_json
from landfall.functions.scalars import if_matches
from landfall.functions.text import is_blank, non_empty
from landfall.operators.partitions import MIN_REPARTITION_BYTES, repartition_small_input
from landfall.operators.rejects import RAW, REASON, flag_rejected
from landfall.sources.decoding import Decoder, csv_rows, decode_files, zipped_records

# Source file URI column. When present, files are streamed instead of loaded fully into memory.
FILE_URI = "file_uri"
# Exports expand to many times their stored size, so even small inputs are worth repartitioning.
_MIN_EXPORT_BYTES_TO_REPARTITION = MIN_REPARTITION_BYTES // 4


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8 and strip the byte order mark. Return null for invalid UTF-8."""
    content = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )


def _decode_records(
    files_df: DataFrame,
    content_col: str,
    decode: Decoder,
    values_ddl: str,
    complaint: str,
) -> DataFrame:
    """Decode each file into records with the columns declared in `values_ddl`; see `decode_files`."""
    metadata_df = files_df.drop(content_col, FILE_URI)
    record_schema = StructType.fromDDL(f"position int, {values_ddl}, {REASON} string")
    schema = StructType([*metadata_df.schema, *record_schema]).toNullable()
    decode_batches = partial(
        decode_files, decode=decode, complaint=complaint, schema=to_arrow_schema(schema)
    )
    input_df = files_df.select(
        *metadata_df.columns, FILE_URI if FILE_URI in files_df.columns else content_col
    )
    return repartition_small_input(
        input_df, _MIN_EXPORT_BYTES_TO_REPARTITION
    ).mapInArrow(decode_batches, schema)


def parse_csv_records(
    files_df: DataFrame, names: Sequence[str], content_col: str = "file_bytes"
) -> DataFrame:
    """Return one row per CSV record, with a zero-based `position` and the string columns in `names`.

    Each file is parsed using its own header, lowercased with spaces replaced by underscores; Spark's CSV
    source would apply one file's column order to all files. Empty and missing fields become null. Extra
    columns are kept in the `other_fields` map. An unreadable file produces one rejected row.
    """
    values_ddl = f"{RAW} array<string>, other_fields map<string, string>"
    records_df = _decode_records(
        files_df,
        content_col,
        partial(csv_rows, names=names),
        values_ddl,
        "file is not UTF-8",
    )
    fields = {name: non_empty(F.col(RAW)[i]) for i, name in enumerate(names)}
    other_fields = F.transform_values("other_fields", lambda _, text: non_empty(text))
    return records_df.dropna("all", subset=["position", REASON]).withColumns(
        fields | {"other_fields": other_fields}
    )


def parse_zipped_json(
    files_df: DataFrame, array_key: str, content_col: str = "file_bytes"
) -> DataFrame:
    """Return one row per element of the array at `array_key` in each archive's first JSON member.

    Each element is returned as `record_text` and parsed into `raw_record` for use with `RawJson`. An archive
    with no records produces one row with a null `position`, which is rejected if the archive is unreadable.
    """
    decode = partial(zipped_records, key=array_key)
    records_df = _decode_records(
        files_df,
        content_col,
        decode,
        "record_text string",
        "not a readable ZIP archive",
    )
    parsed_df = records_df.withColumn(
        RAW, evaluate_once(F.try_parse_json(keep_number_text("record_text")))
    )
    return flag_rejected(
        parsed_df,
        F.when(F.isnull(RAW) & F.isnotnull("position"), "record is too large to parse"),
    )


def parse_json_lines(lines_df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Parse non-blank lines into `raw_record`, rejecting those that are not JSON objects."""
    parsed_df = repartition_small_input(lines_df.where(~is_blank(text_col))).withColumn(
        RAW, evaluate_once(parse_json(text_col))
    )
    flagged_df = flag_rejected(
        parsed_df, F.when(~Json(RAW).is_object, "line is not a JSON object")
    )
    return flagged_df.withColumn(
        RAW, F.coalesce(RAW, F.col(text_col).cast("variant"))
    ).drop(text_col)


def _read_binary_files(
    spark: SparkSession, folder: str, *partition_cols: str
) -> DataFrame:
    """Read non-empty files partitioned by `sync_run` and the string columns in `partition_cols`."""

    def decode_partition_value(name: str) -> Column:
        # Spark unescapes each %XX in a directory name as a separate character instead of decoding UTF-8.
        raw_bytes = F.encode(if_matches(F.col(name), r"[\x00-\xFF]*"), "ISO-8859-1")
        return F.coalesce(F.try_validate_utf8(raw_bytes.cast("string")), name)

    base_schema = "path string, modificationTime timestamp, length bigint, content binary, sync_run int"
    schema = ", ".join([base_schema, *(f"{name} string" for name in partition_cols)])
    files_df = spark.read.load(folder, "binaryFile", schema)
    metadata_cols = {
        "number": _derive_file_id(),
        FILE_URI: F.col("_metadata.file_path"),
    }
    return files_df.withColumns(
        metadata_cols | {name: decode_partition_value(name) for name in partition_cols}
    )


def _derive_file_id() -> Column:
    """Return the file name's numeric prefix, falling back to a hash of its path."""
    numeric_prefix = F.regexp_extract("_metadata.file_name", r"\A[0-9]+", 0).try_cast(
        "bigint"
    )
    return F.coalesce(
        numeric_prefix, F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1)
    )


def export_path() -> Column:
    """Build the relative path that `read_export_folder` expects for an `export_files` row."""
    partition_dirs = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in ("sync_run", "file_kind", "owner_key")
    ]
    return F.regexp_replace(
        F.concat_ws("/", *partition_dirs, F.col("file_id").cast("string")), r"\+", "%20"
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files at `sync_run=N/file_kind=K/owner_key=O/NUMBER`, with any suffix, as `export_files`."""
    return _read_binary_files(spark, folder, "file_kind", "owner_key").select(
        F.col("number").alias("file_id"),
        "sync_run",
        "file_kind",
        "owner_key",
        F.col("content").alias("file_bytes"),
        FILE_URI,
    )


def read_page_folder(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Read an endpoint's saved responses at `sync_run=N/account=A/NUMBER.json` as `api_pages`."""
    return _read_binary_files(spark, folder, "account").select(
        F.col("number").alias("page_id"),
        "sync_run",
        F.lit(endpoint).alias("endpoint"),
        "account",
        F.lit(None).cast("string").alias("parent_key"),
        F.lit(1).alias("page_no"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        decode_utf8("content").alias("body"),
    )


def read_lines_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read line-delimited files under `sync_run=N/` as `event_lines`.

    Large files are split across tasks, so line numbers are unavailable. Instead, `line_id` combines
    the sync run with a hash of the text, so ties resolve in favor of the later run.
    """
    hash_bits = 40
    text_hash = F.shiftrightunsigned(F.xxhash64("value"), 64 - hash_bits)
    line_id = F.shiftleft(F.col("sync_run").cast("bigint"), hash_bits) + text_hash
    return spark.read.load(folder, "text", "value string, sync_run int").select(
        line_id.alias("line_id"), "sync_run", F.col("value").alias("line_text")
    )
