"""Binary file sink that writes one file per row from the executors."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.folders import Folder


def write_blobs(
    df: DataFrame, folder: str, path_col: str, content_col: str
) -> DataFrame:
    """Write each row's content to its relative path under `folder`, which all executors must share.

    The result replaces `content_col` with the `byte_count` and `sha256_hex` of the file as read back;
    both are null if the path or content is null. Files are written lazily, when an action runs.
    Writes are atomic and paths are deterministic, so task retries and reruns are idempotent.
    """
    if not folder:
        raise ValueError("Files can only be written to an output folder")
    uri = quote(
        re.sub(r"\As3[an]:", "s3:", Folder(df.sparkSession, folder).uri), safe="/:@"
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def write_file(
            relative_path: str | None, data: bytes | None
        ) -> tuple[int | None, str | None]:
            if relative_path is None or data is None:
                return None, None
            target_path = posixpath.join(root, relative_path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f"_draft-{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(data)
            fs.move(temp_path, target_path)
            with fs.open_input_stream(target_path, compression=None) as stream:
                written_data = stream.read()
            return len(written_data), hashlib.sha256(written_data).hexdigest()

        for batch in batches:
            file_stats = [
                write_file(p.as_py(), c.as_py())
                for p, c in zip(batch[path_col], batch[content_col])
            ]
            yield (
                batch.drop_columns([content_col])
                .append_column(
                    "byte_count", pa.array([size for size, _ in file_stats], pa.int64())
                )
                .append_column(
                    "sha256_hex",
                    pa.array([digest for _, digest in file_stats], pa.string()),
                )
            )

    is_unsafe_path = F.col(path_col).rlike(r"\A/|(\A|/)\.\.(/|\z)")
    path_error = F.raise_error(
        F.concat(F.lit("A path leads out of the output folder: "), path_col)
    )
    validated_df = df.withColumn(
        path_col, F.when(is_unsafe_path, path_error).otherwise(F.col(path_col))
    )
    stats_fields = [
        StructField("byte_count", LongType()),
        StructField("sha256_hex", StringType()),
    ]
    return validated_df.mapInArrow(
        write_batches,
        StructType([*validated_df.drop(content_col).schema, *stats_fields]),
    )
