"""Streaming export file decoders for Python tasks. Memory usage scales with the largest record."""

import csv
import io
import json
import re
import sys
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Yields (size, values) for each record in a file.
Decoder = Callable[[BinaryIO], Iterator[tuple[int, tuple]]]

_CHUNK_CHARS = 1 << 16
_BATCH_CHARS = 1 << 22
_CHARS_PER_ROW = 100
# A value that ends or fails to parse this close to the end of the buffer may just be truncated.
_LOOKAHEAD = 16
_NOT_SPACE = re.compile(r"[^ \t\r\n]")


class UnreadableFileError(Exception):
    """Raised when a file cannot be decoded. The message is used as the rejection reason."""


def _validate_unique_keys(pairs: list[tuple[str, object]]) -> None:
    if len({key for key, _ in pairs}) < len(pairs):
        raise ValueError("An object repeats a key")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _JsonScanner:
    """Incrementally scans the outer structure of strict JSON, returning nested values as raw text."""

    def __init__(self, stream: TextIO) -> None:
        self._stream = stream
        self._buffer = ""
        self._at = 0
        self._decoder = json.JSONDecoder(
            object_pairs_hook=_validate_unique_keys,
            parse_constant=_reject_json_constant,
            parse_int=str,
            parse_float=str,
        )

    def _read_more(self) -> bool:
        chunk = self._stream.read(max(_CHUNK_CHARS, len(self._buffer) - self._at))
        if chunk:
            self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while not (match := _NOT_SPACE.search(self._buffer, self._at)):
            self._at = len(self._buffer)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def expect(self, character: str) -> None:
        """Consume `character` or raise `ValueError`. An empty string matches EOF."""
        if self.peek() != character:
            raise ValueError(f"Expected {character or 'the end'}")
        self._at += 1

    def value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._buffer, self._at)[1]
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or error.pos + _LOOKAHEAD > len(self._buffer)
                if not (maybe_truncated and self._read_more()):
                    raise
            else:
                if end + _LOOKAHEAD <= len(self._buffer) or not self._read_more():
                    start, self._at = self._at, end
                    return self._buffer[start:end]

    def within(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each array element or object member, which the caller must then consume."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self.expect(",")
                yield
        self.expect(closing)


def iter_json_array(stream: TextIO, key: str) -> Iterator[str]:
    """Yield the raw text of each array element under a top-level key. Invalid JSON raises `ValueError`."""
    scanner, keys = _JsonScanner(stream), []
    if scanner.peek() != "{":
        scanner.value()
    else:
        for _ in scanner.within("{", "}"):
            if scanner.peek() != '"':
                raise ValueError("Expected a key")
            keys.append((json.loads(scanner.value()), None))
            scanner.expect(":")
            if keys[-1][0] == key and scanner.peek() == "[":
                yield from (scanner.value() for _ in scanner.within("[", "]"))
            else:
                scanner.value()
    _validate_unique_keys(keys)
    scanner.expect("")


def zipped_records(file: BinaryIO, key: str) -> Iterator[tuple[int, tuple]]:
    """Yield records from the first `.json` member of a ZIP archive using `iter_json_array`."""
    with zipfile.ZipFile(file) as archive:
        member = next(
            (entry for entry in archive.infolist() if entry.filename.endswith(".json")),
            None,
        )
        if member is None:
            raise UnreadableFileError("archive has no JSON member")
        stream = io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="")
        try:
            yield from ((len(text), (text,)) for text in iter_json_array(stream, key))
        except (ValueError, RecursionError) as error:
            raise UnreadableFileError("member is not valid JSON") from error


def csv_rows(file: BinaryIO, names: Sequence[str]) -> Iterator[tuple[int, tuple]]:
    """Decode each CSV record into the values for `names` and (header, value) pairs for the other columns."""
    csv.field_size_limit(sys.maxsize)
    records = filter(None, csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")))
    header = [name.lower().replace(" ", "_") for name in next(records, ())]
    null_defaults = dict.fromkeys(header)
    for fields in records:
        row = null_defaults | dict(zip(header, fields))
        yield sum(map(len, fields)), (
            [row.pop(name, None) for name in names],
            list(row.items()),
        )


def _open(source: bytes | str) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", source))
    return filesystem.open_input_file(path)


def _find_decode_error(
    source: bytes | str | None, decode: Decoder, complaint: str
) -> str | None:
    """Decode the entire file and return the failure reason, or None on success."""
    if source is None:
        return "download failed"
    with _open(source) as file:
        try:
            deque(decode(file), maxlen=0)
        except UnreadableFileError as error:
            return str(error)
        except (MemoryError, ConnectionError, TimeoutError):
            raise
        except Exception:
            # Catch broadly because each compression codec raises its own exception types.
            return complaint
    return None


def decode_files(
    batches: Iterable[pa.RecordBatch],
    decode: Decoder,
    complaint: str,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode files into record batches. The last input column holds each file's bytes or URI.

    Each output row has the file's other columns, the record's position and values, and a null rejection
    reason. A file with no records produces one row with a null position. Files are read twice, to
    validate and then to decode, so a file that fails partway produces only a rejected row.
    """

    def iter_rows() -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            null_padding = (None,) * (len(schema) - batch.num_columns)
            for file_row in zip(*batch.columns):
                *metadata, source = (value.as_py() for value in file_row)
                reason = _find_decode_error(source, decode, complaint)
                position = None
                if reason is None:
                    with _open(source) as stream:
                        for position, (size, values) in enumerate(decode(stream)):
                            yield size, (*metadata, position, *values, None)
                if position is None:
                    yield 0, (*metadata, *null_padding, reason)

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )

    buffered_rows, buffered_chars = [], 0
    for size, row in iter_rows():
        buffered_rows.append(row)
        buffered_chars += size + _CHARS_PER_ROW
        if buffered_chars >= _BATCH_CHARS:
            yield build_batch(buffered_rows)
            buffered_rows, buffered_chars = [], 0
    if buffered_rows:
        yield build_batch(buffered_rows)
