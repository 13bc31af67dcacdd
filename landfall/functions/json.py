"""Strict JSON parsing and path-based access to the parsed variant."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import bind, is_true

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

_STRING = f'"{STRING_CONTENT}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Numbers whose formatting survives a round trip through a variant.
_STABLE_NUMBER = (
    r"(?!-0[^.])-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{0,17}[1-9])?(?![0-9.eE])"
)
_END_SENTINEL = "end of the JSON text"
# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"


def parse_json(text: Column | str) -> Column:
    """Parse valid JSON to a variant. Return null for truncated input, duplicate keys or trailing text.

    Spark stops parsing after the first value. To detect trailing text, the input is wrapped in an
    array with a sentinel that must parse as the second element.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return bind(
        wrapped,
        lambda pair: F.when(Json(pair)[1].text == _END_SENTINEL, Json(pair)[0].value),
    )


def keep_number_text(text: Column | str) -> Column:
    """Rewrite JSON numbers that parsing would reformat, such as `1.50`, as marker-prefixed strings.

    Use `RawJson` to read the parsed result.
    """
    skip_pattern = rf'(?:{_STRING}|[^"0-9-]++|{_STABLE_NUMBER})*+'
    return F.regexp_replace(
        text, rf"\G({skip_pattern})({_NUMBER})(?!\s*:)", f'$1"{_NUMBER_MARKER}$2"'
    )


def nullify_empty_objects(text: Column | str) -> Column:
    """Replace every empty object in a JSON string with `null`, at any depth."""
    skip_pattern = rf'(?:{_STRING}|[^"{{]++|\{{(?![ \t\r\n]*\}}))*+'
    return F.regexp_replace(text, rf"\G({skip_pattern})\{{[ \t\r\n]*\}}", "$1null")


def parse_string_map(text: Column | str) -> Column:
    """Parse a JSON object to a string map, preserving number formatting. Other input returns null."""
    return RawJson(parse_json(keep_number_text(text))).text_entries


def get_raw_text(node: Json, source: Column | str) -> Column:
    """Return the text of `node`, reparsing `source` only for numbers to recover their formatting."""
    raw_node = RawJson(F.try_parse_json(keep_number_text(source)), node.path)
    return F.when(node.is_number, raw_node.text).otherwise(node.text)


@dataclass(frozen=True, eq=False)
class Json:
    """An accessor for a JSON path in a variant column, such as `Json("record")["user"]["login"]`.

    Indexing only extends the path, so reading a deeply nested value takes a single lookup. Reads
    return null if the path is missing or its value has an incompatible type.
    """

    root: Column | str
    path: str = "$"

    def __getitem__(self, key: str | int) -> Json:
        if isinstance(key, int):
            return type(self)(self.root, f"{self.path}[{key}]")
        for quote in "\"'":
            if quote not in key:
                return type(self)(self.root, f"{self.path}[{quote}{key}{quote}]")
        return type(self)(F.try_element_at(self.entries, F.lit(key)))

    def at(self, dotted_path: str) -> Json:
        """Return the node at a dot-separated key path, or this node if the path is empty."""
        return reduce(
            Json.__getitem__, dotted_path.split(".") if dotted_path else (), self
        )

    def _read(self, data_type: str) -> Column:
        return F.try_variant_get(self.root, self.path, data_type)

    @property
    def value(self) -> Column:
        """The value as a variant. An explicit JSON null is preserved; a missing path is SQL null."""
        return self._read("variant")

    @property
    def text(self) -> Column:
        """The value as text: unquoted for strings, serialized for other types, null for a JSON null."""
        return self._read("string")

    @property
    def json_text(self) -> Column:
        """The value serialized as JSON, with strings quoted; null for a JSON null."""
        return F.when(~F.is_variant_null(self.value), F.to_json(self.value))

    @property
    def items(self) -> Column:
        """The elements of a JSON array, as variants."""
        return self._read("array<variant>")

    @property
    def text_items(self) -> Column:
        """The elements of a JSON array, as strings."""
        return self._read("array<string>")

    @property
    def entries(self) -> Column:
        """A JSON object as a map with variant values."""
        return self._read("map<string,variant>")

    @property
    def text_entries(self) -> Column:
        """A JSON object as a map with string values."""
        return self._read("map<string,string>")

    @property
    def is_present(self) -> Column:
        """Whether the path exists, even if its value is a JSON null."""
        return F.isnotnull(self.value)

    @property
    def has_value(self) -> Column:
        """Whether the path exists and its value is not a JSON null."""
        return F.isnotnull(self.text)

    @property
    def is_object(self) -> Column:
        """Whether the value is a JSON object."""
        return F.isnotnull(self._read("struct<>"))

    @property
    def is_string(self) -> Column:
        """Whether the value is a JSON string, the only JSON type that can be cast to binary."""
        return F.isnotnull(self._read("binary"))

    @property
    def is_number(self) -> Column:
        """Whether the value is a JSON number, as opposed to a numeric string."""
        return ~self.is_string & is_true(F.rlike(self.text, F.lit(r"\A-?[0-9]")))


def _strip_number_markers(text: Column) -> Column:
    return F.regexp_replace(
        text, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}({_NUMBER})"', "$1"
    )


class RawJson(Json):
    """An accessor that restores number formatting in JSON preprocessed by `keep_number_text`."""

    @property
    def text(self) -> Column:
        return _strip_number_markers(super().text)

    @property
    def json_text(self) -> Column:
        return _strip_number_markers(super().json_text)

    @property
    def text_items(self) -> Column:
        return F.transform(super().text_items, _strip_number_markers)

    @property
    def text_entries(self) -> Column:
        return F.transform_values(
            super().text_entries, lambda _, text: _strip_number_markers(text)
        )
