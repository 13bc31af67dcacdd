"""The malformed JSON here is made up for the tests."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size, sort_array

from landfall.functions import json_paths
from landfall.functions.json import (
    Json,
    keep_number_text,
    nullify_empty_objects,
    parse_json,
    parse_string_map,
)
from landfall.functions.text import snake_case, snake_case_name
from tests.builders import FEW_EXAMPLES, assert_json_cases, assert_text_cases

TEXT_STRATEGY = st.text('aB_.="\\{}[]1é', max_size=4)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | TEXT_STRATEGY,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TEXT_STRATEGY, inner, max_size=4),
    max_leaves=12,
)
DOCUMENTS_STRATEGY = st.lists(
    st.dictionaries(TEXT_STRATEGY, JSON_VALUE_STRATEGY, max_size=4),
    min_size=10,
    max_size=20,
)

INVALID_JSON = [
    None,
    "",
    '{"a":',
    '{"a":1,"a":2}',
    "{} x",
    "{}{}",
    "{},{}",
    "[1]]",
    "[NaN]",
    "{1.0:2}",
    "[01]",
]


def test_only_complete_and_strict_json_is_valid(spark):
    cases = dict.fromkeys(INVALID_JSON, False) | dict.fromkeys(
        [" {}\n", "null", '"x"', "[1.50]"], True
    )
    assert_text_cases(spark, lambda text: parse_json(text).isNotNull(), cases)
    for rewrite in (keep_number_text, nullify_empty_objects):
        assert_text_cases(
            spark, lambda text: parse_json(rewrite(text)).isNotNull(), cases
        )


def test_string_maps_preserve_number_formatting(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "0.00000001",
        "100.0",
        "12",
        "1" * 50,
        "true",
        '{"v":1.50}',
        '[1e3,"1e3"]',
    ]
    cases = {
        f'{{"x": "1.0 \\" 2.0", "y": [7, 0], "n": {literal}}}': literal
        for literal in literals
    }
    assert_text_cases(spark, lambda text: parse_string_map(text)["n"], cases)
    assert_text_cases(
        spark,
        lambda text: parse_string_map(text)["x"],
        dict.fromkeys(cases, '1.0 " 2.0'),
    )


def test_empty_objects_become_null_outside_strings(spark):
    cases = {
        '{"a":{ },"b":[{},"{}",[]],"c":{"d":{}}}': '{"a":null,"b":[null,"{}",[]],"c":{"d":null}}'
    }
    assert_text_cases(spark, nullify_empty_objects, cases)


def test_lookup_supports_special_characters_and_empty_keys(spark):
    for key in ("$id", "a.b", 'say "x"', 'it\'s "x"', ""):
        assert_json_cases(
            spark, lambda node: node[key].text, {json.dumps({key: 1}): "1", "{}": None}
        )


def test_distinguishes_null_from_missing(spark):
    assert_json_cases(
        spark, lambda node: node["a"].is_present, {'{"a":null}': True, "{}": False}
    )
    assert_json_cases(
        spark, lambda node: node["a"].has_value, {'{"a":null}': False, '{"a":0}': True}
    )
    assert Json("v").at("").path == "$"


def _flatten_leaves(value, path=()):
    if isinstance(value, dict):
        children = {snake_case_name(key): child for key, child in value.items()}.items()
    elif isinstance(value, list):
        children = enumerate(value)
    else:
        text = value if isinstance(value, str) else json.dumps(value)
        return [] if value is None else [{"path": ".".join(path), "value": text}]
    return [
        leaf
        for segment, child in children
        for leaf in _flatten_leaves(child, (*path, str(segment)))
    ]


def _paths(value, path=()):
    for item in value if isinstance(value, list) else [value]:
        for key, child in item.items() if isinstance(item, dict) else ():
            yield ".".join((*path, key))
            yield from _paths(child, (*path, key))


DEEPLY_NESTED_DOCUMENT = {
    "aB": 1,
    "a_b": {"X": "{}"},
    "AB": [[{"k": 2}]],
    "z": json.loads('{"d":' * 60 + "1" + "}" * 60),
}


def test_fully_traverses_wide_document_with_key_collision(spark):
    wide_document = json.dumps(
        {f"Key{n}": [{"v": n}] for n in range(20_000)} | {"key7": None}
    )
    leaf_count = {wide_document: 19_999}
    assert_text_cases(
        spark,
        lambda text: size(json_paths.extract_leaves(text, lambda _, k: snake_case(k))),
        leaf_count,
    )


@FEW_EXAMPLES
@given(DOCUMENTS_STRATEGY)
def test_traversals_match_recursive_reference(spark, documents):
    documents_by_text = {
        json.dumps(document): document
        for document in [*documents, DEEPLY_NESTED_DOCUMENT]
    }
    assert_text_cases(
        spark,
        lambda text: sort_array(
            json_paths.extract_leaves(text, lambda _, key: snake_case(key))
        ),
        {
            text: sorted(_flatten_leaves(v), key=lambda leaf: [*leaf.values()])
            for text, v in documents_by_text.items()
        },
    )
    assert_text_cases(
        spark,
        lambda text: sort_array(json_paths.key_paths(text)),
        {text: sorted(set(_paths(value))) for text, value in documents_by_text.items()},
    )
