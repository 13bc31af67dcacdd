"""Builders for small test inputs. All data built with them is synthetic."""

import json
from datetime import timedelta

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from landfall.functions.json import Json, parse_json
from landfall.functions.times import utc
from landfall.sources.landing import SCHEMAS
from tests.compare import collect_rows

T0 = utc("2024-03-10")

# Each example runs several Spark jobs, so property tests use a few large examples.
FEW_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def at(seconds):
    """Return the timestamp `seconds` after `T0`, a DST transition date in the test session's time zone."""
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def make_landing_df(spark, table, rows):
    """Create a landing table DataFrame from dicts. Omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def page(endpoint, body, **overrides):
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "sync_run": 1,
        "account": "a",
        "page_no": 1,
        "fetched_at": T0,
        "http_status": 200,
    }
    return defaults | {"endpoint": endpoint, "body": body_text} | overrides


def pages(spark, *rows):
    return make_landing_df(
        spark,
        "api_pages",
        [{"page_id": page_id} | row for page_id, row in enumerate(rows, 1)],
    )


def assert_text_cases(spark, expression, cases):
    """Assert that `expression` maps each input string in `cases` to its expected value."""
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(collect_rows(df.select("text", expression(F.col("text")).alias("result"))))
        == cases
    )


def assert_json_cases(spark, expression, cases):
    """Like `assert_text_cases`, but parse each input as JSON first."""
    assert_text_cases(spark, lambda text: expression(Json(parse_json(text))), cases)
