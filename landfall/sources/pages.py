"""Extract records from landed API responses."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import evaluate_once, or_default
from landfall.functions.convert import read_fields
from landfall.functions.json import Json, RawJson, parse_json
from landfall.operators.partitions import MIN_REPARTITION_BYTES, repartition_small_input
from landfall.operators.ranking import first_per_group
from landfall.operators.rejects import RAW, REASON, flag_rejected, is_rejected

# JSON accessors for a row's record. Use VERBATIM_RECORD if it was parsed after `keep_number_text`.
RECORD = Json(RAW)
VERBATIM_RECORD = RawJson(RAW)
# Tiebreaker for records with the same key and sequence: the latest delivery takes precedence.
PAGE_ORDER = ("page_id", "position")
# Source page metadata carried on every record.
LINEAGE_COLUMNS = ("page_id", "sync_run", "account", "parent_key", "page_no")

RecordSelector = str | Callable[[Json], Column]


def filter_by_endpoint(pages: DataFrame, *endpoints: str) -> DataFrame:
    """Return the pages fetched from the given endpoints."""
    return pages.where(F.col("endpoint").isin(*endpoints))


def parse_page_bodies(
    pages: DataFrame,
    body: Column | str = "body",
    origin: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Parse each page's body into `raw_record`, with a reject reason for non-200 responses and invalid JSON."""
    reason_expr = f"""
        CASE WHEN http_status != 200 THEN concat('HTTP status ', http_status)
             WHEN {RAW} IS NULL THEN 'body is not valid JSON' END AS {REASON}"""
    # Raise the threshold: the size estimate covers all pages, and one endpoint is a small fraction of them.
    pages = repartition_small_input(pages, 16 * MIN_REPARTITION_BYTES)
    parsed = pages.select(
        *origin, "http_status", evaluate_once(parse_json(body)).alias(RAW)
    )
    return parsed.selectExpr(*origin, RAW, reason_expr)


def parse_valid_bodies(pages: DataFrame) -> DataFrame:
    """Parse pages with `parse_page_bodies` and drop the rejected ones."""
    return parse_page_bodies(pages).where(F.isnull(REASON)).drop(REASON)


def only_lists(bodies: DataFrame) -> DataFrame:
    """Flag bodies that are not a JSON array as rejected."""
    return flag_rejected(bodies, F.when(F.isnull(RECORD.items), "body is not a list"))


def not_found_is_empty(bodies: DataFrame) -> DataFrame:
    """Treat HTTP 404 responses as valid, empty pages."""
    is_not_404 = ~F.equal_null(REASON, F.lit("HTTP status 404"))
    return bodies.withColumns(
        {name: F.when(is_not_404, F.col(name)) for name in (RAW, REASON)}
    )


def with_record_offsets(bodies: DataFrame, records_path: str = "") -> DataFrame:
    """Keep the latest valid page per request and add its offset within the listing as `records_before`.

    Rejected pages are retained. The sort runs on page sizes only, without the bodies.
    """
    listing_keys = ["account", "parent_key", "sync_run"]
    page_size = or_default(F.array_size(RECORD.at(records_path).items), 0).alias("size")
    page_sizes = bodies.where(F.isnull(REASON)).select(*LINEAGE_COLUMNS, page_size)
    offset = F.sum("size").over(
        Window.partitionBy(*listing_keys).orderBy("page_no")
    ) - F.col("size")
    latest_pages = first_per_group(
        page_sizes, [*listing_keys, "page_no"], [F.desc("page_id")]
    )
    offsets = latest_pages.select(
        F.struct(*LINEAGE_COLUMNS).alias("_page"), offset.alias("records_before")
    )
    joined = bodies.join(
        offsets, F.struct(*LINEAGE_COLUMNS) == F.col("_page"), "left"
    ).drop("_page")
    return joined.dropna("all", subset=["records_before", REASON])


def get_failed_requests(bodies: DataFrame) -> DataFrame:
    """Return the requests that failed on every attempt, with their `attempts` count and `last_reason`.

    Requests that succeeded on a retry are excluded because they leave no gap in the data.
    """
    request_keys = [
        name for name in bodies.columns if name not in ("page_id", RAW, REASON)
    ]
    return (
        bodies.groupBy(*request_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(REASON, "page_id").alias("last_reason"),
            F.count(REASON).alias("failures"),
        )
        .where("failures = attempts")
        .drop("failures")
    )


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Return the requests that never succeeded, across all endpoints in the landed pages."""
    request_keys = ["endpoint", "account", "parent_key", "sync_run", "page_no"]
    return get_failed_requests(
        parse_page_bodies(pages, origin=[*request_keys, "page_id"])
    )


def get_complete_listings(bodies: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the scopes and sync runs in which every requested page has a valid response."""
    requests = bodies.groupBy(
        *dict.fromkeys([*scope, "parent_key", "sync_run", "page_no"])
    )
    listings = requests.agg(F.bool_or(F.isnull(REASON)).alias("answered")).groupBy(
        *scope, "sync_run"
    )
    return (
        listings.agg(F.bool_and("answered").alias("complete"))
        .where("complete")
        .drop("complete")
    )


def explode_records(
    bodies: DataFrame, selector: RecordSelector | None = ""
) -> DataFrame:
    """Explode each body's record array into one row per record, with a zero-based `position`.

    `selector` is the dotted path to the array, a function that extracts it, or None if each body is
    a single record. A rejected body is retained as one row.
    """
    if selector is None:
        return bodies.withColumn("position", F.lit(0))
    items = RECORD.at(selector).items if isinstance(selector, str) else selector(RECORD)
    is_page_rejected = is_rejected(bodies)
    exploded = F.posexplode_outer(F.when(~is_page_rejected, items)).alias(
        "position", RAW
    )
    passthrough_cols = [name for name in bodies.columns if name != RAW]
    return bodies.select(*passthrough_cols, exploded).where(
        F.isnotnull("position") | is_page_rejected
    )


def extract_page_records(
    pages: DataFrame, selector: RecordSelector | None = "", schema: str | None = None
) -> DataFrame:
    """Extract records from `pages` and add the `schema` columns. If `selector` is None, each body is one record."""
    records = explode_records(parse_page_bodies(pages), selector)
    return records.select("*", *read_fields(RECORD, schema)) if schema else records
