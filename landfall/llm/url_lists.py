"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time.

A list entry is a row of `list_name`, `pattern`, `action` (`block`, `allow` or `remove`), `dated` and
an optional `expires`. A pattern is either a domain, which also matches its subdomains, or a host
with a path, which also matches its subpaths. Entries are converted to validity intervals, and an
as-of join finds the interval active at each fetch. Both steps are prefix scans over range blocks,
so they tolerate skew where one site accounts for most captures or entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import bind, is_true, or_default
from landfall.llm.columns import find_all
from landfall.llm.grouped import with_running_aggregates
from landfall.operators.joins import join_small_lookup
from landfall.session import materialize

# In ascending precedence, for breaking ties between entries with the same list, pattern and date.
ACTIONS = ("allow", "block", "remove")

# An optional scheme and user, the host, an optional port, and the path.
_URL = r"^(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)*+(\[[^\]/]*+\]|[^/?#:]*+)[^/?#]*+([^?#]*+)"
# Escaped `/`, `?`, `#` and `%` must not decode into delimiters, and a bare percent sign is not an escape.
_PRESERVED_PERCENT = "%(?=2f|3f|23|25)|%(?![0-9a-f]{2})"


def _percent_decode(segment: Column) -> Column:
    """Percent-decode a path segment, leaving it unchanged if its escapes are not valid UTF-8."""
    escaped = F.replace(
        F.regexp_replace(segment, _PRESERVED_PERCENT, "%25"), F.lit("+"), F.lit("%2b")
    )
    decoded = F.lower(F.try_url_decode(escaped))
    return F.when(
        segment.contains("%") & ~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded
    ).otherwise(segment)


def _resolve_dot_segments(segments: Column) -> Column:
    """Remove each `..` segment along with the preceding segment it cancels."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return F.struct(skip_count.alias("owed"), suffix.alias("rest"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count, suffix = acc["owed"], acc["rest"]
        return (
            F.when(segment == "..", make_state(skip_count + 1, suffix))
            .when(skip_count > 0, make_state(skip_count - 1, suffix))
            .otherwise(make_state(skip_count, F.concat_ws("/", segment, suffix)))
        )

    path = F.aggregate(
        F.reverse(segments), make_state(F.lit(0), F.lit("")), merge_segment
    )["rest"]
    return F.when(F.array_contains(segments, ".."), find_all(path, "[^/]+")).otherwise(
        segments
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into normalised, non-empty host labels and path segments."""
    lowercase_url = F.lower(F.trim(url))
    host, path = (F.regexp_extract(lowercase_url, _URL, group) for group in (1, 2))
    segments = F.array_remove(
        F.transform(find_all(path, "[^/]+"), _percent_decode), "."
    )
    return find_all(host, "[^.]+"), bind(segments, _resolve_dot_segments)


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all patterns within the length limits that match a URL, from least to most specific."""

    def capped_sequence(count: Column, limit: int) -> Column:
        return F.slice(
            F.sequence(F.lit(1), F.lit(max(limit, 1))), 1, F.least(count, F.lit(limit))
        )

    def build_patterns(url_parts: Column) -> Column:
        labels, segments = url_parts[0], url_parts[1]
        domains = F.transform(
            capped_sequence(F.size(labels), max_labels),
            lambda n: F.concat_ws(".", F.slice(labels, -n, n)),
        )
        paths = F.transform(
            capped_sequence(F.size(segments), max_segments),
            lambda n: _pattern(labels, F.slice(segments, 1, n)),
        )
        return F.concat(domains, paths)

    return bind(F.array(*_split_url(url)), build_patterns)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to intervals with `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    `valid_to` is exclusive, and null for open intervals. An entry is valid until it expires or the
    next entry for its list and pattern takes effect, so their intervals never overlap. Ties on date
    are broken by action (`remove`, then `block`, then `allow`) and then by latest expiry. Entries are
    deduplicated, and those without a list, a host, a date or a known action are dropped.
    """
    labels, segments = _split_url(F.col("pattern"))
    expires = F.col("expires") if "expires" in entries.columns else F.lit(None)
    parsed_entries = entries.where(F.size(labels) > 0).select(
        "list_name",
        _pattern(labels, segments).alias("pattern"),
        F.col("dated").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strength"),
        expires.cast("timestamp").alias("expires"),
        "action",
    )
    deduplicated = (
        parsed_entries.dropna(subset=["list_name", "valid_from"])
        .where("strength > 0")
        .groupBy("list_name", "pattern", "valid_from")
        .agg(
            F.max(F.struct("strength", F.isnull("expires"), "expires", "action")).alias(
                "won"
            )
        )
    )
    with_next_start = with_running_aggregates(
        deduplicated,
        ["list_name", "pattern"],
        [F.desc("valid_from")],
        {"next": (F.min, "valid_from")},
    )
    intervals = with_next_start.select(
        "list_name",
        "pattern",
        "won.action",
        "valid_from",
        F.least("next", "won.expires").alias("valid_to"),
    )
    return intervals.where(
        (F.col("action") != "remove")
        & ~is_true(F.col("valid_to") <= F.col("valid_from"))
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe row to the `entry` for its list and pattern that is valid at time `at`."""
    interval_starts = intervals.select(
        "list_name",
        "pattern",
        F.col("valid_from").alias("at"),
        F.struct("valid_from", "valid_to", "action").alias("opening"),
    )
    # Interval starts have a null `capture`, so they sort before probe rows with the same timestamp.
    timeline = probes.unionByName(interval_starts, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline,
        ["list_name", "pattern"],
        ["at", "capture"],
        {"entry": (F.max, "opening")},
    )
    return forward_filled.dropna(subset=["capture", "entry"]).where(
        ~is_true(F.col("entry.valid_to") <= F.col("at"))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag whether each capture's `url` was blocked as of `fetched_at`.

    The most specific active pattern applies. Ties between lists go to `block`, then to the list name
    that sorts last. Adds or overwrites `blocked`, `n_active` (the number of active matching entries),
    and the applied entry's `list_name`, `pattern`, `valid_from` and `valid_to`.

    Matching ignores scheme, user, port, query, fragment and case, and normalises percent escapes,
    `.` and `..` in paths. A capture without a host or a fetch time matches nothing and is not blocked.
    Duplicate captures are preserved, and URLs may have any length. Empty `entries` blocks nothing,
    and empty `captures` returns no rows. `captures` is materialized once, so prune its columns first.
    """
    intervals = materialize(validity_intervals(entries), "intervals")
    pattern_parts = find_all(F.substring_index("pattern", "/", 1), "[^.]+"), find_all(
        F.col("pattern"), "/"
    )
    max_depths = intervals.agg(
        *(or_default(F.max(F.size(part)), 0) for part in pattern_parts)
    ).first()
    captures_with_id = captures.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("capture")
    )
    captures_with_id = materialize(captures_with_id, "captures")

    candidates = captures_with_id.where(F.col("row.fetched_at").isNotNull()).select(
        "capture",
        F.col("row.fetched_at").cast("timestamp").alias("at"),
        F.posexplode(covering_patterns(F.col("row.url"), *max_depths)).alias(
            "narrowness", "pattern"
        ),
    )
    probes = join_small_lookup(
        candidates,
        intervals.select("list_name", "pattern").distinct(),
        ["pattern"],
        ["capture"],
    )
    is_blocked = (F.col("entry.action") == "block").alias("blocked")
    precedence_key = F.struct(
        "narrowness",
        is_blocked,
        "list_name",
        "pattern",
        "entry.valid_from",
        "entry.valid_to",
    )
    best_matches = (
        _join_as_of(probes, intervals)
        .groupBy("capture")
        .agg(F.count("*").alias("n_active"), F.max(precedence_key).alias("by"))
    )
    added_columns = {
        "blocked": is_true("by.blocked"),
        "n_active": or_default("n_active", 0),
    } | {
        name: F.col("by")[name]
        for name in ("list_name", "pattern", "valid_from", "valid_to")
    }
    input_columns = (
        F.col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in added_columns
    )
    return captures_with_id.join(best_matches, "capture", "left").select(
        *input_columns, *(value.alias(name) for name, value in added_columns.items())
    )
