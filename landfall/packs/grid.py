"""Electric grid operator pack: hourly load in local time, prices and yearly statistics, all landed as strings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import evaluate_once, or_default
from landfall.functions.json import keep_number_text
from landfall.functions.scalars import if_matches, to_decimal, to_double
from landfall.functions.times import wall_clock
from landfall.operators import rollups
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.partitions import repartition_small_input
from landfall.operators.rejects import flag_missing
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sinks.layouts import PartitionLayout
from landfall.sources.pages import VERBATIM_RECORD

MEGAWATTS = "decimal(18,3)"
# Keep the latest revision per zone, supply type and hour, breaking ties by the highest load.
REVISIONS = ChangeOrder(
    ("bidding_zone", "supply_type", "local_time", "date_offset"), "sync_run", ("load",)
)

_SERIES = ["bidding_zone", "supply_type"]
_BY_MONTH = PartitionLayout(time="local_date", unit="month")


def with_load_time(rows: DataFrame, local_time_col: str = "local_time") -> DataFrame:
    """Add the `load_time` timestamp and `local_date`, derived from a local time and its `date_offset`.

    The offset disambiguates the hour that repeats when daylight saving time ends.
    """
    load_time = wall_clock(F.col(local_time_col), F.col("date_offset"))
    local_date = F.when(
        F.isnotnull("load_time"), F.substring(local_time_col, 1, 10)
    ).try_cast("date")
    return (
        repartition_small_input(rows)
        .withColumn("load_time", evaluate_once(load_time))
        .withColumn("local_date", local_date)
    )


def _clean_loads(rows: DataFrame) -> DataFrame:
    return (
        with_load_time(rows)
        .withColumn("supply_type", or_default("supply_type", "Unknown"))
        .withColumn("load", to_double(F.col("load_mw")))
        .dropna(subset=["bidding_zone", "load_time", "load"])
    )


def deduplicate_loads(rows: DataFrame) -> DataFrame:
    """Return the latest valid `grid_load` row per zone, supply type and hour."""
    return get_latest_changes(_clean_loads(rows), REVISIONS)


def daily_extremes(deduplicated_loads: DataFrame) -> DataFrame:
    """Compute each zone's peak and valley load per local day, with each supply type's contribution."""
    loads = deduplicated_loads.withColumn("load", to_decimal(F.col("load_mw"), 18, 3))
    group_keys = ["bidding_zone", "local_date"]
    return rollups.compute_peaks_and_valleys(
        loads, group_keys, "supply_type", "load_time", "load"
    ).selectExpr(
        *group_keys,
        "supply_type",
        f"try_cast(peak AS {MEGAWATTS}) AS peak_mw",
        "peak_at",
        f"try_cast(valley AS {MEGAWATTS}) AS valley_mw",
        "valley_at",
        f"try_cast(part_peak AS {MEGAWATTS}) AS type_peak_mw",
        f"try_cast(part_valley AS {MEGAWATTS}) AS type_valley_mw",
    )


def month_totals(deduplicated_loads: DataFrame) -> DataFrame:
    """Count the hours and sum the load per zone, supply type and month."""
    loads = deduplicated_loads.withColumn("load", to_decimal(F.col("load_mw"), 28, 9))
    return rollups.month_totals(loads, _SERIES, "local_date", "load")


def monthly_energy(monthly_totals: DataFrame) -> DataFrame:
    """Convert `month_totals` output to GWh, adding the yearly total and a monthly index."""
    return rollups.with_year_totals(monthly_totals, _SERIES).selectExpr(
        *_SERIES,
        "month_start",
        "row_count AS hours",
        "double(month_total) / 1000 AS energy_gwh",
        "double(year_total) / 1000 AS year_gwh",
        "monthly_index",
    )


def _load_summaries(load: Load) -> None:
    """Upsert the new rows and recompute the summaries for the affected months."""
    load.upsert(load.job, _clean_loads(load.rows), REVISIONS, _BY_MONTH)
    load.wait()
    table = load.warehouse.table(load.job)
    changed_months = table.changed_after(load.number - 1)
    load.replace(
        "grid.daily_extremes",
        daily_extremes(table.read(changed_months)),
        _BY_MONTH,
        changed_months,
    )
    load.replace(
        "grid.month_totals",
        month_totals(table.read(changed_months)),
        PartitionLayout(time="month_start"),
        changed_months,
    )
    load.wait()
    load.replace(
        "grid.monthly_energy", monthly_energy(load.warehouse.read("grid.month_totals"))
    )


def hours(rows: DataFrame) -> DataFrame:
    """Cast the `grid_load` columns, flagging rows without a zone or a valid time as rejected."""
    amount_cols = {
        name: to_decimal(F.col(name), 18, 3) for name in ("load_mw", "forecast_mw")
    }
    return flag_missing(
        with_load_time(rows).withColumns(amount_cols), "bidding_zone", "load_time"
    )


def _load_hours(load: Load) -> None:
    valid_rows = load.accept(load.keep(hours(load.rows)))
    load.append(load.job, valid_rows)
    load.advance_cursors(valid_rows, "local_date")


def _append_only_resource(
    name: str, labels: str, amounts: str, keys: Sequence[str], **settings: object
) -> Resource:
    """Build an append-only resource for a grid operator dataset with the given label and amount fields."""
    schema = ", ".join(
        [labels, *(f"{amount} {MEGAWATTS}" for amount in amounts.split())]
    )
    base_settings = {"keys": ("account", *keys), "landing": "listing_pages"}
    return Resource(
        f"grid.{name}",
        f"grid/{name}",
        schema,
        name,
        "append",
        **base_settings,
        **settings,
    )


def _with_validated_load_time(records: DataFrame) -> DataFrame:
    return flag_missing(with_load_time(records, "date"), "load_time")


def _timestamped_resource(name: str, label: str, amounts: str) -> Resource:
    labels = f"date string, date_offset string, {label} string"
    return _append_only_resource(
        name,
        labels,
        amounts,
        ["load_time", label],
        cursor="load_time",
        reshape=_with_validated_load_time,
    )


def _with_period(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the validated `period`, `period_start`, a concatenated `record_key` and a map of all `figures`.

    The map also includes measures that are not declared in the table schema.
    """
    key_cols = [VERBATIM_RECORD[key].text for key in keys]
    if keys[0] == "year":
        period = if_matches(key_cols[0], "[0-9]{4}")
        start = wall_clock(F.concat(period, F.lit("-01-01 00:00:00")))
    else:
        start = wall_clock(key_cols[0])
        period = F.when(start.isNotNull(), key_cols[0])
    measures = F.map_filter(
        VERBATIM_RECORD.text_entries, lambda name, _: name.rlike(r"_(GWh|EURxMWh)\z")
    )
    derived_cols = {
        "period": period,
        "period_start": start,
        "record_key": F.array_join(F.array(*key_cols), "|", ""),
        "figures": F.transform_values(
            measures, lambda _, value: to_decimal(value, 18, 3)
        ),
    }
    return flag_missing(records.withColumns(derived_cols), "period")


def _periodic_resource(
    name: str, labels: str, amounts: str, keys: Sequence[str]
) -> Resource:
    reshape = partial(_with_period, keys=keys)
    return _append_only_resource(
        name,
        labels,
        amounts,
        keys,
        cursor="period_start",
        reshape=reshape,
        rewrite=keep_number_text,
    )


def _yearly_resource(
    name: str, labels: str, amount: str = "consumption_GWh"
) -> Resource:
    fields = ", ".join(["year int", *(f"{label} string" for label in labels.split())])
    return _periodic_resource(name, fields, amount, ["year", *labels.split()])


LOAD = SyncJob("grid.load", _load_hours, "grid_load")
SUMMARIES = SyncJob("grid.settled_load", _load_summaries, "grid_load")
STATISTICS = (
    _periodic_resource(
        "daily_prices",
        "reference_date timestamp, macrozone string, publication_date timestamp, data_type string, date_tz string",
        "base_price_EURxMWh incentive_component_EURxMWh unbalance_price_EURxMWh",
        ["reference_date", "macrozone"],
    ),
    _yearly_resource("national_demand", "month", "demand_GWh"),
    _yearly_resource("coverage_by_source", "region source", "coverage_GWh"),
    _yearly_resource("demand_by_type", "region type", "demand_GWh"),
    _yearly_resource("consumption_by_sector", "region province sector"),
    _yearly_resource("market_stat", "region province market"),
    _yearly_resource("industry_sector", "region province activity class"),
    _yearly_resource("services_sector", "region province activity class"),
    _yearly_resource("total_stat", "region province sector activity class"),
)
RESOURCES = (
    *STATISTICS,
    _timestamped_resource(
        "total_load", "bidding_zone", "total_load_MW forecast_total_load_MW"
    ),
    _timestamped_resource(
        "market_load", "bidding_zone", "market_load_MW forecast_market_load_MW"
    ),
    _timestamped_resource("peak_valley_load", "date_tz", "peak_load_GW valley_load_GW"),
    _timestamped_resource(
        "peak_valley_load_details",
        "type",
        "peak_load_GW valley_load_GW primary_source_GW",
    ),
    _append_only_resource(
        "monthly_index_industrial_electrical_consumption",
        "date timestamp, region string, sector string, tension_type string",
        "monthly_imcei consumption_Gwh",
        ["date", "region", "sector", "tension_type"],
        cursor="date",
    ),
)

PACK = Pack("grid", [LOAD, SUMMARIES], RESOURCES)
