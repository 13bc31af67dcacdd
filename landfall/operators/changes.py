"""Change data capture (CDC): derive the latest state from feeds of upserts and deletes.

A feed is any DataFrame of changes. Rows whose optional `_deleted` column is true are tombstones; an
upsert replaces the whole row. The result depends only on the set of changes, not on arrival order,
duplicates or batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import column
from landfall.functions.nested import to_comparable
from landfall.operators.joins import union_by_name
from landfall.operators.ranking import first_per_group

DELETED = "_deleted"


@dataclass(frozen=True)
class ChangeOrder:
    """The key columns that identify a record and the ordering that determines its latest change.

    The highest `sequence` takes precedence, then deletes, then the highest `ties`. Without `ties`, a
    row hash breaks ties so that reruns are deterministic. `sequence` may be a nested field path.
    """

    keys: Sequence[str]
    sequence: str
    ties: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        """The key and sequence columns, which must be non-null for a change to be applied."""
        return [*self.keys, self.sequence]

    def payload(self, changes: DataFrame) -> list[Column]:
        """Return the data columns, excluding the keys, sequence, tie-breakers and delete flag."""
        parent_column, _, nested_field = self.sequence.partition(".")
        excluded_columns = {*self.required, *self.ties, DELETED}
        return [
            (
                column(name).withField(nested_field, F.lit(0))
                if name == parent_column
                else column(name)
            )
            for name in changes.columns
            if name not in excluded_columns
        ]

    def tie_breaks(self, changes: DataFrame) -> list[Column]:
        """Return sort expressions that order changes with equal sequence by descending precedence."""
        tie_breakers = list(self.ties)
        if not tie_breakers:
            tie_breakers = [
                F.xxhash64(F.to_json(F.struct(*map(column, sorted(changes.columns)))))
            ]
        deletes_first = [DELETED] if DELETED in changes.columns else []
        return [F.desc(sort_key) for sort_key in deletes_first + tie_breakers]


def build_change_feed(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union upserts and deletes into one feed. Deletes need only the key, sequence and tie-breaker columns."""
    return union_by_name(
        [
            upserts.withColumn(DELETED, F.lit(False)),
            deletes.withColumn(DELETED, F.lit(True)),
        ]
    )


def get_latest_changes(changes: DataFrame, order: ChangeOrder) -> DataFrame:
    """Return the latest change for each key, including tombstones.

    Store this result between batches: without the tombstone, a late upsert would restore a deleted key.
    """
    return first_per_group(
        changes, order.keys, [F.desc(order.sequence), *order.tie_breaks(changes)]
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Remove tombstone rows and the delete flag column, if present."""
    if DELETED not in df.columns:
        return df
    return df.where(f"{DELETED} IS NOT TRUE").drop(DELETED)


def get_latest_state(changes: DataFrame, order: ChangeOrder) -> DataFrame:
    """Return the current row for each non-deleted key, ignoring changes with a null key or sequence."""
    return drop_tombstones(
        get_latest_changes(changes.dropna(subset=order.required), order)
    )


def get_states_as_of(
    changes: DataFrame, order: ChangeOrder, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot of the non-deleted rows at each cutoff, with the cutoff added as `as_of`.

    Changes are first reduced to the latest per key between consecutive cutoffs. The forward-fill
    window therefore holds at most one row per cutoff, however often a key changed.
    """
    cutoff_array = F.array(*map(F.lit, sorted(set(cutoffs))))
    num_cutoffs = len(set(cutoffs))
    start_index = F.size(
        F.filter(cutoff_array, lambda cutoff: cutoff < F.col(order.sequence))
    )
    binned_changes = (
        changes.dropna(subset=order.required)
        .where(F.col(order.sequence) <= max(cutoffs))
        .withColumn("_from", start_index)
    )
    versions = get_latest_changes(
        binned_changes, ChangeOrder([*order.keys, "_from"], order.sequence, order.ties)
    )
    end_index = F.lead("_from", default=num_cutoffs).over(
        Window.partitionBy(*order.keys).orderBy("_from")
    )
    active_cutoffs = F.slice(
        cutoff_array, F.col("_from") + 1, F.col("_until") - F.col("_from")
    )
    return (
        drop_tombstones(versions.withColumn("_until", end_index))
        .withColumn("as_of", F.explode(active_cutoffs))
        .drop("_from", "_until")
    )


def tracked_state(df: DataFrame, tracked_columns: Sequence[Column | str]) -> Column:
    """Combine the tracked columns into one non-null value for null-safe comparison."""
    values = [
        column(value) if isinstance(value, str) else value for value in tracked_columns
    ]
    state = F.struct(
        *(value.alias(f"v{n}") for n, value in enumerate(values or [F.lit(0)]))
    )
    return to_comparable(state, df.select(state).schema[0].dataType)


def compare_states(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Diff two snapshots, returning the columns of `after` and a `change_type` for each key in either.

    `change_type` is `insert`, `delete`, `update` or `unchanged`. Rows are compared on
    `tracked_columns`, which defaults to all non-key columns.
    """
    if tracked_columns is None:
        tracked_columns = [name for name in after.columns if name not in keys]
    old = before.select(*keys, tracked_state(before, tracked_columns).alias("_old"))
    new = after.withColumn("_new", tracked_state(after, tracked_columns))
    change_type = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .when(F.equal_null("_old", "_new"), "unchanged")
        .otherwise("update")
    )
    joined = old.join(new, list(keys), "full")
    return joined.withColumn("change_type", change_type).drop("_old", "_new")
