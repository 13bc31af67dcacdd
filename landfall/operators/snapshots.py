"""State and history for sources that only provide full snapshots. A missing key is treated as deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from landfall.functions.nested import to_comparable, is_comparable
from landfall.operators.changes import ChangeOrder, get_latest_changes, tracked_state
from landfall.operators.history import VALID_FROM, VALID_TO
from landfall.operators.joins import salted_join, union_by_name


def snapshot_numbers(snapshots: DataFrame, snapshot_col: str) -> list[int]:
    """Return the distinct snapshot numbers in ascending order, one per full listing."""
    return sorted(
        row[0] for row in snapshots.select(snapshot_col).dropna().distinct().collect()
    )


def deduplicate_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows from `snapshot`. Fails at execution time if rows with the same key differ."""
    row = F.struct("*")
    comparable_row = to_comparable(row, snapshot.schema)
    groups = snapshot.groupBy(*keys).agg(
        F.min(comparable_row).alias("_least"),
        F.max(comparable_row).alias("_greatest"),
        F.first(row).alias("_row"),
    )
    error_message = F.concat(
        F.lit("The snapshot has differing rows for "), F.to_json(F.struct(*keys))
    )
    validated = groups.where(
        F.isnull(F.assert_true(F.equal_null("_least", "_greatest"), error_message))
    )
    return validated.select("_least.*" if is_comparable(snapshot.schema) else "_row.*")


def snapshot_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
    snapshot_ids: Sequence[int],
    history: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history for each key over `snapshot_ids`, extending `history` if provided.

    A version is valid from the snapshot in which a key appears or changes until the first in which it
    changes again or is absent. `snapshot_ids` must include empty snapshots. Each key's window holds
    one row per snapshot, and versions that are already closed are not shuffled.
    """
    snapshot_ids = sorted(snapshot_ids)
    id_array = F.lit(snapshot_ids).cast(
        ArrayType(snapshots.schema[snapshot_col].dataType)
    )
    versions = (
        deduplicate_snapshot(
            snapshots.where(F.col(snapshot_col).isin(snapshot_ids)),
            [*keys, snapshot_col],
        )
        .withColumn(
            VALID_TO,
            F.get(
                id_array, F.array_position(id_array, F.col(snapshot_col)).cast("int")
            ),
        )
        .withColumnRenamed(snapshot_col, VALID_FROM)
    )
    closed_versions = None
    if history is not None:
        closed_versions = history.where(F.isnotnull(VALID_TO))
        open_versions = history.where(F.isnull(VALID_TO)).withColumn(
            VALID_TO, F.get(id_array, 0)
        )
        versions = union_by_name([versions, open_versions])
    return union_by_name([_merge_unchanged(versions, keys), closed_versions])


def _merge_unchanged(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's contiguous validity intervals when their values are equal."""
    value_cols = [
        name for name in versions.columns if name not in (*keys, VALID_FROM, VALID_TO)
    ]
    key_window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    versions = versions.withColumn("_state", tracked_state(versions, value_cols))
    extends_previous = F.equal_null(
        F.lag(VALID_TO).over(key_window), VALID_FROM
    ) & F.equal_null(F.lag("_state").over(key_window), "_state")
    merged_valid_from = F.max(F.when(~F.col("_continues"), F.col(VALID_FROM))).over(
        key_window
    )
    is_continued = F.lead("_continues", default=False).over(key_window)
    return (
        versions.withColumn("_continues", extends_previous)
        .withColumns({"_opened_at": merged_valid_from, "_is_continued": is_continued})
        .where("NOT _is_continued")
        .withColumn(VALID_FROM, F.col("_opened_at"))
        .drop("_state", "_continues", "_opened_at", "_is_continued")
    )


def get_latest_listings(
    df: DataFrame, scope: Sequence[str], order: ChangeOrder
) -> DataFrame:
    """Return the rows of each scope's latest listing, deduplicated by key.

    Each scope, such as an account, is listed in full on its own schedule. `order.sequence`
    identifies the listing, and `order.keys` must include the scope.
    """
    latest_sequences = df.groupBy(*scope).agg(
        F.max(order.sequence).alias(order.sequence)
    )
    return salted_join(
        get_latest_changes(df, order),
        latest_sequences,
        [*scope, order.sequence],
        order.keys,
        "left_semi",
    )
