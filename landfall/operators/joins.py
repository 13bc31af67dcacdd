"""Join and union operators for combining source records."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import all_of, column
from landfall.functions.text import non_empty
from landfall.session import estimate_size_bytes, materialize_measured

SALTS = 16
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
# Estimates are based on compressed file sizes; the rows can be 100x larger in memory.
MAX_ESTIMATED_BROADCAST_BYTES = 1 << 18


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries and filling missing columns with null."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "left",
    salts: int = SALTS,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting the join keys to handle skew in `rows`.

    Rows are assigned to `salts` buckets by a hash of `salt_cols`, and the lookup is replicated for
    each bucket. The salt also forces a separate shuffle on both sides, which adaptive query
    execution needs to split partitions that are still too large; it cannot do that for a join that
    directly follows an aggregation on the same keys.

    Spark's size estimate for the lookup ignores the replication, so it could collect every replica
    in one process for a broadcast. The lookup is therefore broadcast only if it is tiny or the
    caller added a broadcast hint.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).cast("int")
    )
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    if estimate_size_bytes(lookup) * salts > MAX_ESTIMATED_BROADCAST_BYTES:
        salted_df = salted_df.hint("merge")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_parents(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Perform an inner join like `salted_join`, for a lookup that is too large to replicate in full.

    The number of salt buckets equals the number of shuffle partitions. Each parent is replicated only
    to the buckets containing its rows, so most are not duplicated. The keys of `rows` are scanned
    twice. Both sides grow with the data, so neither is broadcast, regardless of size estimates.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts))
    )
    replicated_df = parents.hint("merge").join(
        salted_df.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def join_small_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Inner join `rows` to a lookup that is usually small but derived from a large input.

    Spark would shuffle `rows` before knowing the lookup's actual size. The lookup is therefore
    materialized and measured first, then broadcast if it is within the limits. Otherwise this falls
    back to a regular `salted_join`.
    """
    lookup, metrics = materialize_measured(lookup, "lookup", rows=F.count("*"))
    if (
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
    ):
        return salted_join(rows, F.broadcast(lookup), keys, salt_cols, "inner", salts=1)
    return salted_join(rows, lookup, keys, salt_cols, "inner")


def _filter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other_df.select(
        *(column(key).alias(f"_key_{n}") for n, key in enumerate(keys))
    )
    join_condition = all_of(
        F.equal_null(column(key), f"_key_{n}") for n, key in enumerate(keys)
    )
    return rows.join(other_keys_df.distinct(), join_condition, how)


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other_df`, such as a change log, using null-safe equality."""
    return _filter_by_keys(rows, other_df, keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `other_df`, using null-safe equality."""
    return _filter_by_keys(rows, other_df, keys, "left_anti")


def inherit_from_parents(
    children: DataFrame,
    parents: DataFrame,
    join_keys: tuple[str, str],
    inherited: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Fill nulls in each child's `inherited` columns from its parent, dropping orphaned children.

    `join_keys` names the child's foreign key and the parent's unique ID.
    """
    foreign_key, parent_id = join_keys
    parent_values_df = parents.select(
        column(parent_id).alias(foreign_key),
        F.struct(*map(column, inherited)).alias("_parent"),
    )
    filled_cols = {
        name: F.coalesce(column(name), F.col("_parent")[name]) for name in inherited
    }
    joined_df = join_parents(children, parent_values_df, [foreign_key], salt_cols)
    return joined_df.withColumns(filled_cols).drop("_parent")


def join_junction(
    parents: DataFrame,
    children: DataFrame,
    scope: Sequence[str],
    parent_id: str,
    child_id: str,
) -> DataFrame:
    """Keep children with a matching parent and add a synthetic `junction_id` for each pair."""
    keys = [*scope, parent_id]
    matched_df = salted_join(
        children, parents.select(*keys).distinct(), keys, [child_id], "left_semi"
    )
    return matched_df.withColumn(
        "junction_id", F.concat(parent_id, F.lit("_"), child_id)
    )


def union_sources(sources: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union a table across several sources, prepending a `label` column with each row's source name."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in sources.items()
    )


def union_references(
    df: DataFrame, primary_col: str, references_col: str, target: str
) -> DataFrame:
    """Explode a primary ID and an array of references into one `target` row per distinct non-empty ID.

    `relationship_type` is `primary` or `referenced`. IDs are deduplicated within each row, which
    avoids a shuffle.
    """
    all_ids = F.concat(F.array(primary_col), F.coalesce(references_col, F.array()))
    distinct_ids = F.array_distinct(F.array_compact(F.transform(all_ids, non_empty)))
    relationship_type = F.when(
        F.col(target) == F.col(primary_col), "primary"
    ).otherwise("referenced")
    return df.withColumn(target, F.explode(distinct_ids)).withColumn(
        "relationship_type", relationship_type
    )
