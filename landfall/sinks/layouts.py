"""Table partitioning schemes."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.scalars import if_matches
from landfall.functions.times import utc_date

_SAFE_KIND_PATTERN = "[a-z0-9_]{1,60}"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by a `kind` column, the UTC day or month of a `time` column, and a hash of `keys`.

    All three are optional. Partition names look like `deals.7` or `2024-11-03`. Keys may
    be nested field paths. Rows within each file are sorted by `order`.
    """

    keys: Sequence[str] = ()
    time: str | None = None
    unit: Literal["day", "month"] = "day"
    kind: str | None = None
    order: Sequence[str] = ()

    def __str__(self) -> str:
        return (
            f"kind({self.kind}), {self.unit}({self.time}), hash({', '.join(self.keys)})"
        )

    def partition(self, df: DataFrame, num_buckets: int) -> Column:
        """Return a column expression for each row's partition name."""
        parts = []
        if self.kind:
            parts.append(
                F.coalesce(
                    if_matches(F.col(self.kind), _SAFE_KIND_PATTERN),
                    F.sha2(self.kind, 256),
                )
            )
        if self.time:
            is_date = df.select(self.time).dtypes[0][1] == "date"
            day = F.col(self.time) if is_date else utc_date(self.time)
            period_start = day if self.unit == "day" else F.trunc(day, self.unit)
            parts.append(or_default(period_start.cast("string"), "undated"))
        if self.keys:
            # Spark's shuffle uses the same hash, so freshly merged rows are already co-located by bucket.
            parts.append(F.pmod(F.hash(*self.keys), F.lit(num_buckets)).cast("string"))
        return F.concat_ws(".", *parts)


def partition_matches_kind(partition_name: str, kind: str) -> bool:
    """Return whether a partition holds rows of `kind`, assuming the layout partitions by kind."""
    prefix = (
        kind
        if re.fullmatch(_SAFE_KIND_PATTERN, kind)
        else hashlib.sha256(kind.encode()).hexdigest()
    )
    return partition_name.partition(".")[0] == prefix
