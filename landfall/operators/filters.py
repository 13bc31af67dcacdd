"""Filter options for source tables, all applied as predicates on the scan."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import all_of
from landfall.functions.text import matches_wildcard
from landfall.functions.times import utc

_UNITS = {"m": timedelta(minutes=1), "h": timedelta(hours=1), "d": timedelta(days=1)}
_RELATIVE_DAY_ALIASES = {"today": "0daysAgo", "yesterday": "1daysAgo"}


@dataclass(frozen=True)
class TableFilter:
    """Per-column conditions combined with AND. Null values never match."""

    equals: Mapping[str, object] = field(default_factory=dict)
    one_of: Mapping[str, Sequence[object]] = field(default_factory=dict)
    wildcard: Mapping[str, str] = field(default_factory=dict)
    has_label: Mapping[str, str] = field(default_factory=dict)

    def condition(
        self, allowed: Mapping[str, Collection[object]] | None = None
    ) -> Column:
        """Build the filter predicate. `allowed` restricts the `one_of` values for each column."""
        for name, choices in (allowed or {}).items():
            if invalid_values := [
                value for value in self.one_of.get(name, ()) if value not in choices
            ]:
                raise ValueError(
                    f"{name} cannot be {invalid_values}; choose from {sorted(choices)}"
                )
        return all_of(
            [
                *(F.col(name) == value for name, value in self.equals.items()),
                *(
                    F.col(name).isin(list(values))
                    for name, values in self.one_of.items()
                ),
                *(
                    matches_wildcard(name, pattern)
                    for name, pattern in self.wildcard.items()
                ),
                *(
                    F.array_contains(name, label)
                    for name, label in self.has_label.items()
                ),
            ]
        )


class TimeRange(NamedTuple):
    """A time range from `start` to `end`."""

    start: datetime
    end: datetime

    def includes(self, time_col: str) -> Column:
        """Return a predicate for `time_col` in the closed range `[start, end]`."""
        return F.col(time_col).between(self.start, self.end)

    def holds(self, time_col: str) -> Column:
        """Return a predicate for `time_col` in the half-open range `[start, end)`."""
        return (F.col(time_col) >= self.start) & (F.col(time_col) < self.end)


def _resolve_bound(bound: str, anchor: datetime) -> datetime:
    if bound == "*":
        return anchor
    if offset_match := re.fullmatch(r"\*-([0-9]+)([mhd])", bound):
        return anchor - int(offset_match[1]) * _UNITS[offset_match[2]]
    if offset_match := re.fullmatch(
        r"([0-9]+)daysAgo", _RELATIVE_DAY_ALIASES.get(bound, bound)
    ):
        return utc(str(anchor.astimezone(UTC).date())) - timedelta(
            days=int(offset_match[1])
        )
    return utc(bound)


def resolve_time_range(
    now: datetime,
    start: str = "*-60m",
    end: str = "*",
    checkpoint: datetime | None = None,
) -> TimeRange:
    """Resolve a table's start and end options to an absolute time range.

    Each bound is an ISO 8601 string, a relative time (`*`, `*-90m`, `*-12h`, `*-7d`), or a relative
    day at midnight UTC (`today`, `yesterday`, `3daysAgo`). A relative end is resolved against `now`,
    and a relative start against that end. A stored `checkpoint` overrides the start.
    """
    end_time = _resolve_bound(end, now)
    return TimeRange(checkpoint or _resolve_bound(start, end_time), end_time)
