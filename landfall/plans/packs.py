"""Packs, which group all jobs for one source type."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache
from itertools import compress

from pyspark.sql import DataFrame

from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import SyncJob
from landfall.plans.resources import Resource
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import landing_table_exists, read_landing

# Reads a landing table by name.
Landing = Callable[[str], DataFrame]
Refresh = Callable[[Landing, Warehouse], object]


class NotLanded(FileNotFoundError):
    """Raised when a table is missing from the landing folder."""


def run_jobs(
    jobs: Iterable[SyncJob], landing_folder: str, warehouse: Warehouse
) -> Warehouse:
    """Run independent jobs concurrently, each on its landing table."""
    with ConcurrentActions(warehouse.spark) as actions:
        for job in jobs:
            actions.start(
                job.run,
                read_landing(warehouse.spark, landing_folder, job.source),
                warehouse,
            )
    return warehouse


@dataclass(frozen=True)
class Pack:
    """A group of incremental `jobs`, declarative `resources`, and `refreshes` that run after both.

    A refresh recomputes derived tables from landing or loaded data. All tables are named `NAME.TABLE`.
    """

    name: str
    jobs: Sequence[SyncJob] = ()
    resources: Sequence[Resource] = ()
    refreshes: Sequence[Refresh] = ()

    @property
    def all_jobs(self) -> list[SyncJob]:
        """The pack's own jobs and those of its resources."""
        return [*self.jobs, *(resource.job for resource in self.resources)]

    def run(self, landing_folder: str, warehouse: Warehouse) -> list[str]:
        """Update the pack's tables and return their names. Jobs and refreshes without input are skipped."""

        @cache
        def read_landing_table(name: str) -> DataFrame:
            if not landing_table_exists(warehouse.spark, landing_folder, name):
                raise NotLanded(name)
            return read_landing(warehouse.spark, landing_folder, name)

        def try_refresh(refresh: Refresh) -> None:
            with suppress(NotLanded):
                refresh(read_landing_table, warehouse)

        run_jobs(
            _filter_jobs_with_input(self.all_jobs, read_landing_table),
            landing_folder,
            warehouse,
        )
        with ConcurrentActions(warehouse.spark) as actions:
            for refresh in self.refreshes:
                actions.start(try_refresh, refresh)
        return warehouse.names(self.name)


def _filter_jobs_with_input(
    jobs: Sequence[SyncJob], landing: Landing
) -> Iterable[SyncJob]:
    """Yield the jobs whose filter matches at least one row, scanning each landing table once."""
    for source in dict.fromkeys(job.source for job in jobs):
        source_jobs = [job for job in jobs if job.source == source]
        with suppress(NotLanded):
            has_input = (
                landing(source)
                .selectExpr([f"bool_or({job.where})" for job in source_jobs])
                .first()
            )
            yield from compress(source_jobs, has_input)
