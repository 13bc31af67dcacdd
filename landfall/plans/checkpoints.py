"""Checkpoints that track a job's load progress and settings."""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.folders import Folder
from landfall.functions.basics import any_of, or_default
from landfall.operators.incremental import (
    to_cursor_position,
    merge_spans,
    find_batch_end,
)
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import SYNC_RUN

# Inclusive (first, last) ranges of consecutive sync runs.
Runs = Sequence[Sequence[int]]


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint is incompatible with its job or the job's tables."""


class Backfill(NamedTuple):
    """Backfill settings: load rows with `cursor` >= `start`, oldest first, `batch_cap` at a time.

    `start` uses the representation of `to_cursor_position`. Rows with a null cursor are included
    in the first batch.
    """

    cursor: str
    start: object | None = None
    batch_cap: int | None = None


class _LoadPlan(NamedTuple):
    """The input of one load: rows of `runs` with a cursor in (`after`, `through`]. Both bounds are optional.

    `taken` holds the runs of this and all earlier loads. `start` is the first load's start position.
    """

    runs: Runs = ()
    taken: Runs = ()
    start: object | None = None
    after: object | None = None
    through: object | None = None


def _in_runs(runs: Runs) -> Column:
    return any_of(F.col(SYNC_RUN).between(first, last) for first, last in runs)


def _filter_to_plan(
    landing_df: DataFrame, plan: _LoadPlan, backfill: Backfill | None
) -> DataFrame:
    df = landing_df.where(_in_runs(plan.runs))
    if (plan.start, plan.after, plan.through) == (None, None, None):
        return df
    position = to_cursor_position(landing_df, backfill.cursor)
    if plan.after is not None:
        df = df.where(position > plan.after)
    elif plan.start is not None:
        df = df.where(or_default(position >= plan.start, True))
    return (
        df
        if plan.through is None
        else df.where(or_default(position <= plan.through, True))
    )


class Checkpoint:
    """A job's checkpoint directory. Streams use Spark's checkpoint; batch jobs write two small files per load."""

    def __init__(
        self, warehouse: Warehouse, job: str, settings: str, is_streaming: bool
    ) -> None:
        self._folder = Folder(warehouse.spark, warehouse.checkpoint(job))
        self._job = job
        self._settings = settings
        self._is_streaming = is_streaming
        self.uri = self._folder.uri

    def _files(self) -> set[str]:
        return set(self._folder.find("*"))

    def _identity(self) -> dict[str, str]:
        return json.loads(self._folder.read_text("job.json"))

    def check(self) -> None:
        """Raise `CheckpointMismatch` if the job changed settings or switched between batch and streaming."""
        files = self._files()
        if ("1.planned" if self._is_streaming else "offsets") in files:
            raise CheckpointMismatch(
                f"{self._job} cannot change between batch and stream"
            )
        if (
            "job.json" in files
            and (stored_settings := self._identity()["settings"]) != self._settings
        ):
            raise CheckpointMismatch(
                f"{self._job} was loaded with other settings {stored_settings}".strip()
            )

    def claim(self) -> str:
        """Validate the checkpoint, initialize it on the first run, and return its unique ID."""
        self.check()
        if "job.json" not in self._files():
            metadata = {"id": uuid.uuid4().hex, "settings": self._settings}
            self._folder.write_text("job.json", json.dumps(metadata))
        return self._identity()["id"]

    def pending_loads(
        self, landing_df: DataFrame, backfill: Backfill | None = None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield (load number, rows) for the interrupted load, if any, then for the loads of new sync runs.

        New runs form a single load unless a batch cap splits them. Batching restarts from the start
        position for each set of new runs, so late-arriving rows behind the cursor are never skipped.
        The first load is yielded even without input, so that the job's tables are created.
        """
        files = self._files()
        load_number = max(
            (int(name.split(".")[0]) for name in files if name.endswith(".planned")),
            default=0,
        )
        plan = _LoadPlan(start=backfill and backfill.start)
        if load_number:
            plan = _LoadPlan(
                **json.loads(self._folder.read_text(f"{load_number}.planned"))
            )
            if f"{load_number}.done" not in files:
                yield load_number, _filter_to_plan(landing_df, plan, backfill)

        has_all_runs = False
        while plan.through is not None or not has_all_runs:
            if plan.through is None:
                new_runs = (
                    landing_df.where(~_in_runs(plan.taken))
                    .select(SYNC_RUN)
                    .distinct()
                    .collect()
                )
                if load_number and not new_runs:
                    return
                runs = merge_spans((run, run) for (run,) in new_runs)
                has_all_runs = True
                plan = plan._replace(runs=runs, taken=merge_spans([*plan.taken, *runs]))
            plan = plan._replace(after=plan.through, through=None)
            if backfill and backfill.batch_cap:
                remaining_df = _filter_to_plan(landing_df, plan, backfill)
                plan = plan._replace(
                    through=find_batch_end(
                        remaining_df, backfill.cursor, backfill.batch_cap
                    )
                )
            load_number += 1
            self._folder.write_text(
                f"{load_number}.planned", json.dumps(plan._asdict())
            )
            yield load_number, _filter_to_plan(landing_df, plan, backfill)

    def finish(self, load_number: int) -> None:
        """Mark a load as complete once all of its writes have finished."""
        self._folder.write_text(f"{load_number}.done", "")


class RefreshProgress:
    """Tracks the input state used by each refresh of a set of derived tables."""

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._folder = Folder(warehouse.spark, warehouse.checkpoint(job))

    def _state(self, refresh_number: int) -> dict:
        return (
            json.loads(self._folder.read_text(f"{refresh_number}.planned"))
            if refresh_number
            else {}
        )

    def _last(self, suffix: str) -> int:
        return max(
            (int(name.split(".")[0]) for name in self._folder.find(f"*.{suffix}")),
            default=0,
        )

    def done(self) -> dict:
        """Return the input state of the last completed refresh, or an empty dict if there is none."""
        return self._state(self._last("done"))

    def pending(self, state: dict) -> Iterator[tuple[int, dict]]:
        """Yield (refresh number, last completed state) if `state` requires a refresh.

        The refresh is marked complete when the iterator is exhausted. An interrupted refresh keeps
        its number unless the inputs have changed, in which case the next refresh covers both.
        """
        refresh_number = self._last("planned")
        last_completed = self._last("done")
        if self._state(refresh_number) != state:
            refresh_number += 1
            self._folder.write_text(f"{refresh_number}.planned", json.dumps(state))
        if refresh_number > last_completed:
            yield refresh_number, self._state(last_completed)
            self._folder.write_text(f"{refresh_number}.done", "")
