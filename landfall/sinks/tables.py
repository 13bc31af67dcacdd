"""Partitioned plain Parquet tables with idempotent writes that are safe to retry after a crash.

Every write belongs to a numbered load and goes to a new directory (a part), which is committed once
Spark writes its `_SUCCESS` marker. Already committed loads are skipped, incomplete parts are
ignored, and parts are never overwritten. A load reads and rewrites only the affected partitions.
Reading a table scans `Table.paths`; for a series stored in revised blocks, the latest revisions
take precedence. Each table supports only one writer at a time.
"""

import hashlib
import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from landfall.folders import Folder
from landfall.functions.basics import all_of, column
from landfall.operators.changes import drop_tombstones
from landfall.operators.joins import union_by_name
from landfall.operators.revisions import REVISION, get_latest_periods
from landfall.session import materialize_measured, new_scratch_path
from landfall.sinks.layouts import PartitionLayout, partition_matches_kind

# Part kinds: a full snapshot, appended rows, or an overwrite of selected partitions.
WHOLE = "whole"
ADDED = "added"
PARTIAL = "partial"

Transform = Callable[[DataFrame], DataFrame]
# Partition names; None selects all partitions.
Partitions = Collection[str] | None

_PARTITION = "_partition"
_METADATA_FILE = "_about.json"
_log = logging.getLogger(__name__)
_PART_NAME_PATTERN = re.compile(
    rf"(?P<kind>{WHOLE}|{ADDED}|{PARTIAL})_(?P<load>-?[0-9]+)_[0-9a-f]+"
)
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w-]*(\.[A-Za-z0-9][\w-]*)*", re.ASCII)


class TablePart(NamedTuple):
    """A table directory produced by a single write."""

    load: int
    kind: str
    name: str


class _PartMetadata(NamedTuple):
    """A part's schema and partitions. A partition overwritten with no rows is `replaced` but not `filled`."""

    schema: StructType
    layout: str | None = None
    filled: frozenset[str] = frozenset()
    replaced: frozenset[str] = frozenset()


def _parse_part_name(name: str) -> TablePart | None:
    match = _PART_NAME_PATTERN.fullmatch(name)
    return match and TablePart(int(match["load"]), match["kind"], name)


class AffectedKeys(NamedTuple):
    """The `values` of the `keys` affected by a load, and the partitions that contain them."""

    keys: Sequence[str]
    values: DataFrame | None = None
    partitions: Partitions = None

    def among(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter `rows` by joining on the affected keys. Return all rows during a full rebuild."""
        if self.values is None:
            return rows
        join_condition = all_of(
            F.equal_null(key, f"_key_{i}") for i, key in enumerate(self.keys)
        )
        return rows.join(self.values, join_condition, how)

    def of(self, table: "Table") -> DataFrame:
        """Apply `among` to a table with the same layout, reading only the affected partitions."""
        return self.among(table.stored(partitions=self.partitions))


class Table:
    """A destination table in a warehouse."""

    def __init__(self, warehouse: "Warehouse", path: str):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._folder = Folder(self.spark, path)
        self._known: dict[str, _PartMetadata] = {}

    def _all_parts(self) -> list[TablePart]:
        committed_names = (
            path.partition("/")[0] for path in self._folder.find("*/_SUCCESS")
        )
        parts = sorted(filter(None, map(_parse_part_name, committed_names)))
        # If a load has two parts, the full snapshot sorts last and supersedes the other.
        return list({part.load: part for part in parts}.values())

    def parts(self, before: int | None = None) -> list[TablePart]:
        """List parts from the latest full snapshot onward, oldest first, optionally `before` a load."""
        parts = [
            part for part in self._all_parts() if before is None or part.load < before
        ]
        return parts[
            max((i for i, part in enumerate(parts) if part.kind == WHOLE), default=0) :
        ]

    def paths(self, partitions: Partitions = None) -> list[str]:
        """Return the active Parquet directories for the table or the given partitions."""
        return self._paths(self.parts(), partitions)

    def partitions(self) -> set[str]:
        """Return the names of the partitions that contain, or previously contained, rows."""
        return {name for part in self.parts() for name in self._contents(part).filled}

    def changed_after(self, load: int | None) -> Partitions:
        """Return the partitions written after `load`, or None if all may have changed."""
        newer_parts = [
            part for part in self.parts() if load is None or part.load > load
        ]
        metadata = list(map(self._contents, newer_parts))
        if load is None or any(
            part.kind == WHOLE or not meta.layout
            for part, meta in zip(newer_parts, metadata)
        ):
            return None
        return {name for meta in metadata for name in meta.filled | meta.replaced}

    def superseded(self) -> list[str]:
        """List superseded and orphaned directories for retention cleanup."""
        active = self.parts()
        all_parts = filter(None, map(_parse_part_name, self._folder.find("*")))
        stale = [
            part
            for part in all_parts
            if active and part not in active and part.load <= active[-1].load
        ]
        written_paths = {path for part in active for path in self._paths([part], None)}
        return sorted(
            [
                *(self._path(part.name) for part in stale),
                *written_paths.difference(self.paths()),
            ]
        )

    def claim(self, owner: str) -> bool:
        """Claim the table if it has no owner, and return whether `owner` controls its load numbering."""
        owners = self.marks("owner")
        if not owners:
            self.mark("owner", owner)
        return owners in ([], [owner])

    def mark(self, key: str, value: str) -> None:
        """Write a key-value marker file in the table directory."""
        if value not in self.marks(key):
            self._folder.write_text(f"_{key}-{value}", "")

    def marks(self, key: str) -> list[str]:
        """Return the marker values recorded for `key`."""
        return [
            name.removeprefix(f"_{key}-") for name in self._folder.find(f"_{key}-*")
        ]

    def last_load(self) -> int | None:
        """Return the latest committed load number, if any."""
        return max((part.load for part in self._all_parts()), default=None)

    def has(self, load: int) -> bool:
        """Return whether this load or a later one has been committed."""
        latest_load = self.last_load()
        return latest_load is not None and latest_load >= load

    def stored(
        self, before: int | None = None, partitions: Partitions = None
    ) -> DataFrame | None:
        """Read rows including tombstones, optionally `before` a load. Return None if nothing was written."""
        return self._scan(self.parts(before), partitions)

    def added_since(self, load: int, partitions: Partitions = None) -> DataFrame | None:
        """Read rows appended by this load and later ones, including any rows compacted with them."""
        return self._scan(
            [part for part in self.parts() if part.load >= load], partitions
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows."""
        parts = self.parts()
        df = self._scan(parts, partitions)
        if df is None:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.uri}")
        if REVISION in df.columns:
            return get_latest_periods(
                df, may_repeat=[part.kind for part in parts] != [ADDED]
            )
        return drop_tombstones(df)

    def append(
        self,
        rows: DataFrame,
        load: int,
        layout: PartitionLayout | None = None,
        is_gathered: bool = False,
    ) -> None:
        """Append rows. Set `is_gathered` to avoid a shuffle when each task holds only a few partitions."""
        if not self.has(load):
            self._write(rows, ADDED, load, layout, is_gathered=is_gathered)

    def replace(
        self,
        rows: DataFrame,
        load: int | None = None,
        layout: PartitionLayout | None = None,
        partitions: Partitions = None,
    ) -> Self:
        """Overwrite the table, or the given `partitions` of a `layout`, with `rows`.

        `load` defaults to the next load number.
        """
        if load is None:
            load = (self.last_load() or 0) + 1
        if not self.has(load):
            self._write(
                rows, WHOLE if partitions is None else PARTIAL, load, layout, partitions
            )
        return self

    def compact(self, layout: PartitionLayout | None = None) -> None:
        """Compact the table's parts into one to speed up reads after many small appends."""
        parts = self.parts()
        if len(parts) > 1:
            self._write(self.stored().hint("rebalance"), WHOLE, parts[-1].load, layout)

    def merge(
        self,
        changes_df: DataFrame,
        layout: PartitionLayout,
        merge_fn: Transform,
        load: int,
        is_gathered: bool = False,
    ) -> None:
        """Rewrite each affected partition by applying `merge_fn` to the union of its stored rows and changes.

        Set `is_gathered` if `merge_fn` ends with a shuffle on the layout's keys; this can avoid a second shuffle.
        """
        if self.has(load):
            return

        def merge_partitions(partitions: Partitions) -> DataFrame:
            stored_df = self.stored(partitions=partitions)
            return merge_fn(
                changes_df
                if stored_df is None
                else union_by_name(
                    [changes_df, _evolve_column_types(stored_df, changes_df)]
                )
            )

        affected_partitions = None
        if self._can_keep_partitions(layout, lambda: merge_partitions(())):
            affected_partitions = [
                name
                for (name,) in changes_df.select(self._label(changes_df, layout))
                .distinct()
                .collect()
            ]
        kind = WHOLE if affected_partitions is None else PARTIAL
        self._write(
            merge_partitions(affected_partitions),
            kind,
            load,
            layout,
            affected_partitions,
            is_gathered,
        )

    def update(
        self,
        affected_df: DataFrame,
        keys: Sequence[str],
        rebuild_fn: Callable[[AffectedKeys], DataFrame],
        load: int,
        layout: PartitionLayout | None = None,
    ) -> None:
        """Recompute the rows for the keys in `affected_df` and rewrite their partitions.

        `rebuild_fn` derives those rows from other tables. Other rows in the same partitions are copied
        unchanged. The layout defaults to a hash of the keys and must depend only on the keys.
        """
        if self.has(load):
            return
        layout = layout or PartitionLayout(keys)
        if not self._can_keep_partitions(layout):
            self.replace(rebuild_fn(AffectedKeys(keys)), load, layout)
            return
        key_cols = (F.col(key).alias(f"_key_{i}") for i, key in enumerate(keys))
        keys_df, metrics = materialize_measured(
            affected_df.select(*key_cols, self._label(affected_df, layout)).distinct(),
            "touched",
            partitions=F.collect_set(_PARTITION),
        )
        affected_keys = AffectedKeys(
            keys, keys_df.drop(_PARTITION), list(metrics["partitions"])
        )
        rebuilt_df = rebuild_fn(affected_keys)
        if self._can_keep_partitions(layout, lambda: rebuilt_df):
            unchanged_df = affected_keys.among(
                self.stored(partitions=affected_keys.partitions), "left_anti"
            )
            self.replace(
                rebuilt_df.unionByName(unchanged_df),
                load,
                layout,
                affected_keys.partitions,
            )
        else:
            self.replace(rebuild_fn(AffectedKeys(keys)), load, layout)

    def _can_keep_partitions(
        self, layout: PartitionLayout, rows: Callable[[], DataFrame] | None = None
    ) -> bool:
        """Return whether the stored table matches `layout` and, if given, the schema of `rows()`."""
        metadata = list(map(self._contents, self.parts()))
        if not metadata or any(meta.layout != str(layout) for meta in metadata):
            return False
        return rows is None or _get_column_types(rows().schema) == _get_column_types(
            metadata[-1].schema
        )

    def _label(self, rows: DataFrame, layout: PartitionLayout) -> Column:
        return layout.partition(rows, self._warehouse.buckets).alias(_PARTITION)

    def _path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def _scan(
        self, parts: Sequence[TablePart], partitions: Partitions
    ) -> DataFrame | None:
        if not parts:
            return None
        reader = self.spark.read.schema(self._contents(parts[-1]).schema)
        return reader.parquet(*self._paths(parts, partitions))

    def _paths(self, parts: Sequence[TablePart], partitions: Partitions) -> list[str]:
        paths, replaced = [], set()
        for part in reversed(parts):
            meta, path = self._contents(part), self._path(part.name)
            selected = (
                meta.filled
                if partitions is None
                else meta.filled.intersection(partitions)
            )
            paths += (
                [f"{path}/{_PARTITION}={name}" for name in selected - replaced]
                if meta.layout
                else [path]
            )
            replaced |= meta.replaced
        return sorted(paths)

    def _contents(self, part: TablePart) -> _PartMetadata:
        if part.name not in self._known:
            entries = [
                entry.partition("/")[2]
                for entry in self._folder.find(f"{part.name}/_*")
            ]
            if _METADATA_FILE in entries:
                metadata = json.loads(
                    self._folder.read_text(f"{part.name}/{_METADATA_FILE}")
                )
                populated = frozenset(
                    entry.partition("=")[2] for entry in entries if "=" in entry
                )
                schema = StructType.fromJson(metadata["schema"])
                replaced = frozenset(metadata["replaced"])
                self._known[part.name] = _PartMetadata(
                    schema, metadata["layout"], populated, replaced
                )
            else:
                self._known[part.name] = _PartMetadata(
                    self.spark.read.parquet(self._path(part.name)).schema
                )
        return self._known[part.name]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        load: int,
        layout: PartitionLayout | None,
        replaced: Partitions = None,
        is_gathered: bool = False,
    ) -> None:
        name = f"{kind}_{load:06d}_{uuid.uuid4().hex[:12]}"
        if layout is None:
            writer = rows.write
            self._known[name] = _PartMetadata(rows.schema)
        else:
            # Empty partitions produce no files, so record the schema and replaced partitions separately.
            metadata = {
                "schema": rows.schema.jsonValue(),
                "layout": str(layout),
                "replaced": sorted(replaced or ()),
            }
            Folder(self.spark, self._path(name)).write_text(
                _METADATA_FILE, json.dumps(metadata)
            )
            output_df = rows.select("*", self._label(rows, layout))
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            if not is_gathered or (
                layout.keys and shuffle_partitions % self._warehouse.buckets
            ):
                output_df = output_df.hint("rebalance", _PARTITION)
            if layout.order:
                output_df = output_df.sortWithinPartitions(_PARTITION, *layout.order)
            writer = output_df.write.mode("append").partitionBy(_PARTITION)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._path(name))
        _log.info("Wrote %s", self._path(name))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _evolve_column_types(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Cast scalar columns in `stored_df` whose type has changed in `changes_df`.

    A stored value that cannot be cast fails the load, which prevents silent data loss.
    """
    old_types = _get_column_types(stored_df.schema)
    new_types = _get_column_types(changes_df.schema)

    def cast_or_fail(name: str) -> Column:
        value = column(name)
        error_message = (
            f"A stored value of {name} does not fit its new type {new_types[name]}"
        )
        return F.coalesce(
            value.try_cast(new_types[name]),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    casts = {
        field.name: cast_or_fail(field.name)
        for field in changes_df.schema
        if isinstance(field.dataType, AtomicType)
        and old_types.get(field.name) not in (None, new_types[field.name])
    }
    return stored_df.withColumns(casts) if casts else stored_df


def table_name(text: str) -> str:
    """A valid table name for any text. Different texts get different names."""
    sanitized = re.sub("[^a-z0-9]+", "_", text.lower()).strip("_")[:100]
    if sanitized and sanitized == text:
        return text
    return f"{sanitized or 'unnamed'}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


class Warehouse:
    """A directory of tables and the checkpoints of the jobs that write them.

    A dotted name such as `crm.objects` refers to a table in a subdirectory. Keyed tables are hashed into
    `buckets` partitions, one per core by default. The bucket count is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        if buckets is not None and buckets < 1:
            raise ValueError("A warehouse needs at least one bucket")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._wanted_buckets = buckets or spark.sparkContext.defaultParallelism
        self._buckets: int | None = None
        self._lock = threading.Lock()
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def buckets(self) -> int:
        """The number of hash partitions for keyed tables."""
        with self._lock:
            if self._buckets is None:
                folder = Folder(self.spark, self.root)
                if not folder.find("_buckets"):
                    folder.write_text("_buckets", str(self._wanted_buckets))
                self._buckets = int(folder.read_text("_buckets"))
            return self._buckets

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        if name not in self._tables:
            self._tables[name] = Table(self, f"{self.root}/{name.replace('.', '/')}")
        return self._tables[name]

    def read(self, name: str, kind: str | None = None) -> DataFrame:
        """Read a table's current rows, optionally for a single `kind` if it is partitioned by kind."""
        table = self.table(name)
        return table.read(
            None
            if kind is None
            else [p for p in table.partitions() if partition_matches_kind(p, kind)]
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and read it back."""
        return self.table(name).replace(rows).read()

    def names(self, namespace: str) -> list[str]:
        """List the names of existing tables in a namespace and its immediate child namespaces."""
        folder = Folder(self.spark, f"{self.root}/{namespace.replace('.', '/')}")
        success_glob = f"{{{WHOLE},{ADDED}}}_*/_SUCCESS"
        success_paths = folder.find(f"*/{success_glob}") + folder.find(
            f"*/*/{success_glob}"
        )
        return sorted(
            {".".join([namespace, *path.split("/")[:-2]]) for path in success_paths}
        )

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a job."""
        return f"{self.root}/_checkpoints/{job}"
