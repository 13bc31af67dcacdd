"""Tables of typed values, derived incrementally from a records table and its field catalog."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.changes import drop_tombstones
from landfall.operators.conform import BAD_TEXT
from landfall.operators.rejects import REASON, reject_payload, flag_rejected
from landfall.plans.checkpoints import RefreshProgress
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Transform, Warehouse


@dataclass(frozen=True)
class TypedValues:
    """A long-format `table` with one row per record and declared field, so the catalog can be any size.

    Attributes:
        records: The table of current records, which has the same `layout`.
        catalog: The table from which `entries` extracts the declared fields.
        typed: Builds the typed rows from a subset of records and all catalog entries.
    """

    table: str
    records: str
    layout: PartitionLayout
    catalog: str
    entries: Transform
    typed: Callable[[DataFrame, DataFrame], DataFrame]

    def refresh(self, warehouse: Warehouse) -> None:
        """Recompute typed values for changed record partitions, or for all of them if the catalog changed.

        Values that fail type conversion are written to `TABLE_rejects`.
        """
        records = warehouse.table(self.records)
        catalog = warehouse.table(self.catalog)
        latest_loads = {"records": records.last_load(), "catalog": catalog.last_load()}
        if None in latest_loads.values():
            return
        for refresh_no, previous_loads in RefreshProgress(
            warehouse, self.table
        ).pending(latest_loads):
            entries = self.entries(catalog.read())
            changed_partitions = records.changed_after(previous_loads.get("records"))
            if previous_loads and previous_loads["catalog"] != latest_loads["catalog"]:
                previous_entries = self.entries(
                    drop_tombstones(
                        catalog.stored(before=previous_loads["catalog"] + 1)
                    )
                )
                if (
                    not entries.exceptAll(previous_entries)
                    .union(previous_entries.exceptAll(entries))
                    .isEmpty()
                ):
                    changed_partitions = None
            values = self.typed(records.read(changed_partitions), entries)
            written = (
                warehouse.table(self.table)
                .replace(values, refresh_no, self.layout, changed_partitions)
                .read(changed_partitions)
            )
            invalid = flag_rejected(
                written.dropna(subset=BAD_TEXT),
                F.lit("value does not convert to its declared type"),
            )
            rejects = invalid.select(
                *self.layout.keys, REASON, reject_payload(invalid).alias("record")
            )
            warehouse.table(f"{self.table}_rejects").replace(
                rejects, refresh_no, self.layout, changed_partitions
            )
