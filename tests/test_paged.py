"""Test the paginated data source against a fake service that logs each request to a directory."""

import json
import sys
import uuid
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.types import StructType

from landfall.plans.resources import Resource
from landfall.sources.landing import SCHEMAS
from landfall.sources.paged import (
    Page,
    Slice,
    StreamReader,
    fetch_pages,
    register_service,
    fetch_child_pages,
)
from tests.compare import assert_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_RESOURCE = Resource("items", "items", "id bigint", mode="append")


@dataclass
class FakeService:
    log: Path
    last_run: int = 2
    endpoint: str = "items"

    def slices(self, partition):
        all_slices = [
            Slice(account, run) for account in ("a", "b", "down") for run in (1, 2, 3)
        ]
        return [
            s
            for s in all_slices[partition.number :: partition.count]
            if s.sync_run <= self.last_run
        ]

    def fetch(self, source_slice, page_token):
        (self.log / f"{source_slice.account}-{uuid.uuid4().hex}").touch()
        if source_slice.account == "down" and page_token:
            raise ConnectionError("no route")
        return Page(
            json.dumps([{"id": 2 if page_token else 1}]), None if page_token else "more"
        )

    def latest_run(self):
        return self.last_run

    def asked(self):
        return sorted(path.name.partition("-")[0] for path in self.log.iterdir())


@pytest.fixture
def service(spark, tmp_path_factory):
    fake_service = FakeService(tmp_path_factory.mktemp("requests"))
    register_service(spark, "items_service", fake_service)
    return fake_service


def _build_expected_items(*runs):
    pairs = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("down", 1)]
    return [(run, *pair) for run in runs for pair in pairs]


def test_fetches_each_page_once_and_reports_failures(spark, service, warehouse):
    ITEMS_RESOURCE.job.run_live(
        spark.read.format("items_service").option("tasks", 2).load(), warehouse
    )
    assert_rows(
        warehouse.read("items").select("sync_run", "account", "id"),
        _build_expected_items(1, 2),
    )
    assert_rows(
        warehouse.read("items_rejects").select("reject_reason"),
        [("HTTP status 0",)] * 2,
    )
    assert len(service.asked()) == 12


def test_account_filter_prunes_slices(spark, service):
    pages_df = fetch_pages(
        spark, "items_service", "account IN ('a', 'b', 'z') AND page_no = 2"
    )
    assert pages_df.where("account = 'a'").count() == 2
    assert pages_df.count() == 4
    assert service.asked() == ["a"] * 4 + ["b"] * 4
    assert fetch_pages(spark, "items_service").count() == 12


def test_accounts_option_prunes_slices_and_filters_do_not_leak_between_queries(
    spark, service
):
    pages_df = spark.read.format("items_service").option("accounts", "a,b").load()
    assert pages_df.where("account = 'a'").count() == 4
    assert pages_df.count() == 8
    assert "down" not in service.asked()


def test_stream_resumes_after_last_processed_run(spark, service, warehouse):
    for last_run in (1, 1, 3):
        register_service(spark, "items_service", replace(service, last_run=last_run))
        ITEMS_RESOURCE.job.run(
            spark.readStream.format("items_service").load(), warehouse
        )
    assert_rows(
        warehouse.read("items").select("sync_run", "account", "id"),
        _build_expected_items(1, 2, 3),
    )
    assert len(service.asked()) == 18


def test_replay_respects_end_offset_and_equal_offsets_yield_no_partitions(service):
    reader = StreamReader(
        replace(service, last_run=3),
        StructType.fromDDL(SCHEMAS["api_pages"]),
        {"tasks": "2"},
    )
    assert reader.partitions({"sync_run": 2}, {"sync_run": 2}) == []
    partitions = reader.partitions({"sync_run": 1}, {"sync_run": 2})
    batches = [batch for partition in partitions for batch in reader.read(partition)]
    assert {run for batch in batches for run in batch["sync_run"].to_pylist()} == {2}


def test_child_fetch_failure_does_not_affect_other_parents(spark, service):
    parents_df = spark.createDataFrame(
        [("a", 1, "7"), ("down", 1, "8")], list(Slice._fields)
    )
    assert_rows(
        fetch_child_pages(parents_df, service, tasks=2).select(
            "parent_key", "page_no", "http_status"
        ),
        [("7", 1, 200), ("7", 2, 200), ("8", 1, 200), ("8", 2, 0)],
    )
