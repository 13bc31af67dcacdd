"""Batch and streaming data sources for live paginated services.

The caller implements listing and fetching, and handles authentication, retries and rate limits.
Listing and fetching run on the executors. Output rows use the `api_pages` landing table schema,
so any job that accepts landed pages also accepts live ones.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import batched, count
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.session import materialize
from landfall.sources.landing import SCHEMAS

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status recorded when a fetch raises `OSError`, such as on a network failure.
NO_RESPONSE_STATUS = 0

_PAGES_PER_BATCH = 256
_SINGLE_USE_OPTION = "used_once"


class Slice(NamedTuple):
    """A subset of a service's data that is paginated independently, starting from its first page."""

    account: str
    sync_run: int
    parent_key: str | None = None


class Page(NamedTuple):
    """A single API response. A page with no `next_token` is the last in its slice."""

    body: str | None
    next_token: object | None = None
    http_status: int = 200
    page_id: int | None = None


class Shard(NamedTuple):
    """The work assigned to one task: shard `number` of `count`, with optional account and run filters."""

    number: int
    count: int
    accounts: frozenset[str] | None = None
    runs: range | None = None

    def wants(self, data_slice: Slice) -> bool:
        """Return whether a slice matches the account and run filters."""
        return (self.accounts is None or data_slice.account in self.accounts) and (
            self.runs is None or data_slice.sync_run in self.runs
        )


class PagedService(Protocol):
    """Interface for a paginated endpoint. Implementations are pickled and sent to the executors."""

    endpoint: str

    def slices(self, shard: Shard) -> Iterable[Slice]:
        """List a shard's slices. Each belongs to exactly one shard; filtered-out slices may be omitted."""

    def fetch(self, data_slice: Slice, token: object | None) -> Page:
        """Fetch the slice's page identified by `token`, or its first page if `token` is None."""

    def latest_run(self) -> int:
        """Return the latest completed run, numbered from 1. Only used for streaming reads."""


def _paginate(service: PagedService, data_slice: Slice) -> Iterator[dict]:
    """Yield one row per page of a slice. On a network failure, yield an error row and stop."""
    token = None
    for page_no in count(1):
        try:
            page = service.fetch(data_slice, token)
        except OSError as error:
            page = Page(repr(error), http_status=NO_RESPONSE_STATUS)
        yield {
            **data_slice._asdict(),
            "page_id": (
                (data_slice.sync_run << 32) + page_no
                if page.page_id is None
                else page.page_id
            ),
            "endpoint": service.endpoint,
            "page_no": page_no,
            "fetched_at": datetime.now(UTC),
            "http_status": page.http_status,
            "body": page.body,
        }
        if (token := page.next_token) is None:
            return


def _read_slices(
    service: PagedService, slices: Iterable[Slice], schema: StructType
) -> Iterator[pa.RecordBatch]:
    pages = (page for data_slice in slices for page in _paginate(service, data_slice))
    for batch in batched(pages, _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, to_arrow_schema(schema))


class _ShardReader:
    def __init__(
        self, service: PagedService, schema: StructType, options: Mapping[str, str]
    ):
        self.service = service
        self.schema = schema
        self.tasks = int(options["tasks"])
        accounts_option = options.get("accounts")
        self.accounts = (
            None if accounts_option is None else frozenset(accounts_option.split(","))
        )

    def shares(self, runs: range | None = None) -> list[InputPartition]:
        return [
            InputPartition(Shard(i, self.tasks, self.accounts, runs))
            for i in range(self.tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        shard = partition.value
        return _read_slices(
            self.service, filter(shard.wants, self.service.slices(shard)), self.schema
        )


class BatchReader(_ShardReader, DataSourceReader):
    """Batch reader that reads every slice."""

    def partitions(self) -> list[InputPartition]:
        return self.shares()


class FilteredReader(BatchReader):
    """Batch reader that pushes down `account` filters to skip non-matching slices."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if isinstance(predicate, EqualTo | In) and predicate.attribute == (
                "account",
            ):
                accounts = frozenset(
                    predicate.value if isinstance(predicate, In) else [predicate.value]
                )
                self.accounts = (
                    accounts if self.accounts is None else self.accounts & accounts
                )
        return filters


class StreamReader(_ShardReader, DataSourceStreamReader):
    """Streaming reader for runs between a micro-batch's start (exclusive) and end (inclusive) offsets."""

    def initialOffset(self) -> dict:
        return {"sync_run": 0}

    def latestOffset(self) -> dict:
        return {"sync_run": self.service.latest_run()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        runs = range(start["sync_run"] + 1, end["sync_run"] + 1)
        return self.shares(runs) if runs else []


def register_service(spark: SparkSession, name: str, service: PagedService) -> None:
    """Register a service as a data source for `spark.read.format(name)` and `spark.readStream.format(name)`.

    The `tasks` option limits concurrent requests, and `accounts` is a comma-separated allowlist of
    accounts to read. `fetch_pages` derives that list through filter pushdown.
    """
    schema = StructType.fromDDL(SCHEMAS["api_pages"])
    defaults = {"tasks": str(spark.sparkContext.defaultParallelism)}

    class ServiceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return schema

        def reader(self, schema: StructType) -> BatchReader:
            reader_cls = (
                FilteredReader if _SINGLE_USE_OPTION in self.options else BatchReader
            )
            return reader_cls(service, schema, defaults | dict(self.options))

        def streamReader(self, schema: StructType) -> StreamReader:
            return StreamReader(service, schema, defaults | dict(self.options))

    spark.dataSource.register(ServiceSource)


def fetch_pages(
    spark: SparkSession, name: str, condition: Column | str = "true", **options: object
) -> DataFrame:
    """Fetch pages matching `condition` from a registered service and materialize them in shared storage.

    Accounts excluded by the condition are never requested. Spark retains pushed-down filters on the
    loaded DataFrame, so each call loads a new one and evaluates it once. The result is a regular
    table that can be filtered and read any number of times.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    pages_df = (
        spark.read.format(name)
        .options(**options)
        .option(_SINGLE_USE_OPTION, True)
        .load()
    )
    return materialize(pages_df.where(condition), "fetched")


def fetch_child_pages(
    parents_df: DataFrame, service: PagedService, tasks: int | None = None
) -> DataFrame:
    """Fetch child pages for each parent `(account, sync_run, parent_key)` using `tasks` parallel tasks.

    A failed fetch produces a page with an error status and does not affect other parents.
    """
    schema = StructType.fromDDL(SCHEMAS["api_pages"])

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (Slice(**parent) for batch in batches for parent in batch.to_pylist())
        return _read_slices(service, slices, schema)

    tasks = tasks or parents_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = parents_df.select(*Slice._fields).repartition(
        tasks, *Slice._fields
    )
    return repartitioned_df.mapInArrow(fetch_batches, schema)
