"""Command-line interface. Run `python -m landfall --help`, or pass this file to `spark-submit`."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from landfall.folders import Folder
from landfall.packs import PACKS
from landfall.packs.extraction import CURSOR_RULES, plan_extraction_windows
from landfall.packs.tables import source_tables
from landfall.plans.checkpoints import CheckpointMismatch
from landfall.plans.ingest import InvalidSpec, ingest
from landfall.session import build_session
from landfall.sinks.tables import Warehouse

_FOLDER_HELP = {
    "landing": "the folder of landing tables",
    "warehouse": "the folder of loaded tables",
}


def _run_sync(spark: SparkSession, options: Namespace) -> None:
    """Bring the tables of some source packs up to date."""
    if not Folder(spark, options.landing).find("*"):
        raise FileNotFoundError(f"Nothing is landed in {options.landing}")
    for pack in options.packs:
        for table in PACKS[pack].run(
            options.landing, Warehouse(spark, options.warehouse, options.buckets)
        ):
            print(table)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load source tables as a spec asks."""
    spec = json.loads(options.spec.read_text())
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    for flow in ingest(
        source_tables(spark, options.landing), spec, warehouse, options.max_batches
    ):
        print(flow.destination)


def _list_sources(spark: SparkSession, options: Namespace) -> None:
    """List the source tables that a spec can name, with mode, keys and sequence."""
    for name, table in sorted(source_tables(spark, options.landing).items()):
        print(
            name,
            table.mode,
            ",".join(table.keys) or "-",
            table.sequence or "-",
            sep="\t",
        )


def _windows(spark: SparkSession, options: Namespace) -> None:
    """Store the time windows that a job needs next in the table JOB_windows."""
    warehouse = Warehouse(spark, options.warehouse)
    windows_df = plan_extraction_windows(warehouse, options.job, datetime.now(UTC))
    warehouse.publish(f"{options.job}_windows", windows_df).show()


def _show_table(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table."""
    Warehouse(spark, options.warehouse).read(options.table, options.kind).show()


def _parser() -> ArgumentParser:
    parser = ArgumentParser("landfall", description="Load landed raw data into tables.")
    parser.add_argument(
        "--verbose", action="store_true", help="log every load and write"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *folders: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    sync_parser = add_command("sync", _run_sync, *_FOLDER_HELP)
    ingest_parser = add_command("ingest", _run_ingest, *_FOLDER_HELP)
    sync_parser.add_argument("packs", nargs="+", choices=sorted(PACKS))
    ingest_parser.add_argument("spec", type=Path, help="a JSON list of tables")
    ingest_parser.add_argument(
        "--max-batches", type=int, help="stop each backfill after so many batches"
    )
    for load_parser in (sync_parser, ingest_parser):
        load_parser.add_argument(
            "--buckets", type=int, help="partitions per keyed table of a new warehouse"
        )
    add_command("sources", _list_sources, "landing")
    add_command("windows", _windows, "warehouse").add_argument(
        "job", choices=sorted(CURSOR_RULES)
    )
    show_parser = add_command("show", _show_table, "warehouse")
    show_parser.add_argument("table")
    show_parser.add_argument("--kind", help="one object type or report of the table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except (
        InvalidSpec,
        CheckpointMismatch,
        FileNotFoundError,
        json.JSONDecodeError,
    ) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
