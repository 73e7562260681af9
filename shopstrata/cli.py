"""Build a warehouse from marketplace exports, check them, and run reports on them."""

from __future__ import annotations

import argparse
import logging
import sys
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shopstrata import jobs
from shopstrata.plans.etl import BUILD_ORDER, WarehouseBuild
from shopstrata.plans.raw import build_load_report
from shopstrata.plans.repair import repair_duplicate_loads
from shopstrata.quality.files import find_invalid_files
from shopstrata.quality.results import QualityError
from shopstrata.session import build_session
from shopstrata.sources.landing import read_landing
from shopstrata.sources.schemas import EXPORTS, STATE_REGIONS
from shopstrata.sources.scratch import materialize, temporary_scratch
from shopstrata.sources.warehouse import MissingTableError, Warehouse
from shopstrata.streaming.ingest import start_ingest
from shopstrata.streaming.sinks import Sinks, await_all

DATASETS = [spec.name for spec in EXPORTS]

_FOLDER_HELP = {
    "landing": "folder with a subfolder of CSV files per data set",
    "warehouse": "folder that holds the layers",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        MissingTableError,
        QualityError,
    ) as error:
        print(f"shopstrata: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopstrata", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None], *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=_FOLDER_HELP[dir_arg])
        return subparser

    add_command("check", _check_landing_files, "landing")

    build = add_command("build", _build_warehouse, "landing", "warehouse")
    build.add_argument("--layers", nargs="+", choices=BUILD_ORDER, default=BUILD_ORDER)
    build.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="give the id of a stopped build to resume it",
    )
    build.add_argument(
        "--file",
        action="append",
        type=_location,
        default=[],
        metavar="DATASET=PATH",
        dest="files",
    )
    build.add_argument(
        "--collation",
        help="compare text under this Spark collation, such as UTF8_LCASE_RTRIM",
    )
    build.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="add the tables to the catalog",
    )

    ingest = add_command("ingest", _ingest, "landing", "warehouse")
    ingest.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look for files this often: "5 minutes"',
    )

    add_command("repair", _repair, "warehouse")

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job",
        choices=jobs.discover_jobs(),
        metavar="job",
        help="a name that the list command shows",
    )
    run.add_argument(
        "data", help="folder of Parquet input tables, or a warehouse with a raw layer"
    )
    run.add_argument("--target", help="warehouse in which to keep the result")

    sql = add_command("sql", _run_sql, "warehouse")
    sql.add_argument("statement")

    unused = add_command("unused", _list_unused_folders, "warehouse")
    unused.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table stay readable",
    )
    return parser


def _location(text: str) -> tuple[str, str]:
    dataset, _, path = text.partition("=")
    if dataset not in (valid_datasets := [*DATASETS, STATE_REGIONS.name]) or not path:
        raise argparse.ArgumentTypeError(
            f"expected DATASET=PATH with one of {', '.join(valid_datasets)}"
        )
    return dataset, path


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)


def _check_landing_files(args: argparse.Namespace) -> int:
    """List landed files with a wrong header or too many bad lines; the exit status is 1 if there are any."""
    spark = build_session()
    with temporary_scratch(spark):
        invalid_files_df = materialize(
            find_invalid_files(read_landing(spark, args.landing, DATASETS)), "problems"
        )
        _show(invalid_files_df.orderBy("dataset", "file_name"), args)
        return 0 if invalid_files_df.isEmpty() else 1


def _build_warehouse(args: argparse.Namespace) -> None:
    """Build the raw, staging and mart layers from landed CSV files."""
    warehouse = Warehouse(build_session(), args.warehouse)
    counts_df = WarehouseBuild(
        warehouse, args.landing, args.run_id, dict(args.files), args.collation
    ).run(args.layers)
    if args.register is not None:
        warehouse.register(args.register)
    if "raw" in args.layers:
        _show(build_load_report(warehouse).orderBy("tabela"), args)
    _show(counts_df, args)


def _ingest(args: argparse.Namespace) -> None:
    """Add the files that have landed since the last time to the raw layer."""
    warehouse = Warehouse(build_session(), args.warehouse)
    await_all(start_ingest(args.landing, Sinks(warehouse, args.every)))
    _show(build_load_report(warehouse).orderBy("tabela"), args)


def _repair(args: argparse.Namespace) -> None:
    """Set aside rows that were loaded twice, rebuild staging, and show how far counts and money were inflated."""
    _show(
        repair_duplicate_loads(Warehouse(build_session(), args.warehouse)).orderBy(
            "layer", "tabela"
        ),
        args,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs and what each is for."""
    for name, job in jobs.discover_jobs().items():
        print(f"{name:28}{jobs.get_job_description(job)}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job and print its result."""
    spark = build_session()
    job = jobs.discover_jobs()[args.job]
    with temporary_scratch(spark):
        if jobs.writes_tables(job):
            result_df = job(spark, args.data, args.target)
        elif args.target:
            result_df = Warehouse(spark, args.target).write(
                f"mart.{args.job}", job(spark, args.data)
            )
        else:
            result_df = job(spark, args.data)
        _show(result_df, args)


def _run_sql(args: argparse.Namespace) -> None:
    """Query the tables of a warehouse with Spark SQL."""
    spark = build_session()
    Warehouse(spark, args.warehouse).register()
    _show(spark.sql(args.statement), args)


def _list_unused_folders(args: argparse.Namespace) -> None:
    """List the data folders of old and unfinished table versions, for a retention job. Nothing is removed."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table, args.keep):
            print(folder)
