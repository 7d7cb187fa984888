"""Command line: stage project zones, analyse them as a named user, export the results, or run any other job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plotsift import plans, streaming
from plotsift.plans.analysis import analyze
from plotsift.plans.publishing import export_results
from plotsift.plans.staging import (
    project_ids_df,
    project_names_df,
    stage,
    stage_by_id,
    stage_by_name,
)
from plotsift.rules import (
    ANALYZE_MODE,
    INPUT_MODE,
    MIN_AREA,
    RESIDENTIAL_CODES,
    USER_PREFIX,
)
from plotsift.sources.inputs import Inputs
from plotsift.sources.schemas import TABLES
from plotsift.sources.store import TableStore


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: functions in ``plans`` and ``streaming`` whose first parameters are ``spark, data_dir``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plotsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows").set_defaults(
        action=_list_jobs
    )

    def add_command(
        name: str, action: Callable[[argparse.Namespace], int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command("stage", _stage, "cut the layers to the project zones")
    _add_source_arguments(subparser)
    subparser.add_argument(
        "--staging", required=True, help="folder of the staging tables"
    )
    selectors = subparser.add_mutually_exclusive_group()
    selectors.add_argument(
        "--project",
        action="append",
        help="a project's exact name; may be repeated (default: all)",
    )
    selectors.add_argument(
        "--project-id",
        action="append",
        type=int,
        help="a project's id; may be repeated",
    )
    subparser.add_argument(
        "--batch-id", help="repeat an id to resume its batch without doubling rows"
    )

    subparser = add_command(
        "analyze",
        _analyze,
        "store the building grounds and residential zones of what is staged",
    )
    _add_source_arguments(subparser)
    subparser.add_argument(
        "--staging", required=True, help="folder of the staging tables"
    )
    subparser.add_argument(
        "--results", required=True, help="folder of the result tables"
    )
    subparser.add_argument("--first-name", required=True)
    subparser.add_argument("--last-name", required=True)
    subparser.add_argument(
        "--mode", default=ANALYZE_MODE, help=f"'{INPUT_MODE}' only looks the user up"
    )
    subparser.add_argument(
        "--prefix", default=USER_PREFIX, help="start of the account names"
    )
    subparser.add_argument(
        "--codes", nargs="+", default=RESIDENTIAL_CODES, help="residential zoning codes"
    )
    subparser.add_argument(
        "--min-area",
        type=float,
        default=MIN_AREA,
        help="square metres that a ground must exceed",
    )
    subparser.add_argument(
        "--run-id", help="repeat an id to resume its run without doubling rows"
    )

    subparser = add_command(
        "export", _export, "write the stored results as plain Parquet and GeoJSON files"
    )
    subparser.add_argument(
        "--results", required=True, help="folder of the result tables"
    )
    subparser.add_argument(
        "--to", required=True, help="folder in which each export becomes a new edition"
    )

    subparser = add_command("run", _run, "run one job")
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    subparser.add_argument("job", choices=sorted(jobs()), metavar="job")
    subparser.add_argument(
        "--tables", help="folder for the tables that the job keeps, if it keeps any"
    )
    subparser.add_argument(
        "--report",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    def parse_source(text: str) -> tuple[str, str]:
        table, _, location = text.partition("=")
        if table not in TABLES or not location:
            raise argparse.ArgumentTypeError(
                f"expected one of {', '.join(TABLES)}, then = and its source"
            )
        return table, location

    parser.add_argument(
        "--data", help="folder of the input tables that have no --table"
    )
    help_text = "where one input lies: a catalog name, a Parquet path or a folder of loaded layers; may be repeated"
    parser.add_argument(
        "--table",
        action="append",
        type=parse_source,
        default=[],
        metavar="INPUT=SOURCE",
        help=help_text,
    )


def _build_inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(_get_spark_session(), args.data, dict(args.table))


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("plotsift")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(jobs().items()):
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _stage(args: argparse.Namespace) -> int:
    spark = _get_spark_session()
    inputs = _build_inputs(args)
    store = TableStore(spark, args.staging)
    if args.project:
        status_df = stage_by_name(
            inputs, store, project_names_df(spark, args.project), args.batch_id
        )
        status_df.show(len(args.project), truncate=False)
    elif args.project_id:
        stage_by_id(
            inputs, store, project_ids_df(spark, args.project_id), args.batch_id
        ).show(len(args.project_id))
    else:
        print(
            "Staged all project zones."
            if stage(inputs, store, args.batch_id)
            else "That batch is already staged."
        )
    return 0


def _analyze(args: argparse.Namespace) -> int:
    settings = {"codes": args.codes, "min_area": args.min_area} | (
        {"run_id": args.run_id} if args.run_id else {}
    )
    user_args = (args.mode, args.first_name, args.last_name, args.prefix)
    status, user_id = analyze(
        _build_inputs(args), args.staging, args.results, *user_args, **settings
    )
    if status not in (ANALYZE_MODE, INPUT_MODE):
        print(f"Nothing was stored: {status.replace('_', ' ')}.", file=sys.stderr)
        return 1
    print(
        f"Stored the results as user {user_id}."
        if status == ANALYZE_MODE
        else f"Your user id is {user_id}."
    )
    return 0


def _export(args: argparse.Namespace) -> int:
    print(
        f"Exported both tables to {export_results(TableStore(_get_spark_session(), args.results), args.to)}."
    )
    return 0


def _run(args: argparse.Namespace) -> int:
    job = jobs()[args.job]
    if args.tables and "output_dir" not in inspect.signature(job).parameters:
        print(f"The job {args.job} keeps no tables; use --report.", file=sys.stderr)
        return 2
    result_df = job(
        _get_spark_session(),
        args.data,
        **({"output_dir": args.tables} if args.tables else {}),
    )
    if args.report:
        result_df.write.parquet(args.report)
    else:
        result_df.show()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.action(args)
