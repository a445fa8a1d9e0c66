"""Command-line interface: ``farelake JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.recommender import LIST_SIZE, recommend
from farelake.plans import (
    dashboards,
    evaluation,
    experiments,
    exploration,
    features,
    ingestion,
    recommendations,
    serving,
    training,
    workflows,
)
from farelake.session import build_session
from farelake.sources.tables import read_table
from farelake.streaming import cleaning, scoring, totals
from farelake.workspace import Workspace

_JOB_MODULES = (
    ingestion,
    exploration,
    dashboards,
    recommendations,
    features,
    training,
    evaluation,
    serving,
    experiments,
    workflows,
    scoring,
    cleaning,
    totals,
)

_SEARCH = "search_hotels"

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take only a SparkSession and directories."""
    signatures = [
        ["spark", "data_dir", *extra] for extra in ([], ["out_dir"], ["model_dir"])
    ]
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) in signatures
    }


def run_job(spark: SparkSession, job: Job, data_dir: str, out_dir: str) -> DataFrame:
    """Run a job. If it has no ``out_dir`` parameter, publish its result under the job name."""
    parameters = inspect.signature(job).parameters
    if "out_dir" in parameters:
        return job(spark, data_dir, out_dir)
    workspace = Workspace.open(spark, data_dir, out_dir)
    job_kwargs = {"model_dir": workspace.model_dir} if "model_dir" in parameters else {}
    return workspace.publish(job.__name__, job(spark, data_dir, **job_kwargs))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and show the first rows of its result."""
    args = _parser().parse_args(argv)
    spark = build_session(f"farelake {args.command}", dict(args.conf))
    if args.command == _SEARCH:
        bookings_df = read_table(spark, args.input, "hotels")
        result_df = recommend(bookings_df, args.place, args.budget, args.rows)
    else:
        result_df = run_job(spark, args.job, args.input, args.output)
    result_df.show(args.rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the input tables")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    parser = argparse.ArgumentParser(
        prog="farelake", description="Travel analytics on Spark."
    )
    commands = parser.add_subparsers(
        title="jobs", dest="command", metavar="JOB", required=True
    )
    for name, job in available_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[common], help=summary, description=description
        )
        command.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        command.add_argument("--rows", type=int, default=20, help="result rows to show")
        command.set_defaults(job=job)
    search = commands.add_parser(
        _SEARCH, parents=[common], help="Recommend hotels for one search."
    )
    search.add_argument("--place", required=True, help="the city to stay in")
    search.add_argument(
        "--budget", type=float, required=True, help="highest price per night"
    )
    search.add_argument("--rows", type=int, default=LIST_SIZE, help="hotels to list")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
