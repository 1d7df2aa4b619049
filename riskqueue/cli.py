"""Command-line interface: list jobs, run one job, or run the full batch pipeline on CSV files."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskqueue.plans import (
    batch_run,
    evaluation,
    explanation,
    lifecycle,
    loading,
    preparation,
    profiling,
    ranking,
    scoring,
    study,
    training,
    updates,
)
from riskqueue.session import build_session
from riskqueue.sources.tables import write_table
from riskqueue.streaming import accounts, monitoring, priorities
from riskqueue.training.contest import Explaining
from riskqueue.training.dataset import Design

_JOB_MODULES = (
    batch_run,
    study,
    lifecycle,
    loading,
    profiling,
    preparation,
    training,
    scoring,
    updates,
    evaluation,
    ranking,
    explanation,
    accounts,
    priorities,
    monitoring,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskqueue").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskqueue", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `list` shows"
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--output", help="the folder for the result and all that the job publishes"
    )
    _add_design_options(run)
    run.set_defaults(command=_run)

    batch = subparsers.add_parser(
        "batch", help="from CSV files to the ranking and its reports"
    )
    batch.add_argument(
        "--input", required=True, help="the folder of delivered CSV files"
    )
    batch.add_argument(
        "--reports", required=True, help="the folder for reports and models"
    )
    batch.add_argument(
        "--select-on",
        choices=("test", "val"),
        default="test",
        help="the set that picks the winner",
    )
    _add_design_options(batch)
    batch.add_argument(
        "--explain", type=int, help="explain only so many random test accounts"
    )
    batch.add_argument(
        "--top", type=int, default=Explaining.top_n, help="how many inputs to name"
    )
    batch.set_defaults(command=_batch)
    return parser


def _add_design_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fractions", type=float, nargs=3, metavar=("TRAIN", "VAL", "TEST")
    )
    parser.add_argument(
        "--seed", type=int, help="decides the split and the fits' random choices"
    )
    parser.add_argument(
        "--predictors", nargs="+", help="columns of the feature table to use"
    )


def _get_design_overrides(options: argparse.Namespace) -> dict:
    values = {
        field.name: getattr(options, field.name) for field in dataclasses.fields(Design)
    }
    return {name: value for name, value in values.items() if value is not None}


def _list(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    if "output_dir" in parameters:
        if not options.output:
            raise SystemExit(f"{options.job} publishes files, so it needs --output")
        job_kwargs["output_dir"] = options.output
    if overrides := _get_design_overrides(options):
        if "design" not in parameters:
            raise SystemExit(f"{options.job} takes no fractions, seed or predictors")
        job_kwargs["design"] = Design(**overrides)
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df = write_table(result_df, f"{options.output}/results", options.job)
    result_df.show(truncate=40)


def _batch(options: argparse.Namespace) -> None:
    results = batch_run.run_batch(
        build_session(),
        options.input,
        options.reports,
        select_on=options.select_on,
        design=Design(**_get_design_overrides(options)),
        explaining=Explaining(options.explain, options.top),
    )
    for report_df in (results.metrics, results.comparison, results.top_features):
        report_df.show(truncate=False)
    results.ranking.show(10)
