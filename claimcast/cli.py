"""CLI with one subcommand per job, plus ``run`` and ``report`` aliases for the two daily jobs."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from claimcast.forecasting.intervals import FORECAST_MONTHS
from claimcast.functions.dates import HORIZON_DAYS
from claimcast.plans import runs
from claimcast.plans.catalog import JOBS, Job, get_job_description
from claimcast.reporting.text import render_run
from claimcast.risk.boosting import Settings
from claimcast.risk.outreach import OUTREACH_DAYS
from claimcast.session import build_session
from claimcast.sources import files, run_outputs
from claimcast.sources.errors import InputError
from claimcast.sources.workspace import resolve_output_folder

SUMMARY = "Warranty claim risk, cost forecasts and reports on Spark."
SHOWN_ROWS = 20

_JOB_ALIASES = {runs.full_batch_run: ["run"], runs.analysis_report_job: ["report"]}


def positive_integer(text: str) -> int:
    """Parse an option value as a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


# Each option is added to the jobs that declare a parameter of the same name.
_OPTIONS = {
    "run_date": {
        "type": datetime.date.fromisoformat,
        "default": datetime.date.today(),
        "metavar": "YYYY-MM-DD",
        "help": "forecast the month starts from this day on (default: today)",
    },
    "forecast_months": {
        "type": positive_integer,
        "default": FORECAST_MONTHS,
        "metavar": "N",
        "help": "how many months to forecast (default: %(default)s)",
    },
    "horizon_days": {
        "type": positive_integer,
        "default": HORIZON_DAYS,
        "metavar": "N",
        "help": "predict another claim within this many whole days (default: %(default)s)",
    },
    "scoring_time": {
        "type": datetime.datetime.fromisoformat,
        "default": datetime.datetime.combine(datetime.date.today(), datetime.time()),
        "metavar": "TIME",
        "help": "score the fleet as it was known at this time (default: the start of today)",
    },
    "outreach_days": {
        "type": positive_integer,
        "default": OUTREACH_DAYS,
        "metavar": "N",
        "help": "how long dealers try to reach a scored vehicle (default: %(default)s)",
    },
    "observed_from": {
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the month from which the claim records are complete (default: the first claim's)",
    },
    "model_dir": {
        "metavar": "FOLDER",
        "help": "a saved model to score with (default: fit one on the claim history)",
    },
}

# Options for training jobs. They override fields of ``settings`` or of every entry in ``grid``.
_TRAINING_OPTIONS = {
    "max_fit_rows": "grow the trees on a stratified sample of N rows at most (default: all rows)",
    "numeric_bins": "cut each number into N bins at most (default: %(default)s)",
}


def build_parser(
    jobs: Mapping[str, Job] = JOBS, summary: str = SUMMARY
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="claimcast", description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name,
            aliases=_JOB_ALIASES.get(job, []),
            help=get_job_description(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=True, metavar="FOLDER", help="where to read"
        )
        if _writes_output(job):
            command.add_argument(
                "--output",
                required=job is not runs.analysis_report_job,
                metavar="FOLDER",
                help="where the job keeps its outputs",
            )
        command.add_argument(
            "--result", metavar="FOLDER", help="a new table for the whole result"
        )
        command.add_argument(
            "--master", help="the Spark master; leave out under spark-submit"
        )
        for parameter in _get_option_names(job):
            command.add_argument(_to_flag(parameter), **_OPTIONS[parameter])
        for setting, help_text in (
            _TRAINING_OPTIONS.items() if _get_model_defaults(job) else ()
        ):
            kwargs = {"type": positive_integer, "default": getattr(Settings, setting)}
            command.add_argument(
                _to_flag(setting), **kwargs, metavar="N", help=help_text
            )
        if job is runs.analysis_report_job:
            command.add_argument(
                "--run-id", type=int, help="the run to print (default: the last)"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    summary: str = SUMMARY,
) -> int:
    """Run one job. On invalid input, print a one-line error and return exit code 1."""
    args = build_parser(jobs, summary).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimcast").setLevel(logging.INFO)
    try:
        _run_job(build_session(args.master), args)
    except InputError as error:
        print(f"claimcast: {error}", file=sys.stderr)
        return 1
    return 0


def job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed CLI arguments, excluding ``output_dir``."""
    options = {name: getattr(args, name) for name in _get_option_names(args.job)}
    for name, default in _get_model_defaults(args.job).items():
        override = partial(
            replace, **{key: getattr(args, key) for key in _TRAINING_OPTIONS}
        )
        options[name] = (
            tuple(map(override, default)) if name == "grid" else override(default)
        )
    return options


def _to_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _get_model_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in ("settings", "grid")
        if name in parameters
    }


def _get_option_names(job: Job) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name in _OPTIONS]


def _writes_output(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.job
    if args.result and files.exists(spark, args.result):
        raise InputError(
            f"{args.result} exists already; name a new folder for the result"
        )
    options = job_options(args)
    if _writes_output(job):
        options["output_dir"] = resolve_output_folder(spark, args.output)
    result = job(spark, args.input, **options)
    if args.result:
        result.write.parquet(args.result, mode="errorifexists")
        result = spark.read.schema(result.schema).parquet(args.result)
    if job is runs.analysis_report_job:
        _print_report(result, options["output_dir"], args.run_id)
    else:
        result.show(SHOWN_ROWS, vertical=job is runs.full_batch_run)


def _print_report(
    run_summaries: DataFrame, output_dir: str, run_id: int | None
) -> None:
    candidates = (
        run_summaries
        if run_id is None
        else run_summaries.filter(col("run_id") == run_id)
    )
    run = candidates.orderBy(desc("run_id")).first()
    if run is None:
        raise InputError("found no such run; write one with 'claimcast run' first")
    print(
        render_run(
            run_outputs.read_report(run_summaries.sparkSession, output_dir), run.run_id
        )
    )
    if run.missing_inputs:
        raise InputError(
            f"run {run.run_id} lacks these inputs: {', '.join(run.missing_inputs)}"
        )
