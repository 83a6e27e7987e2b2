"""The command line: ``reelcast <job> <data folder> [--output-dir ...]``, with an option for each job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from reelcast.config import MODEL_TYPES
from reelcast.errors import ReelcastError
from reelcast.jobs import JOBS
from reelcast.session import build_session
from reelcast.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

_READERS = {date: date.fromisoformat, Mapping: json.loads}

# Help text for shared options. Job-specific options are documented in each job's docstring.
_HELP = {
    "output_dir": "the folder to write to; without one, a new folder in the shared checkpoint folder",
    "threshold": "the lowest rating that counts as engagement",
    "test_size": "the share of the rows to hold out",
    "seed": "the seed of every random choice",
    "k": "the number of folds",
    "params": "model settings that differ from the defaults, as JSON",
    "model_type": " or ".join(MODEL_TYPES),
    "model_name": "the name to register models under",
    "experiment": "the experiment to log runs under; a new name creates it",
    "experiments": "each experiment's name with its threshold and model_name, as JSON",
    "model_dir": "a published folder to take the model from",
    "target": "where to publish: an absolute path, a subfolder of the output folder, or '' for nowhere",
    "files_per_batch": "the most input files that one micro-batch takes",
    "poll_seconds": "keep running, and look for new files this often",
}


def _get_scheduled_run_defaults() -> dict[str, object]:
    """Return the defaults for scheduled runs, where they differ from those for notebook calls."""
    return {
        "require_complete": True,
        "require_rows": True,
        "run_date": datetime.now(UTC).date(),
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, inferring its type from the annotation."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = _get_scheduled_run_defaults().get(parameter.name, parameter.default)
    help_text = _HELP.get(parameter.name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    # Unwrap the annotation: both ``str | None`` and ``Sequence[str]`` yield ``str``.
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if value_type is TriggerConfig:
        for trigger_parameter in inspect.signature(TriggerConfig).parameters.values():
            _add_option(parser, trigger_parameter)
    elif value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    else:
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=_READERS.get(value_type, value_type),
            nargs=nargs,
            default=default,
            help=help_text,
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelcast",
        description="Engagement prediction for movie ratings, on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not started by spark-submit"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to write the job's result to, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return its exit code: 0 on success, 1 for rejected data, 2 for invalid configuration."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelcast").setLevel(logging.INFO)
    if "files_per_batch" in args:
        args.pace = TriggerConfig(args.files_per_batch, args.poll_seconds)
    job = jobs[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    spark = build_session(args.master)
    try:
        result_df = job(spark, args.data_dir, **options)
    except (ReelcastError, ValueError) as error:
        log.error("%s: %s", args.job, error)
        return 1 if isinstance(error, ReelcastError) else 2
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
        result_df = spark.read.parquet(args.result_dir)
    if args.show:
        result_df.show(args.show, truncate=60)
    return 0
