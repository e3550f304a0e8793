"""The command line: ``python -m caretier JOB DATA_DIR [--out-dir FOLDER] [options]``.

Each job's options are generated from its function signature. Config dataclasses, such as model
hyperparameters, are expanded into one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame

from caretier.errors import ChecksFailed, NoModel
from caretier.operators.validation import FULL_EXPORT_ROWS, SMALL_EXPORT_ROWS, RowRanges
from caretier.plans import end_to_end
from caretier.plans.dashboard import reports
from caretier.plans.datasets import feature_store, members, publishing, training
from caretier.plans.evaluation import baselines, runs, scores
from caretier.plans.ingest import exports, gate
from caretier.plans.modeling import promotion, scoring
from caretier.plans.modeling import training as model_training
from caretier.plans.monitoring import baseline, champion, requests, streams
from caretier.plans.profiling import claims, features
from caretier.runtime import build_session, local_session
from caretier.study import DateWindow

Job = Callable[..., DataFrame]

JOB_MODULES = (
    exports,
    gate,
    claims,
    members,
    features,
    training,
    publishing,
    feature_store,
    baselines,
    model_training,
    promotion,
    scoring,
    end_to_end,
    scores,
    runs,
    baseline,
    requests,
    streams,
    champion,
    reports,
)

# These jobs default to strict mode in the CLI: a failed check exits with a non-zero status.
STRICT_JOBS = (
    gate.raw_validation_gate,
    training.training_table,
    training.training_integrity,
    runs.champion_selection,
    model_training.sweep_champion,
)

EXPECTED_EXPORT_ROWS = {"full": FULL_EXPORT_ROWS, "small": SMALL_EXPORT_ROWS, "any": {}}


def date_window(text: str) -> DateWindow:
    """Parse a date range such as ``2008-01-01..2008-12-31``."""
    return DateWindow(*map(date.fromisoformat, text.split("..")))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def percents(text: str) -> tuple[int, ...]:
    """Parse comma-separated percentages such as ``40,10,10,40``."""
    return tuple(map(int, text.split(",")))


def export_size(text: str) -> RowRanges:
    """Look up the expected row count ranges for a named export size."""
    if text not in EXPECTED_EXPORT_ROWS:
        raise argparse.ArgumentTypeError(
            f"choose from {', '.join(EXPECTED_EXPORT_ROWS)}"
        )
    return EXPECTED_EXPORT_ROWS[text]


# Parameters whose type is not listed here get no CLI option and keep their defaults.
ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": instant, "metavar": "ISO_TIME"},
    DateWindow: {"type": date_window, "metavar": "FIRST_DAY..LAST_DAY"},
    tuple[int, int, int, int]: {"type": percents, "metavar": "A,B,C,D"},
    RowRanges: {"type": export_size, "metavar": "|".join(EXPECTED_EXPORT_ROWS)},
}


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Map command names to public functions in ``modules`` whose first parameter is ``spark``."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    kwargs = ARGPARSE_KWARGS_BY_TYPE.get(
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if kwargs:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="caretier", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--show", type=int, default=40, help="result rows to print"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the whole result"
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        command.add_argument(
            "--memory", default="8g", help="heap size when --cores is given"
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=parameter.annotation)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
        if job in STRICT_JOBS:
            command.set_defaults(strict=True)
    return parser


def build_job_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, reconstructing any config dataclasses."""
    parsed_args = vars(options)

    def resolve_value(parameter: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(parameter.default):
            return parsed_args.get(parameter.name, parameter.default)
        field_names = (field.name for field in dataclasses.fields(parameter.default))
        overrides = {
            name: parsed_args[name] for name in field_names if name in parsed_args
        }
        return dataclasses.replace(parameter.default, **overrides)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(options.job)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run a job and return its exit code: 1 if a quality check fails or an input is missing."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caretier").setLevel(logging.INFO)
    spark = (
        local_session(options.cores, options.memory)
        if options.cores
        else build_session()
    )
    try:
        result_df = options.job(spark, **build_job_kwargs(options))
        if options.save:
            result_df.write.parquet(options.save)
            result_df = spark.read.parquet(options.save)
        result_df.show(options.show, truncate=60)
    except ChecksFailed as error:
        print(
            *(f"FAILED {failure}" for failure in error.failures),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    except (FileNotFoundError, NoModel) as error:
        print(f"MISSING {error}", file=sys.stderr)
        return 1
    return 0
