"""Command-line interface: ``python -m liveboard <job> ...``. Job parameters map to CLI options."""

from __future__ import annotations

import argparse
import inspect
import logging.config
import signal
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from liveboard.catalog import JOBS, SERVICES
from liveboard.session import start_session
from liveboard.settings import Settings
from liveboard.sources.scratch import temporary_scratch

_COMMANDS = JOBS | SERVICES


def _build_argument_options(
    parameter: inspect.Parameter, type_hint: Any
) -> dict[str, Any]:
    """Build the ``add_argument`` keyword arguments for a job parameter."""
    required = parameter.default is parameter.empty
    if get_origin(type_hint) is UnionType:
        type_hint = get_args(type_hint)[0]
    if type_hint is Settings:
        return {"type": Settings.from_file, "metavar": "TOML_FILE"}
    if parameter.name == "as_of":
        now = datetime.now().replace(microsecond=0)
        return {"type": datetime.fromisoformat, "default": now, "help": "default: now"}
    if type_hint is datetime:
        # The library's default timestamps are specific to one extract, so require explicit values.
        return {
            "type": datetime.fromisoformat,
            "required": parameter.default is not None,
        }
    if get_origin(type_hint) is Literal:
        return {"choices": get_args(type_hint), "required": required}
    help_text = (
        None
        if required or parameter.default is None
        else f"default: {parameter.default}"
    )
    if get_origin(type_hint) is Sequence:
        return {"type": get_args(type_hint)[0], "nargs": "+", "help": help_text}
    return {"type": type_hint, "required": required, "help": help_text}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name != "spark":
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **_build_argument_options(parameter, type_hints[name]),
            )
    if type_hints["return"] is not type(None):
        parser.add_argument(
            "--output", help="a new folder for the result; else 20 rows are shown"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liveboard", description="Run a job on dispatch data."
    )
    parser.add_argument(
        "--log-config",
        type=Path,
        metavar="TOML_FILE",
        help="settings for Python's logging, for example to mail or file the reports of failures",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_arguments(subparser, job)
    return parser


def run(
    spark: SparkSession,
    job: str,
    output: str | None = None,
    log_config: Path | None = None,
    **options: Any,
) -> None:
    """Run a job or service, then clean up scratch data. Only its target and ``output`` persist."""
    if log_config:
        logging_config = tomllib.loads(log_config.read_text(encoding="utf-8"))
        logging.config.dictConfig(
            {"version": 1, "disable_existing_loggers": False} | logging_config
        )
    with temporary_scratch(spark):
        result_df = _COMMANDS[job](spark, **options)
        if output:
            result_df.write.parquet(output)
        elif result_df is not None:
            result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("liveboard").setLevel(logging.INFO)
    # Raise SystemExit on SIGTERM so streams stop gracefully and scratch directories are removed.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    run(start_session(), **options)
