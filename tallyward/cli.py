"""Run any job from a shell or a scheduler. A job's parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from tallyward.functions.dates import Period
from tallyward.jobs import JOB_MODULES, Job, discover_jobs
from tallyward.operators.quality import QualityError
from tallyward.session import build_session
from tallyward.sources.store import Store

# Parsers for types that cannot be constructed directly from an argument string.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    Period: Period.parse,
    Mapping[str, str]: json.loads,
}


def main(
    argv: Sequence[str] | None = None, job_modules: Sequence[str] = JOB_MODULES
) -> int:
    options = vars(build_parser(job_modules).parse_args(argv))
    job, result_path, show_rows, database = (
        options.pop(name, None) for name in ("job", "save_result", "show", "database")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    if database:
        Store(result.sparkSession, options["output_dir"]).publish(database)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(show_rows, truncate=60)
    return 0


def build_parser(job_modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(job_modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of raw extracts, or a loaded warehouse"
        )
        _add_job_arguments(subparser, job)
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--database",
                help="keep the stored tables named in this database of the catalog",
            )
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        # Require output_dir on the command line, where a randomly named default directory would be useless.
        if parameter.default is parameter.empty or name == "output_dir":
            argument_kwargs = {"required": True}
        else:
            default = parameter.default
            display_default = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            argument_kwargs = {
                "default": default,
                "help": f"default: {display_default}",
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **argument_kwargs,
            **_get_argument_options(type_hints[name]),
        )


def _get_argument_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": "store_true"}
    arg_type = get_args(type_hint)[0] if get_args(type_hint) else type_hint
    return {
        "type": _ARGUMENT_PARSERS.get(arg_type, arg_type),
        "nargs": "+" if get_origin(type_hint) is Sequence else None,
    }
