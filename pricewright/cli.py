"""Command-line interface: one subcommand per job, with the job's keyword arguments as its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import ParameterError, PricewrightError
from pricewright.jobs import HOUSEKEEPING_JOBS, JOB_GROUPS, Job
from pricewright.learning.training import NetworkSettings, Schedule
from pricewright.parameters import DateWindow, parse_day
from pricewright.session import build_session
from pricewright.sources.workspace import Workspace

COMMANDS = {**JOB_GROUPS, "Housekeeping": HOUSEKEEPING_JOBS}


def main(
    argv: Sequence[str] | None = None, topics: Mapping[str, Sequence[Job]] = COMMANDS
) -> int:
    """Run one command. On `PricewrightError`, print a one-line message and return exit status 1."""
    args = _build_parser(topics).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    try:
        result_df = _run_job(build_session(), args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.show, truncate=False)
    except PricewrightError as error:
        print(f"pricewright: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.job
    job_kwargs = {name: getattr(args, name) for name in _get_job_options(job)}
    for name, group in _get_job_option_groups(job).items():
        job_kwargs[name] = replace(
            group, **{field: getattr(args, field) for field in asdict(group)}
        )
    if getattr(args, "workspace", None):
        job_kwargs["workspace"] = Workspace.open(spark, args.workspace, args.prefix)
    elif getattr(args, "prefix", None):
        raise ParameterError("--prefix needs --workspace")
    return (
        job(**job_kwargs)
        if job in HOUSEKEEPING_JOBS
        else job(spark, args.data_dir, **job_kwargs)
    )


def _build_parser(topics: Mapping[str, Sequence[Job]]) -> argparse.ArgumentParser:
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(
                    f"  {job.__name__:27}{inspect.getdoc(job).splitlines()[0]}"
                    for job in jobs
                ),
            ]
        )
        for topic, jobs in topics.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="pricewright", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of the jobs below; try JOB --help"
    )

    for job in (job for jobs in topics.values() for job in jobs):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument(
                "data_dir", help="folder that holds the input tables as <table>.parquet"
            )
        for name, parse_fn in _get_job_options(job).items():
            default = parameters[name].default
            kwargs = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"help": "default: %(default)s"}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=parse_fn, default=default, **kwargs
            )
        for group in _get_job_option_groups(job).values():
            arg_group = subparser.add_argument_group(description=inspect.getdoc(group))
            for name, default in asdict(group).items():
                flag = f"--{name.replace('_', '-')}"
                arg_group.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        if "workspace" in parameters:
            subparser.add_argument(
                "--workspace",
                metavar="FOLDER",
                required=job in HOUSEKEEPING_JOBS,
                help="keep tables here",
            )
            subparser.add_argument(
                "--prefix",
                default="",
                help="put this in front of the workspace's database names",
            )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="otherwise print N rows (default: 20)",
        )
    return parser


def _get_job_options(job: Job) -> dict[str, Callable[[str], Any]]:
    """Map each of the job's keyword-only arguments to its parser, skipping unsupported types."""
    hints = get_type_hints(job)
    return {
        name: _OPTION_PARSERS[hints[name]]
        for name in inspect.getfullargspec(job).kwonlyargs
        if hints[name] in _OPTION_PARSERS
    }


def _get_job_option_groups(job: Job) -> dict[str, NetworkSettings | Schedule]:
    """Return the defaults of the dataclass arguments whose fields are exposed as separate options."""
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, NetworkSettings | Schedule)
    }


def _with_argparse_errors(parse_fn: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap a parser to re-raise `ParameterError` as `ArgumentTypeError`, so argparse shows the message."""

    def parse(text: str) -> Any:
        try:
            return parse_fn(text)
        except ParameterError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _read_window(text: str) -> DateWindow:
    start, separator, end = text.partition("..")
    if not separator:
        raise ParameterError(f"{text!r} is not written as FIRST_DAY..LAST_DAY")
    return DateWindow.parse(start, end)


_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: _with_argparse_errors(parse_day),
    datetime: datetime.fromisoformat,
    DateWindow: _with_argparse_errors(_read_window),
}
