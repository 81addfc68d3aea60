"""Command-line interface: ``accountlens JOB SOURCE [options]``. Options map to the job's keyword-only arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from accountlens.catalog import JOBS
from accountlens.config import CohortRules, TopCodeLimits, load_rules, load_top_codes
from accountlens.session import build_session
from accountlens.sources.extracts import ExtractError, Extracts

Jobs = Mapping[str, Callable[..., DataFrame]]


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or return the current UTC time for ``now``."""
    return (
        datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


# Maps a keyword argument's type annotation to its parser function and argparse metavar.
OPTION_PARSERS: dict[object, tuple[Callable[[str], object], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    str | None: (str, "FOLDER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (timestamp, "YYYY-MM-DDTHH:MM|now"),
    CohortRules: (load_rules, "TOML_FILE"),
    TopCodeLimits: (load_top_codes, "TOML_FILE"),
}

# Required because a scheduled run using the default would supersede the historical report for that report time.
REQUIRED_OPTIONS = {("run_reports", "report_time")}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="accountlens", description="Run an analytics job on a folder of extracts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder that holds the extracts")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder, as Parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser,
                    parameter,
                    required=(name, parameter.name) in REQUIRED_OPTIONS,
                )
    return parser


def main(arguments: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job specified in ``arguments``, then save its result or print the first rows."""
    options = vars(build_parser(jobs).parse_args(arguments))
    job_name, source, save_dir = (options.pop(key) for key in ("job", "source", "save"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("accountlens").setLevel(logging.INFO)
    spark = build_session(f"accountlens {job_name}")
    try:
        # Validate up front to report all errors at once. A job would fail on the first one, possibly hours in.
        extracts = Extracts(spark, source)
        extracts.check(extracts.present())
        result_df = jobs[job_name](spark, source, **options)
    except ExtractError as error:
        raise SystemExit(f"accountlens: {error}") from error
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show()


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, *, required: bool
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parse_value, metavar = OPTION_PARSERS[parameter.annotation]
        kwargs = (
            {"required": True}
            if required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(flag, type=parse_value, metavar=metavar, **kwargs)
