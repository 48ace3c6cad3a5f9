"""Run a job or report by name. Each command's options mirror its function's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feira.catalog import COMMAND_GROUPS, CommandGroups, discover_entry_points
from feira.plans.calendars import Period
from feira.session import build_session
from feira.sources.csv_files import write_csv
from feira.sources.jdbc import Database

log = logging.getLogger(__name__)


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def database_file(path: str) -> Database:
    """Load connection settings from a JSON file, keeping the password off the command line."""
    return Database(**json_file(path))


# argparse options for each type annotation. All other types are parsed as strings.
ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    Period: {"type": Period.parse, "metavar": "FIRST_DAY..LAST_DAY"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Collection[str]: {"nargs": "+", "metavar": "NAME"},
    Mapping[str, str] | None: {"type": json_file, "metavar": "JSON_FILE"},
    Database: {
        "type": database_file,
        "help": "JSON file with the url and options of a database",
    },
}


def build_parser(topics: CommandGroups = COMMAND_GROUPS) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="feira",
        description=__doc__,
        epilog=_format_command_overview(topics),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in discover_entry_points(*chain(*topics.values())):
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, description=docstring, formatter_class=formatter
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--to-csv", metavar="DIR", help="write all rows to this new folder"
        )
        subparser.add_argument(
            "--to-parquet", metavar="DIR", help="the same, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: CommandGroups = COMMAND_GROUPS
) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser(topics).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feira").setLevel(logging.INFO)
    try:
        _run_command(build_session(), **options)
    except Exception:
        log.exception("%s failed.", options["function"].__name__)
        return 1
    return 0


def _run_command(
    spark: SparkSession,
    function: Callable[..., DataFrame],
    show: int,
    to_csv: str | None,
    to_parquet: str | None,
    **kwargs: object,
) -> None:
    result_df = function(spark, **kwargs)
    if to_csv:
        write_csv(result_df, to_csv)
    if to_parquet:
        result_df.write.parquet(to_parquet)
    if not (to_csv or to_parquet):
        result_df.show(show, truncate=40)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    is_run_time = parameter.name == "run_time"
    default = (
        datetime.now().replace(microsecond=0) if is_run_time else parameter.default
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"), default=default, **options
    )


def _format_command_overview(topics: CommandGroups) -> str:
    lines = []
    for topic, modules in topics.items():
        lines.append(f"\n{topic}:")
        for name, function in discover_entry_points(*modules):
            lines.append(f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}")
    return "\n".join(lines)
