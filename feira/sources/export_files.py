"""Locate the files of the nine source exports in a folder."""

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import SparkSession

from feira.sources import files
from feira.sources.schemas import EXPORTS

log = logging.getLogger(__name__)


def find_export_paths(
    spark: SparkSession,
    csv_dir: str,
    table: str,
    file_names: Mapping[str, str] | None = None,
) -> list[str]:
    """Return the file or folder paths of a table's export.

    ``file_names`` can map a table to a file name or glob relative to ``csv_dir``. Otherwise, files
    are matched by table name, as in ``order_items.csv`` or ``shop_order_items_2.csv``. If several
    match, those that follow the other exports' naming pattern are used, ignoring part numbers.
    This excludes files such as ``order_items_backup.csv``. Any remaining ambiguity raises an error.
    """
    if file_names and table in file_names:
        paths = files.glob_paths(spark, files.join(csv_dir, file_names[table]))
    else:
        paths = [
            files.join(csv_dir, name)
            for name in _select_export_names(files.list_names(spark, csv_dir), table)
        ]
    if not paths:
        raise FileNotFoundError(f"{csv_dir} holds no export of {table}.")
    log.info("Reading %s from %s.", table, ", ".join(paths))
    return paths


def _select_export_names(names: list[str], table: str) -> list[str]:
    candidates = _group_by_affixes(names, table)
    affix_counts = Counter(
        affixes
        for export in EXPORTS
        for affixes in _group_by_affixes(names, export)
        if affixes in candidates
    )
    top_affixes = [
        affixes
        for affixes in candidates
        if affix_counts[affixes] == max(affix_counts.values())
    ]
    if len(top_affixes) > 1:
        ambiguous_names = ", ".join(candidates[affixes][0] for affixes in top_affixes)
        raise ValueError(
            f"Any of {ambiguous_names} could be the export of {table}. Name it in file_names."
        )
    return candidates[top_affixes[0]] if top_affixes else []


def _group_by_affixes(names: list[str], table: str) -> dict[tuple[str, str], list[str]]:
    """Group the file names that contain the table name by their prefix and suffix."""
    pattern = re.compile(rf"(.*?){table.replace('_', '.*')}(.*?)(?:[_.-]\d+)*\.csv")
    names_by_affixes = defaultdict(list)
    for match in filter(None, map(pattern.fullmatch, names)):
        names_by_affixes[match.groups()].append(match.string)
    return names_by_affixes
