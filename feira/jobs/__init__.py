"""Jobs that write tables: full-load phases, incremental loads, views and exports.

An entry point takes ``spark``, an input directory and a ``target_dir`` to write to. Without a
target it does a trial run that writes to the run's scratch directory. Every job is idempotent and
can be rerun after an interruption without creating duplicates.
"""

from datetime import datetime

# Jobs never read the system clock, so runs are reproducible, including their timestamps. The CLI
# passes the current time; this default applies when no run time is given.
DEFAULT_RUN_TIME = datetime(2019, 6, 1)


class LoadError(RuntimeError):
    """Raised when a table does not match the loaded data or violates referential integrity."""


def validate_row_count(table: str, expected: int, actual: int) -> None:
    if actual != expected:
        raise LoadError(f"{table} should hold {expected} rows but holds {actual}.")
