"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context
from threading import RLock

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from feira.functions import quoted
from feira.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_databases: dict[str, str] = {}
_cleanup_stack = ExitStack()
_lock = RLock()
_scoped_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "temporary", default=None
)


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch folder."""
    return files.join(_get_run_folder(spark), unique_name(label))


def copy_folder(spark: SparkSession, label: str) -> str:
    """Return a new path that the enclosing :func:`temporary_copies` block, if any, cleans up."""
    path = new_folder(spark, label)
    stack = _scoped_cleanup_stack.get()
    if stack is not None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        stack.callback(fs.delete, hadoop_path, True)
    return path


def new_database(spark: SparkSession) -> str:
    """Create an empty, uniquely named scratch database and return its name."""
    name = unique_name("feira")
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quoted(new_folder(spark, 'database'))}"
    )
    _cleanup_stack.callback(_drop_database, spark, name)
    return name


def new_table_name(spark: SparkSession) -> str:
    """Return a unique name for an external table whose catalog entry is dropped after the run."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_databases:
            _run_databases[app_id] = new_database(spark)
        return f"{_run_databases[app_id]}.{unique_name('table')}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer an
    accurate size. Unlike cached blocks, the copy survives executor loss.
    """
    return _write_copy(rows, copy_folder(rows.sparkSession, label))


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete the copies that :func:`materialize` wrote inside the block."""
    with ExitStack() as stack:
        stack.callback(_scoped_cleanup_stack.reset, _scoped_cleanup_stack.set(stack))
        yield


def materialize_and_clean_up(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate copies it created."""
    outer_context = copy_context()
    with temporary_copies():
        rows = build_fn()
        return _write_copy(
            rows, outer_context.run(copy_folder, rows.sparkSession, label)
        )


@atexit.register
def release() -> None:
    """Delete this process's scratch folders and databases. They must no longer be in use."""
    with _lock, suppress(Py4JError, ConnectionError):
        _run_folders.clear()
        _run_databases.clear()
        _cleanup_stack.close()


def _write_copy(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=files.choose_codec(rows))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return "file://" + tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    with _lock:
        if root not in _run_folders:
            _run_folders[root] = files.join(root, unique_name("feira"))
            fs, hadoop_path = files.resolve_hadoop_path(spark, _run_folders[root])
            _cleanup_stack.callback(fs.delete, hadoop_path, True)
        return _run_folders[root]


def _drop_database(spark: SparkSession, name: str) -> None:
    """Drop a scratch database, unless the session has stopped and its catalog is unavailable.

    All of its tables are external, so their files are kept.
    """
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
