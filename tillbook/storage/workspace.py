"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``.

What is written there outlives any executor, so a lost executor costs only its running tasks.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_at_exit = ExitStack()
atexit.register(_at_exit.close)
_at_end_of_scope: ContextVar[ExitStack] = ContextVar(
    "at_end_of_scope", default=_at_exit
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillbook-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and, unlike caching, gives downstream steps column pruning and
    accurate sizes for planning broadcast joins. Filters on ``partition_by`` get partition pruning.
    The files are deleted when the enclosing ``scratch_scope`` exits, or otherwise at process exit.
    """
    scratch = _ScratchFolder(rows.sparkSession, purpose)
    rows.write.parquet(scratch.path, mode="errorifexists", partitionBy=partition_by)
    _at_end_of_scope.get().callback(scratch.remove)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch.path)


def materialize_durable(rows: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Materialize ``rows`` to files that outlive the run, and return the DataFrame and its path."""
    path = new_folder_path(rows.sparkSession, purpose)
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block.

    Use for work that writes its result to a table and may repeat indefinitely, like micro-batches.
    """
    with ExitStack() as scope:
        scope.callback(_at_end_of_scope.reset, _at_end_of_scope.set(scope))
        yield


class _ScratchFolder(Folder):
    """A directory that generates its own unique path. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_folder_path(spark, purpose))

    def remove(self) -> None:
        # Cleanup errors, e.g. after JVM shutdown, must not fail work that has already completed.
        with suppress(Py4JError, ConnectionError):
            self._fs.delete(self._path, True)
