"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach that folder, so nothing stored there is lost with an executor.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from versegate.sources import filesystem
from versegate.sources.tables import store

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)
_distribute_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="versegate-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create an empty folder with a unique name.

    ``parent`` defaults to the active ``job_scratch`` folder, or the shared folder if there is none.
    """
    folder = f"{parent or _job_folder.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    filesystem.make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(
    spark: SparkSession,
    purpose: str,
    parent: str | None = None,
    keep_on_error: bool = False,
) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit. The library deletes no other paths."""
    folder = create_scratch_folder(spark, purpose, parent)
    should_delete = not keep_on_error
    try:
        yield folder
        should_delete = True
    finally:
        if should_delete:
            fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def job_scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``scratch_folder`` that ``truncate_lineage`` also writes to within the block.

    All intermediate data is deleted on exit, so write the job's results inside the block.
    """
    with scratch_folder(spark, purpose) as folder:
        token = _job_folder.set(folder)
        try:
            yield folder
        finally:
            _job_folder.reset(token)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, so plans that reuse it do not recompute it.

    Writes a temporary Parquet table inside ``job_scratch``, and a reliable checkpoint otherwise.
    """
    if folder := _job_folder.get():
        return store(rows, f"{folder}/{uuid.uuid4().hex}")
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def distribute_file(spark: SparkSession, path: str, what: str) -> str:
    """Distribute a file of any size to all executors and return its ``SparkFiles`` name.

    Spark identifies these files by name only, and executors added later also fetch them. A copy is
    therefore kept in the shared folder, prefixed with a hash of the file's path, size and mtime.
    """
    filesystem.require_exists(spark, path, what)
    name = f"{filesystem.fingerprint(spark, path)['digest'] % 2**64:x}-{path.rpartition('/')[2]}"
    with _distribute_lock:
        if not any(uri.endswith(f"/{name}") for uri in spark.sparkContext.listFiles):
            staged_path = f"{create_scratch_folder(spark, 'shipped', shared_folder(spark))}/{name}"
            filesystem.copy(spark, path, staged_path)
            spark.sparkContext.addFile(filesystem.qualify_path(spark, staged_path))
    return name
