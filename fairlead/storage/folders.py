"""Helpers for Hadoop-compatible file systems, and checkpoints that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def glob_escape(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, where every task sees the same disk, falls back to a temporary folder,
    which is removed again when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fairlead-")
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def columnar_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so downstream readers benefit from column pruning.

    Iterative self-joins also need this. A regular checkpoint inherits its plan's size estimate,
    and joins multiply the estimates until big-integer arithmetic dominates planning time.
    """
    return materialize_parquet(
        rows, child(create_temp_folder(rows.sparkSession, "columns"), "rows")
    )


def is_checkpoint(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a checkpoint with no further transformations applied."""
    plan = rows._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder, to be deleted when the application exits."""
    folder = child(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute URI, so that equivalent paths compare equal."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Claim and create a folder for tasks to write to directly, and return its absolute URI."""
    fs, path = _get_filesystem_and_path(spark, claim(spark, folder))
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, child(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the folder's ``_SUCCESS`` marker, unless Spark's committer has already done so."""
    fs, path = _get_filesystem_and_path(spark, child(folder, SUCCESS_MARKER))
    fs.createNewFile(path)


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, child(glob_escape(folder), "*", SUCCESS_MARKER)
    )
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def claim(spark: SparkSession, location: str) -> str:
    """Check that an output location is safe to overwrite, mark it as managed, and return it.

    A hidden ownership marker next to each output lets reruns distinguish it from unrelated data.

    Raises:
        FileExistsError: If the location exists and was not written by this library.
    """
    fs, path = _get_filesystem_and_path(spark, location)
    _, marker_path = _get_filesystem_and_path(spark, _ownership_marker_path(location))
    if not fs.exists(marker_path):
        if fs.exists(path):
            raise FileExistsError(
                f"{location} was not written by fairlead and is left as it is"
            )
        fs.createNewFile(marker_path)
    return location


def is_managed_output(spark: SparkSession, location: str) -> bool:
    """Return whether the location contains output written by this library."""
    return exists(spark, _ownership_marker_path(location)) and exists(spark, location)


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write a DataFrame as Parquet, overwriting any earlier attempt, and mark it complete."""
    spark = rows.sparkSession
    rows.write.partitionBy(*partition_by).parquet(
        claim(spark, folder), mode="overwrite"
    )
    mark_complete(spark, folder)


def materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(glob_escape(folder))


class ManagedFolders:
    """Tracks the folders this instance created in the current run, and only ever deletes those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, folder: str) -> None:
        """Create and track a folder. Pre-existing folders are not tracked."""
        fs, path = _get_filesystem_and_path(self._spark, claim(self._spark, folder))
        if not fs.exists(path) and fs.mkdirs(path):
            self._made.add(folder)

    def remove_all_but(self, folders_to_keep: set[str]) -> None:
        """Delete all tracked folders except those in ``folders_to_keep``."""
        for folder in self._made - folders_to_keep:
            for location in (folder, _ownership_marker_path(folder)):
                fs, path = _get_filesystem_and_path(self._spark, location)
                fs.delete(path, True)
        self._made &= folders_to_keep


def _ownership_marker_path(location: str) -> str:
    parent, separator, name = location.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.fairlead"


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
