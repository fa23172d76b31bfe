"""Where jobs keep intermediate and output data.

``spark.checkpoint.dir`` names a shared folder (HDFS, object store) that every
executor can reach; intermediate results and run folders go there. A session
without that setting uses a folder under ``spark.sql.warehouse.dir``, which
executors share as well. Nothing is ever written to a machine's own folders.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    sc.setCheckpointDir(configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any file system Spark can reach."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name, which must be free."""
    fs, old = _fs_path(spark, source)
    new = _fs_path(spark, target)[1]
    if fs.exists(new):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which appears under its name only once it is complete."""
    partial = f"{path}.{uuid.uuid4().hex[:12]}.partial"
    fs, hadoop_path = _fs_path(spark, partial)
    out = fs.create(hadoop_path)
    out.write(bytearray(text, "utf-8"))
    out.close()
    move_new(spark, partial, path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, hadoop_path = _fs_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made in this run."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but in a single job: later
    steps read the written files (in parallel, with column pruning and
    predicate pushdown) instead of recomputing the plan, and a lost executor
    costs a re-read rather than a recomputation. Use it for intermediate
    results that several later steps read. They are packed with zstd, which takes
    about a third less room than Spark's default. With ``keep`` the files outlive the
    innermost ``intermediate_scope``, for the result that a scope leaves behind.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    scopes = _open_scopes()
    if len(scopes) > keep:
        scopes[-1 - keep].append(path)
    return spark.read.schema(df.schema).parquet(path)


_local = threading.local()


def _open_scopes() -> list[list[str]]:
    if not hasattr(_local, "scopes"):
        _local.scopes = []
    return _local.scopes


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """Remove, on leaving, the folders ``materialize`` wrote inside the scope.

    Use it around work whose results are written out and read back from
    their own folders, so nothing returned still reads the intermediates.
    Only folders created by this process inside the scope are removed.
    """
    scopes = _open_scopes()
    scopes.append([])
    try:
        yield
    finally:
        made = scopes.pop()
        for path in made:
            remove_made(spark, path)
