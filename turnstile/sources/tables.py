"""Reading and writing the gym tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads always apply the declared schema so a file with other types fails the
job instead of silently changing the data.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources.schema import SCHEMAS
from turnstile.sources.workspace import path_exists

#: One folder of tables, or several of which the first that holds a table provides it.
Folders = str | Sequence[str]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, every stored row kept."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def require_columns(spark: SparkSession, folder: str, name: str) -> None:
    """Fail if a table's file lacks a declared column, which Spark would read as NULLs."""
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(table_path(folder, name)).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing))}")


def once_per_key(df: DataFrame) -> DataFrame:
    """One row per key for tables whose repeated keys are redelivered copies.

    Copies are identical, so a DISTINCT over the columns keeps exactly one row
    per key. Unlike a keep-one-row-per-key step, a DISTINCT lets filters on any
    column move below it to the Parquet scan, and the shuffle hashes whole
    rows, so it is even however skewed a single column is.
    """
    return df.distinct()


class Tables:
    """Lazy access to stored tables: ``Tables(spark, folder).bookings``.

    Given several folders, a table comes from the first that holds it, so a job can run on
    the tables that earlier jobs changed and the inputs for the rest.
    """

    def __init__(self, spark: SparkSession, folder: Folders):
        self.spark = spark
        self.folders = [folder] if isinstance(folder, str) else list(folder)
        self._cache: dict[str, DataFrame] = {}

    def folder_of(self, name: str) -> str:
        """The folder that provides a table."""
        changed = (f for f in self.folders[:-1] if path_exists(self.spark, table_path(f, name)))
        return next(changed, self.folders[-1])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder_of(name), name)
        return self._cache[name]

    def once(self, name: str) -> DataFrame:
        """The table with one row per key (drops redelivered copies)."""
        return once_per_key(getattr(self, name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write a table as ``<folder>/<name>.parquet``, packed with zstd, and return the path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path, compression="zstd")
    return path
