"""Tables that a stream changes with every micro-batch.

A ``BatchTable`` lies in a folder in buckets of one column's hash. Each micro-batch adds the
rows that it changed as new files, and then one small manifest that says which files make up
each bucket. So:

- a batch reads only the buckets that hold the keys it asks for;
- readers see the table as of the newest manifest, never a batch half written;
- a micro-batch that is repeated after a failure starts from the manifest of the one before
  and gives the same table again;
- a bucket of more than ``most_parts`` parts is merged into one. What neither the current
  manifest nor the one before refers to is removed, if this run has made it. The files of
  earlier runs are left to the retention policy of the folder.

How rows of one key combine is up to the table: see ``summed``, ``newest`` and ``different``.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.sources.workspace import list_names, read_text, remove_made, write_text

VERSION = "_version"
_PART, _BUCKET = "part", "bucket"
#: The version of what a table holds before the first micro-batch.
START = -1


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """One row per key with the sum of each other column."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in (*keys, VERSION)]
    )


def newest(key: str) -> Callable[[DataFrame], DataFrame]:
    """The row of each key that the latest batch wrote."""

    def merge(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c != VERSION]
        return rows.groupBy(key).agg(F.max_by(F.struct(*columns), VERSION).alias("_row")).select("_row.*")

    return merge


def different(rows: DataFrame) -> DataFrame:
    """Each different row once."""
    return rows.drop(VERSION).distinct()


class BatchTable:
    """A table in ``folder`` with columns ``schema``, in buckets by column ``by``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, by: str, merge: Callable[[DataFrame], DataFrame],
        buckets: int = 16, most_parts: int = 8,
    ) -> None:
        self.spark, self.folder, self.by, self.merge = spark, folder, by, merge
        self.schema, self.buckets, self.most_parts = schema, buckets, most_parts
        declared = spark.createDataFrame([], schema).schema
        self.columns, self.key_type = declared.names, declared[by].dataType
        self.made: dict[str, str] = {}  # files and folders of this run, by name

    def _manifests(self) -> dict[int, str]:
        """The newest manifest of each version."""
        names = sorted(n for n in list_names(self.spark, os.path.join(self.folder, "manifests")) if n.endswith(".json"))
        return {int(name.split(".")[0]) - 1: name for name in names}

    def _parts(self, before: int | None) -> tuple[str | None, dict[str, list[str]]]:
        found = self._manifests()
        versions = [v for v in found if before is None or v < before]
        if not versions:
            return None, {}
        name = found[max(versions)]
        return name, json.loads(read_text(self.spark, os.path.join(self.folder, "manifests", name)))

    def _bucket(self, rows: DataFrame) -> F.Column:
        return F.pmod(F.xxhash64(rows[self.by].cast(self.key_type)), F.lit(self.buckets)).cast("int")

    def _read(self, parts: dict[str, list[str]]) -> DataFrame:
        held: dict[str, list[int]] = {}
        for bucket, names in parts.items():
            for name in names:
                held.setdefault(name, []).append(int(bucket))
        schema = f"{self.schema}, {VERSION} long"
        if not held:
            # Not made from an empty list, which Spark would read in Python tasks.
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
        top = os.path.join(self.folder, "rows")
        found = self.spark.read.schema(f"{schema}, {_PART} string, {_BUCKET} int").option("basePath", top).parquet(
            *(os.path.join(top, f"{_PART}={name}") for name in held)
        )
        # Both columns are names of folders, so others are not read.
        return found.where(reduce(or_, ((F.col(_PART) == name) & F.col(_BUCKET).isin(ks) for name, ks in held.items()))).drop(_PART, _BUCKET)

    def is_new(self) -> bool:
        return not self._manifests()

    def rows(self, before: int | None = None, asked: DataFrame | None = None) -> DataFrame:
        """The merged rows as of the last batch, or as of the last one ``before`` a version.

        With ``asked``, only rows whose ``by`` column has one of its values; no other bucket is
        read. The numbers of the asked buckets are all that reaches the driver.
        """
        parts = self._parts(before)[1]
        if asked is not None and parts:
            numbers = {str(row[0]) for row in asked.select(self._bucket(asked)).distinct().collect()}
            parts = {k: held for k, held in parts.items() if k in numbers}
        found = self._read(parts)
        if asked is not None and parts:
            found = found.join(asked.select(self.by).distinct(), self.by, "left_semi")
        return self.merge(found)

    def _write(self, rows: DataFrame, version: int) -> dict[str, str]:
        """Write rows as a new part; returns the part's name by bucket."""
        part = f"v{version + 1:012d}-{uuid.uuid4().hex[:12]}"
        path = os.path.join(self.folder, "rows", f"{_PART}={part}")
        columns = self.columns
        bucketed = rows.select(*columns, F.lit(version).cast("long").alias(VERSION), self._bucket(rows).alias(_BUCKET))
        # A bucket is shared by as many tasks as there are to spare, so that one large key is no large task.
        pieces = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
        bucketed.repartition(_BUCKET, F.pmod(F.xxhash64(*columns), F.lit(pieces))).write.partitionBy(_BUCKET).parquet(path)
        self.made[part] = path
        return {name.split("=")[1]: part for name in list_names(self.spark, path) if name.startswith(f"{_BUCKET}=")}

    def add(self, rows: DataFrame, version: int) -> None:
        """Make ``rows`` part of the table as of batch ``version``."""
        previous, parts = self._parts(version)
        for bucket, part in self._write(rows, version).items():
            parts[bucket] = [*parts.get(bucket, []), part]
        full = {bucket: held for bucket, held in parts.items() if len(held) > self.most_parts}
        if full:
            merged = self._write(self.merge(self._read(full)), version)
            parts |= {bucket: [merged[bucket]] if bucket in merged else [] for bucket in full}
        name = f"{version + 1:012d}.{uuid.uuid4().hex[:12]}.json"
        path = os.path.join(self.folder, "manifests", name)
        write_text(self.spark, path, json.dumps(parts))
        self.made[name] = path
        self._forget({name, previous}, parts, self._parts(version)[1])

    def _forget(self, manifests: set[str | None], *referred: dict[str, list[str]]) -> None:
        kept = manifests | {part for parts in referred for held in parts.values() for part in held}
        for name in [name for name in self.made if name not in kept]:
            remove_made(self.spark, self.made.pop(name))
