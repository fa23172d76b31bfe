"""Near-duplicate vectors by an inverted multi-index.

Two vectors are linked when their cosine is 0.95 or more.

1. Equal vectors form one class, so copies cost nothing further.
2. Vectors are cut in halves, each with a codebook of its own. The pairs of codes form
   a grid of cells, and each vector lies in one (Babenko and Lempitsky, "The Inverted
   Multi-Index").
3. From its own cell a vector visits others in the order of the summed squared distances
   of their codes, until the cells seen hold ``TARGET_RECALL`` of all vectors at exactly
   the least cosine. How far that is, is measured on simulated neighbours of a sample.
4. In each cell the residents are compared with the visitors, exactly and in double
   precision. Cells with many rows are cut into tiles of bounded size; a tile returns a
   count for each vector and one link for each member of a group, never its pairs.

Every vector is indexed, those of each length by an index of their own. Only the codebooks and the reach are fitted on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import component_ids
from turnstile.sources.workspace import intermediate_scope, materialize

LEAST_COSINE = 0.95
TARGET_RECALL = 0.99
#: The most vectors that codebooks are fitted on.
SAMPLE_VECTORS = 10_000
#: Vectors that a cell holds on average, and rows of either side of a tile.
CELL_VECTORS = 1000
TILE_ROWS = 2048
MOST_CODES = 256


def _fit_codes(half: np.ndarray, codes: int, seed: int) -> np.ndarray:
    """Centres of ``codes`` clusters, by Lloyd's iterations."""
    centres = half[np.random.default_rng(seed).choice(len(half), codes, replace=False)]
    for _ in range(12):
        nearest = _distances(half, centres).argmin(1)
        for k in range(codes):
            if (nearest == k).any():
                centres[k] = half[nearest == k].mean(0)
    return centres


def _distances(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((half**2).sum(1)[:, None] - 2 * half @ centres.T + (centres**2).sum(1), 0)


class MultiIndex:
    """Two codebooks and how far to visit beyond a vector's own cell."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float) -> None:
        self.cut = sample.shape[1] // 2
        self.books = [_fit_codes(half, codes, seed) for seed, half in enumerate((sample[:, : self.cut], sample[:, self.cut :]))]
        step = np.random.default_rng(2).normal(size=sample.shape)
        step -= (step * sample).sum(1, keepdims=True) * sample
        step /= np.maximum(np.linalg.norm(step, axis=1, keepdims=True), 1e-300)
        near = cosine * sample + np.sqrt(1 - cosine**2) * step
        excess = self.excess(sample)
        own = [d.argmin(1) for d in self.distances(near)]
        rows = np.arange(len(sample))
        self.reach = float(np.quantile(excess[0][rows, own[0]] + excess[1][rows, own[1]], recall))

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_distances(half, book) for half, book in zip((vectors[:, : self.cut], vectors[:, self.cut :]), self.books, strict=True)]

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """How much further than the nearest code each code is, squared."""
        return [d - d.min(1, keepdims=True) for d in self.distances(vectors)]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The own cell of each vector, and the cells to visit, own and higher ones, nearest first."""
        first, second = self.excess(vectors)
        own = first.argmin(1) * second.shape[1] + second.argmin(1)
        cells = []
        for a, b, cell in zip(first, second, own, strict=True):
            x, y = np.flatnonzero(a <= self.reach), np.flatnonzero(b <= self.reach)
            total = a[x][:, None] + b[y]
            seen = (x[:, None] * len(b) + y)[total <= self.reach]
            order = total[total <= self.reach].argsort(kind="stable")
            # A pair is compared in the higher of its two cells, so once.
            cells.append(seen[order][seen[order] >= cell])
        return own, cells


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(index: MultiIndex):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, cells = index.visits(_unit(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own), pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cell", "visits"]
                )

    return locate


def _compare(cosine: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        sides = [tile[tile["resident"]], tile[~tile["resident"]]]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        a, b = (_unit(pa.array(side["embedding"])) for side in sides)
        ids, copies, cells = ([side[c].to_numpy() for side in sides] for c in ("id", "copies", "cell"))
        linked = a @ b.T >= cosine
        # Visitors of the same cell meet twice; only the lower id counts.
        linked &= (cells[1] < cells[0][0]) | (ids[1] < ids[0][:, None])
        names = np.concatenate(ids)
        links = np.concatenate([linked @ copies[1], copies[0] @ linked])
        high, low = np.nonzero(linked)
        low = low + len(ids[0])
        order = np.unique(names, return_inverse=True)[1]
        root = order.copy()
        while True:  # the smallest id among those linked, passed on until nothing changes
            least = root.copy()
            np.minimum.at(least, high, root[low])
            np.minimum.at(least, low, root[high])
            # Both rows of an id that is resident and visitor belong together.
            shared = np.full(order.max() + 1, len(names))
            np.minimum.at(shared, order, least)
            least = shared[order]
            if (least == root).all():
                break
            root = least
        found = links > 0
        return pd.DataFrame({"id": names[found], "links": links[found], "root": np.unique(names)[root[found]]})

    return compare


def _links(classes: DataFrame, distinct: int, cosine: float, recall: float) -> DataFrame:
    """``id``, ``links`` and ``root`` of the linked among ``distinct`` different vectors of one length."""
    sample = classes.orderBy(F.xxhash64("id"), "id").select("embedding").limit(SAMPLE_VECTORS).toPandas()
    codes = int(np.clip(np.sqrt(distinct / CELL_VECTORS), 1, min(MOST_CODES, len(sample))))
    index = MultiIndex(_unit(pa.array(sample["embedding"])), codes, cosine, recall)
    kind = classes.schema["embedding"].dataType.simpleString()
    located = materialize(
        classes.repartition("id").mapInArrow(
            _index(index), f"embedding {kind}, id long, copies long, cell long, visits array<long>"
        ), "located-vectors",
    )
    guests = located.select("embedding", "id", "copies", "cell", F.explode("visits").alias("at"))
    # How many tiles each cell needs on either side: one row for each cell of the grid.
    needed = (
        located.select(F.col("cell").alias("at"), F.lit(1).alias("r"), F.lit(0).alias("g"))
        .unionAll(guests.select("at", F.lit(0), F.lit(1))).groupBy("at").agg(F.sum("r").alias("r"), F.sum("g").alias("g"))
        .where("r > 0")
        .select("at", *[F.ceil(F.col(c) / (TILE_ROWS // 2)).cast("int").alias(c) for c in ("r", "g")])
    )
    own, every = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int")), lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    row = ["embedding", "id", "copies", "cell", "at"]
    tiles = (
        located.withColumn("at", F.col("cell")).join(needed, "at")
        .select(*row, F.lit(True).alias("resident"), own("r").alias("x"), every("g").alias("y"))
        .unionAll(guests.join(needed, "at").select(*row, F.lit(False), every("r"), own("g")))
        .withColumn("x", F.explode("x")).withColumn("y", F.explode("y"))
    )
    return materialize(
        tiles.groupBy("at", "x", "y").applyInPandas(_compare(cosine), "id long, links long, root long"), "vector-links"
    )


def near_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """Links and groups of nearly equal vectors.

    Reads ``vec_id`` and ``embedding`` (an array of numbers). Returns one row per row of
    ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to, itself included) and ``kept`` (whether that is
    its own).

    Vectors are compared with those of their own length. Those that are NULL, zero, or
    hold NULL or non-finite parts link with nothing. A row delivered twice is one vector, so
    it has no link to itself. Different vectors under one id add up their links, those between
    them included, and the id belongs to the smallest of their groups. An empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))
    with intermediate_scope(spark):
        valid = vectors.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        classes = materialize(
            valid.groupBy("embedding")
            .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vector-classes",
        )
        widths = classes.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect()
        groups = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).limit(0)
        for width, distinct in widths:
            groups = groups.unionAll(_links(classes.where(F.size("embedding") == width), distinct, cosine, recall))
        counts = groups.groupBy("id").agg(F.sum("links").alias("links"))
        named = (
            classes.join(counts, "id", "left").join(component_ids(groups.select("id", "root")), "id", "left")
            .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
        )
        known = valid.join(named, "embedding").select("vec_id", "n_links", "component_id").distinct().groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
        )
        component = F.coalesce("component_id", "vec_id")
        return materialize(
            vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(known, "vec_id", "left").select(
                "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
            ), "near-vectors", keep=True,
        )
