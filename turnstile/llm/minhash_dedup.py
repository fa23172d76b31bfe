"""Near-duplicate documents by DartMinHash signatures and an exact comparison.

A text counts as the multiset of its runs of five words, and two texts are near
duplicates when the weighted Jaccard similarity of these multisets is 0.8 or more.

1. Texts that are equal form one class, represented by its smallest id.
2. Darts are thrown into the plane above each run: one unit of width for every
   occurrence and a rank axis upwards. Where they land depends only on the run,
   so texts share the darts of what they share. A text keeps the darts up to a
   rank that leaves it a fixed expected number, and for each coordinate of its
   signature the lowest. The cost is the number of darts, not runs times
   coordinates (Christiani, "DartMinHash: Fast Sketching for Weighted Sets").
3. Bands of coordinates are hashed. Texts that share a band meet in a bucket;
   buckets with equal members are compared once.
4. In each bucket the texts themselves are compared, exactly. A text is compared
   with others until it is linked to each group among them, and no pair of a
   group is emitted. Larger buckets are dealt over several tasks, which share
   ``ANCHORS`` of the texts so that groups join across them. The texts that then
   still lie outside the bucket's largest group are compared with all its texts,
   block by block, so that no task has to hold a whole bucket and no link is lost.
5. Links are contracted to groups, named by their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import component_ids
from turnstile.llm.rare_keys import may_match, without_keys
from turnstile.llm.texts import mix, separated_by, slices, text_of, word_hashes
from turnstile.sources.workspace import intermediate_scope, materialize

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_SIZE = 6
DARTS_PER_COORDINATE = 10
#: The texts, and runs of words, that one task compares with each other.
BUCKET_ROWS = 2000
BUCKET_RUNS = 8_000_000
ANCHORS = 200

_SPACES = separated_by(b" \t\n\r\x0b\x0c")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _STEP * np.arange(1, 2 * 64, 2, dtype=np.uint64)  # one odd factor for each word of a run
_UNIT = 2.0**-53


def _poisson_steps() -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... darts where one is expected."""
    chances = np.exp(-1.0) / np.cumprod(np.concatenate([[1.0], np.arange(1.0, 18.0)]))
    return np.cumsum(chances)


_POISSON = _poisson_steps()


def weighted_runs(data: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text and the text's index, sorted within each text.

    The second, third, ... occurrence of a run in a text gets a hash of its own,
    so that set operations on hashes are multiset operations on runs. A text
    with fewer words than ``width`` is one run.
    """
    words, starts, _ = word_hashes(data, offsets, _SPACES)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = text_of(starts, offsets)
    total = np.zeros(len(words), np.uint64)
    whole = np.zeros(len(words), bool)
    for k in range(width):
        end = len(words) - k
        if end <= 0:
            break
        same = owner[k:] == owner[:end]
        total[:end] += np.where(same, words[k:], np.uint64(k)) * _PLACES[k]
        if k == width - 1:
            whole[:end] = same
    whole[0] = True
    whole[1:] |= owner[1:] != owner[:-1]
    # 20 bits for the text within the slice, 44 for the run: one sort orders both.
    keys = np.sort((owner[whole].astype(np.uint64) << np.uint64(44)) | (mix(total[whole]) >> np.uint64(20)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    place = np.arange(len(keys))
    occurrence = place - np.maximum.accumulate(np.where(fresh, place, 0))
    owner = (keys >> np.uint64(44)).astype(np.int64)
    runs = mix((keys & np.uint64((1 << 44) - 1)) + occurrence.astype(np.uint64) * _STEP)
    return runs, owner


def signatures(runs: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """``texts`` rows of ``size`` ranks, infinite where no dart fell."""
    lowest = np.full(texts * size, np.inf)
    if not len(runs):
        return lowest.reshape(texts, size)
    weight = np.bincount(owner, minlength=texts)
    reach = DARTS_PER_COORDINATE * size / np.maximum(weight, 1)
    cells = np.ceil(reach).astype(np.int64)[owner]
    run = np.repeat(np.arange(len(runs)), cells)
    cell = np.arange(len(run)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(runs[run] + (cell.astype(np.uint64) + np.uint64(1)) * _STEP)
    darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * _UNIT, side="right")
    hit = np.repeat(np.arange(len(run)), darts)
    number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(seed[hit] ^ ((number.astype(np.uint64) + np.uint64(1)) * _STEP))
    rank = cell[hit] + (dart >> np.uint64(11)) * _UNIT
    of = owner[run[hit]]
    near = rank <= reach[of]
    coordinate = ((mix(dart[near]) >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
    np.minimum.at(lowest, of[near] * size + coordinate.astype(np.int64), rank[near])
    return lowest.reshape(texts, size)


def band_keys(ranks: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each text and band, and whether every coordinate of the band has a dart."""
    parts = ranks.reshape(len(ranks), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys ^ np.ascontiguousarray(parts[:, :, k]).view(np.uint64))
    return keys.view(np.int64), np.isfinite(parts).all(axis=2)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, until, data, offsets in slices(batch.column("text")):
            runs, owner = weighted_runs(data, offsets)
            keys, full = band_keys(signatures(runs, owner, until - at, BANDS * BAND_SIZE), BANDS)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                pa.array(keys.ravel(), mask=~full.ravel()),
            )
            size = pa.array(np.bincount(owner, minlength=until - at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at:until], batch.column("copy")[at:until], size, bands],
                ["doc_id", "copy", "size", "bands"],
            )


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts, given their sorted runs."""
    if len(a) > len(b):
        a, b = b, a
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[place] == a).sum())
    return shared / (len(a) + len(b) - shared)


class _Star:
    """Texts of one group around a first one, with their distances to it."""

    def __init__(self, group: int, doc_id: int, runs: np.ndarray) -> None:
        self.group = group
        self.texts = [(0.0, doc_id, runs)]
        self.reach = 0.0


class _Met:
    """The texts that later ones are compared with, and how they group.

    One minus the similarity is a metric. A text can only be near another if their
    distances to a third differ by no more than the distance allowed, so most texts
    of a star are ruled out by one comparison with its centre.
    """

    def __init__(self, least: float) -> None:
        self.least = least
        self.stars: list[_Star] = []

    def near(self, runs: np.ndarray, group: int | None = None) -> dict[int, int]:
        """One similar text of every group but the given one that has any."""
        found: dict[int, int] = {}
        apart = 1 - self.least + 1e-9
        for star in self.stars:
            if star.group == group or star.group in found:
                continue
            centre = star.texts[0][2]
            if 1 - min(len(runs), len(centre)) / max(len(runs), len(centre)) > apart + star.reach:
                continue
            distance = 1 - _likeness(runs, centre)
            if distance > apart + star.reach:
                continue
            for place, doc_id, other in star.texts:
                if abs(distance - place) <= apart and _likeness(runs, other) >= self.least:
                    found[star.group] = doc_id
                    break
        return found

    def put(self, doc_id: int, runs: np.ndarray, group: int) -> None:
        for star in self.stars:
            if star.group == group:
                distance = 1 - _likeness(runs, star.texts[0][2])
                if distance <= 2 * (1 - self.least):
                    star.texts.append((distance, doc_id, runs))
                    star.reach = max(star.reach, distance)
                    return
        self.stars.append(_Star(group, doc_id, runs))

    def link(self, doc_id: int, runs: np.ndarray) -> dict[int, int]:
        """Add a text and join the groups that it is near to."""
        found = self.near(runs)
        group = min(found, default=doc_id)
        if len(found) > 1:
            for star in self.stars:
                if star.group in found:
                    star.group = group
        self.put(doc_id, runs, group)
        return found


def _compare(least: float):
    """Links among the texts of each tile.

    Texts without a ``known`` group are compared with each other. Of the others,
    residents come first and are compared with each visitor of another group.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, met = None, _Met(least)
        for batch in batches:
            ids, known, resident = (batch.column(c).to_pylist() for c in ("id", "known", "resident"))
            tiles = list(zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "block")), strict=True))
            highs, lows = [], []
            for at, until, data, offsets in slices(batch.column("text")):
                runs, owner = weighted_runs(data, offsets)
                runs = runs[np.lexsort((runs, owner))]
                edges = np.searchsorted(owner, np.arange(until - at + 1))
                for k in range(at, until):
                    if tiles[k] != now:
                        now, met = tiles[k], _Met(least)
                    own = runs[edges[k - at] : edges[k - at + 1]].copy()
                    if known[k] is None:
                        linked = met.link(ids[k], own)
                    elif resident[k]:
                        met.put(ids[k], own, known[k])
                        continue
                    else:
                        linked = met.near(own, known[k])
                    highs += [ids[k]] * len(linked)
                    lows += linked.values()
            yield pa.RecordBatch.from_arrays([pa.array(highs, pa.int64()), pa.array(lows, pa.int64())], ["a", "b"])

    return compare


def _links(tiles: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts that meet in each tile; ``(a, b)`` are linked."""
    tile = ["bucket", "part", "block"]
    return (
        tiles.join(may_match(texts, ["id"], tiles), "id").repartition(*tile).sortWithinPartitions(*tile, F.desc("resident"), "place", "id")
        .select("id", *tile, "known", "resident", "text").mapInArrow(_compare(similarity), "a long, b long")
    )


def _tasks(texts: Column, runs: Column) -> Column:
    """How many tasks share texts of this number and total length."""
    return F.ceil(F.greatest(texts / BUCKET_ROWS, runs / BUCKET_RUNS)).cast("int")


def _outside_main_group(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles that hold the texts outside each bucket's largest group against all its texts."""
    placed = materialize(
        met.join(groups, "id", "left").select(
            "id", "bucket", "parts", "size", "place", "deal", F.coalesce("component_id", "id").alias("known")
        ), "grouped-buckets",
    )
    main = placed.groupBy("bucket", "known").agg(F.count("id").alias("texts")).groupBy("bucket").agg(
        F.max_by("known", F.struct("texts", "known")).alias("main")
    )
    others = placed.join(main, "bucket").where("known <> main")
    needed = others.groupBy("bucket").agg(_tasks(F.count("id"), F.sum("size")).alias("blocks"))
    own = lambda n: F.pmod("deal", F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = ["id", "bucket", "known", "place"]
    return (
        others.join(needed, "bucket").select(*row, every("parts").alias("part"), own("blocks").alias("block"), F.lit(True).alias("resident"))
        .unionByName(placed.join(needed, "bucket").select(
            *row, own("parts").alias("part"), every("blocks").alias("block"), F.lit(False).alias("resident")))
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of equal and nearly equal texts.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``copy_of`` (the smallest id with
    exactly this text), ``component_id`` (the smallest id of the near-duplicate
    group, its own if there is none) and ``kept`` (whether it is that smallest id).

    A NULL text is an empty one; empty texts are copies of each other and resemble
    nothing else. Rows repeated under one id are one document and get equal results.
    A row without an id links with nothing and is kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    with intermediate_scope(spark):
        signed = materialize(
            source.withColumn("copy", F.unhex(F.md5("text")))
            .mapInArrow(_sign, "doc_id long, copy binary, size long, bands array<long>"), "signatures",
        )
        known = signed.where("doc_id is not null")
        classes = known.groupBy("copy").agg(F.min("doc_id").alias("copy_of"))
        firsts = known.join(classes.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
        banded = firsts.select(F.col("doc_id").alias("id"), "size", F.explode("bands").alias("bucket")).where(
            "bucket is not null"
        )
        shared = (
            banded.groupBy("bucket").agg(
                F.count("id").alias("texts"), F.sum("size").alias("runs"), F.bit_xor(F.xxhash64("id")).alias("members"),
                F.min("id").alias("least"),
            ).where("texts > 1")
            .groupBy("texts", "runs", "members", "least").agg(F.min("bucket").alias("bucket"))
            .select("bucket", "texts", _tasks(F.col("texts"), F.col("runs")).alias("parts"))
        )
        order = F.xxhash64("id", "bucket")
        met = materialize(
            banded.join(shared, "bucket").select(
                "id", "bucket", "size", "texts", "parts", F.shiftright(order, 31).alias("deal"),
                (F.pmod(order, F.lit(1 << 30)) / (1 << 30)).alias("place"),
            ), "buckets",
        )
        anchor = F.col("place") * F.greatest(F.col("texts"), F.col("parts") * ANCHORS) < ANCHORS
        dealt = met.select(
            "id", "bucket", "place", F.lit(0).alias("block"), F.lit(None).cast("long").alias("known"), F.lit(False).alias("resident"),
            F.explode(
                F.when(anchor, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod("deal", F.col("parts")).cast("int")))
            ).alias("part"),
        )
        texts = source.withColumnRenamed("doc_id", "id")
        groups = component_ids(_links(dealt, texts, similarity))
        split = met.where("parts > 1")
        if not split.isEmpty():
            further = _links(_outside_main_group(split, groups), texts, similarity)
            groups = component_ids(groups.toDF("a", "b").unionAll(further))
        named = classes.join(groups.withColumnRenamed("id", "copy_of"), "copy_of", "left").select(
            "copy", "copy_of", F.coalesce("component_id", "copy_of").alias("component_id")
        )
        return materialize(
            signed.select("doc_id", "copy").join(named, "copy", "left").select(
                "doc_id",
                F.when(F.col("doc_id").isNotNull(), F.col("copy_of")).alias("copy_of"),
                F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
            ), "near-duplicates", keep=True,
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the smallest id."""
    extra = near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id")
    return without_keys(docs, "doc_id", extra)
