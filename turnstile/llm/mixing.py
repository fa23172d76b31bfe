"""Mixing the sources of a corpus to target weights.

Documents hang on a tree, for example domain, language, source. A token budget is
propagated from the root: the children of a node share its budget by their weights.
A child that has too few tokens, even when repeated for the allowed epochs, gets all
that it has, and its shortage goes to its siblings by their weights. Only what a whole
subtree cannot use returns to its ancestors, whose other children then get it.

Each leaf spends its budget on epochs over its documents: as many full ones as fit,
then the prefix of one more, in an order that the seed and the epoch decide.

Everything is a grouping, join or window. The running token count of a leaf is taken
over hash ranges of its documents first and within one range after, so a source that
holds a third of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.rare_keys import with_matches
from turnstile.llm.texts import free_name
from turnstile.sources.workspace import intermediate_scope, materialize

LEVELS = ("domain", "lang", "source")
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text, the token measure of budgets; 0 if it is NULL or blank."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, " "))).cast("long")


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (the ``levels`` and a ``capacity`` in tokens).

    ``weights`` maps paths such as ``"web"`` or ``"web/en"`` to the weight among their
    siblings; others weigh 1. No node gets more than its capacity.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(len(levels)):
        parent, path = list(levels[:depth]), list(levels[: depth + 1])
        weight = F.lit(1.0)
        if table is not None:
            weight = F.coalesce(table[F.concat_ws("/", *path)].cast("double"), weight)
        siblings = (
            nodes.groupBy(*path).agg(F.sum("capacity").cast("double").alias("_has"), F.first("budget").alias("_all"))
            .withColumn("_weight", weight)
        )
        # From the child with the least to offer for its weight upwards: it is short if
        # its fair share of what is left then exceeds what it has.
        order = Window.partitionBy(*parent or [F.lit(0)]).orderBy(
            F.when(F.col("_weight") > 0, F.col("_has") / F.col("_weight")).otherwise(F.lit(float("inf"))), *path
        )
        before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("_all") - F.coalesce(F.sum("_has").over(before), F.lit(0.0))
        marked = siblings.withColumn("_short", F.col("_has") * F.sum("_weight").over(onwards) <= left * F.col("_weight"))
        together = Window.partitionBy(*parent or [F.lit(0)])
        spent = F.coalesce(F.sum(F.when(F.col("_short"), F.col("_has"))).over(together), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("_short"), F.col("_weight"))).over(together)
        shared = marked.withColumn(
            "_share", F.when(F.col("_short"), F.col("_has")).when(F.col("_weight") > 0, (F.col("_all") - spent) * F.col("_weight") / open_weight)
            .otherwise(F.lit(0.0)),
        )
        nodes = nodes.drop("budget").join(shared.select(*path, F.col("_share").alias("budget")), path)
    return nodes


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float], share: float = 0.5, epochs: int = 4, seed: int = 17,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """How often each document enters a mixture of ``share`` times the corpus's tokens.

    Returns one row per row of ``docs``: ``doc_id``, the ``levels``, ``tokens`` (words),
    ``leaf_tokens`` and ``leaf_budget`` of its leaf, and ``copies`` (0 to ``epochs``).
    A NULL level is a value of its own, written ``(none)``. A text without words costs
    nothing and enters with the rest of its leaf. Rows repeated under one id count as
    often as they occur. An empty table gives no rows.
    """
    levels = list(levels)
    with intermediate_scope(docs.sparkSession):
        sized = materialize(
            docs.select(
                "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in levels],
                word_count(F.col("text")).alias("tokens"),
            ), "sized-documents",
        )
        leaves = materialize(sized.groupBy(*levels).agg(F.sum("tokens").alias("leaf_tokens")), "leaves")
        total = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
        budgets = share_budget(
            leaves.withColumn("capacity", F.col("leaf_tokens") * epochs), levels, weights, total * share
        ).withColumn("whole", F.least(
            F.when(F.col("leaf_tokens") > 0, F.floor(F.col("budget") / F.col("leaf_tokens") + 1e-9)).otherwise(F.lit(1)),
            F.lit(epochs),
        ).cast("long")).select(
            *levels, "leaf_tokens", F.col("budget").alias("leaf_budget"), "whole",
            F.greatest(F.col("budget") - F.col("whole") * F.col("leaf_tokens"), F.lit(0.0)).alias("rest"),
        )
        drawn = sized.join(budgets, levels).withColumn("draw", F.xxhash64(F.lit(seed), "whole", "doc_id")).withColumn(
            "range", F.pmod("draw", F.lit(RANGES))
        )
        ranges = drawn.groupBy(*levels, "range").agg(F.sum("tokens").alias("held"))
        earlier = Window.partitionBy(*levels).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.select(*levels, "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy(*levels, "range").orderBy("draw", "doc_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        spent = F.col("before") + F.sum("tokens").over(within)
        return materialize(
            drawn.join(ranges, [*levels, "range"]).withColumn("spent", spent).select(
                "doc_id", *levels, "tokens", "leaf_tokens", "leaf_budget",
                (F.col("whole") + ((F.col("whole") < epochs) & (F.col("spent") <= F.col("rest"))).cast("long")).alias("copies"),
            ), "mixture", keep=True,
        )


def repeat_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as the ``copies`` of its ``doc_id`` in a mixture say.

    Ids that the mixture lacks, and rows without an id, stay once. Rows repeated under one id
    appear as often as the one with the most copies.
    """
    copies = free_name(docs, "copies")
    changed = mixture.groupBy("doc_id").agg(F.max("copies").alias(copies)).where(F.col(copies) != 1)
    repeated = with_matches(docs, "doc_id", changed).withColumn(copies, F.coalesce(copies, F.lit(1)))
    times = F.array_repeat(F.lit(True), F.col(copies).cast("int"))
    return repeated.withColumn(copies, F.explode(times)).select(*docs.columns)
