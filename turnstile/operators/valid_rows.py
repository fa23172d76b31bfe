"""Which rows a table would take if they were inserted one at a time, in id order.

A refused row holds no e-mail and no seat, and nothing can refer to it. So the tables
are judged in the order of their references, each against the accepted rows of the others.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.quality import FOREIGN_KEYS, UNIQUE_EMAIL_TABLES, TableSource, row_rules
from turnstile.sources.workspace import materialize

#: Tables after all those that they refer to.
INSERT_ORDER = (
    "branches", "plans", "payment_methods", "classes", "members", "staff", "memberships", "slots", "bookings", "payments", "machines",
)
#: The rules on single rows, in the order in which the first broken one gives the reason.
FIRST_RULES = ("max_length", "not_null", "positive", "period_order")
UNIQUE = {name: ("unique_email", ["email"]) for name in UNIQUE_EMAIL_TABLES} | {"bookings": ("unique_booking", ["member_id", "slot_id"])}


def judged_rows(rows: DataFrame, table: str, accepted: TableSource) -> DataFrame:
    """Each row of a table once, with the ``reason`` it is refused for: the first rule that it breaks, NULL if none.

    ``accepted`` gives the accepted rows of the tables that this one refers to. A unique
    value belongs to the lowest id that breaks no other rule; later rows with it are refused.

    The rows are dealt out by their last reference only, which is ``member_id`` if they have
    one; copies and repeated bookings of a member are then found in place. For the others the
    different keys are looked up first, and the rows are held against the few unknown ones.
    """
    broken = [F.when(cond, F.lit(rule)) for rule in FIRST_RULES for _, _, cond in row_rules(table, [rule])]
    judged = rows.withColumn("_first", F.coalesce(*broken, F.lit(None).cast("string")))
    dangling = F.lit(False)
    references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]
    references.sort(key=lambda reference: reference[0] == "member_id")
    for column, parent in references[:-1]:
        keys = rows.where(F.col(column).isNotNull()).select(column).distinct()
        unknown = materialize(keys.join(accepted(parent).select(F.col("id").alias(column)), column, "left_anti"), f"unknown-{column}")
        judged = judged.join(unknown.withColumn(f"_unknown_{column}", F.lit(True)), column, "left")
        dangling = dangling | F.col(f"_unknown_{column}").isNotNull()
    for column, parent in references[-1:]:
        known = accepted(parent).select(F.col("id").alias(column)).distinct().withColumn(f"_known_{column}", F.lit(True))
        judged = judged.join(known.hint("shuffle_hash"), column, "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(f"_known_{column}").isNull())
    judged = judged.select(*rows.columns, "_first", F.when(dangling, F.lit("foreign_keys")).alias("_dangling")).distinct()
    reason = F.coalesce("_first", "_dangling")
    if table in UNIQUE:
        rule, keys = UNIQUE[table]
        holder = F.min(F.when(reason.isNull(), F.col("id"))).over(Window.partitionBy(*keys))
        later = reduce(and_, [F.col(key).isNotNull() for key in keys], F.col("id") > F.col("_holder"))
        judged = judged.withColumn("_holder", holder)
        reason = F.coalesce("_first", F.when(later, F.lit(rule)), "_dangling")
    return judged.select(*rows.columns, reason.alias("reason"))
