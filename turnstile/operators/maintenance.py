"""Maintenance scheduling driven by class popularity.

Every admitted booking of a class that has reached ``threshold`` bookings
(stored ones plus admitted ones up to and including this booking) "fires":
it sends one active machine at the slot's branch to maintenance. Firings are
numbered per branch in request order, and the k-th firing of a branch takes
the active machine with the k-th lowest id there; when none is left, the
firing is still reported, without a machine.

Set form: a running count per class gives each admitted booking its class
total, a running count per branch numbers the firings, a running count per
branch ranks the active machines, and one equi-join on (branch, number)
hands out the machines. All three counts use ``count_before``, so a class or
branch holding a large share of the bookings is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.messages import maintenance_notice
from turnstile.operators.admission import REQUEST_ORDER
from turnstile.operators.ordering import count_before
from turnstile.sources.schema import STATE_ACTIVE

THRESHOLD = 10


def _slot_classes(slots: DataFrame, classes: DataFrame) -> DataFrame:
    known = classes.select(F.col("id").alias("class_id"))
    return slots.select(F.col("id").alias("slot_id"), "class_id", "branch_id").join(
        known, "class_id", "left_semi"
    )


def class_totals(stored: DataFrame, slots: DataFrame, classes: DataFrame) -> DataFrame:
    """``class_id, stored_bookings``: stored bookings per known class.

    Bookings are first reduced to one row per slot, so a hot slot costs no more
    than any other before the join.
    """
    per_slot = stored.where(F.col("slot_id").isNotNull()).groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_slot.join(_slot_classes(slots, classes), "slot_id")
        .groupBy("class_id")
        .agg(F.sum("_n").cast("long").alias("stored_bookings"))
    )


def active_machine_ranks(machines: DataFrame, partitions: int | None = None) -> DataFrame:
    """``branch_id, position, machine_id``: active machines numbered by id within their branch."""
    active = machines.where(
        (F.col("state_id") == STATE_ACTIVE) & F.col("branch_id").isNotNull()
    ).select(F.col("id").alias("machine_id"), "branch_id")
    ranked = count_before(active, ["branch_id"], ["machine_id"], name="_before", partitions=partitions)
    return ranked.select("branch_id", (F.col("_before") + 1).alias("position"), "machine_id")


def firings(
    stored: DataFrame,
    admitted: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    threshold: int = THRESHOLD,
    per_statement: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Admitted bookings that fire the rule, numbered within their branch.

    Returns ``booking_id, class_id, class_bookings, branch_id, position`` plus
    the request order columns. With ``per_statement`` every booking of a batch
    sees the class total after the whole batch, as row triggers of one
    multi-row insert do.
    """
    return firings_against(
        class_totals(stored, slots, classes), admitted, slots, classes, threshold, per_statement, partitions
    )


def firings_against(
    totals: DataFrame,
    admitted: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    threshold: int = THRESHOLD,
    per_statement: bool = False,
    partitions: int | None = None,
    order: Sequence[str] = REQUEST_ORDER,
    cancelled: DataFrame | None = None,
) -> DataFrame:
    """``firings`` given the bookings already counted per class
    (``class_id, stored_bookings``) instead of the stored bookings.

    ``order`` names the columns that the bookings are counted by. From their place in it on,
    ``cancelled`` bookings (``id, slot_id`` and these columns) count no longer."""
    columns = dict.fromkeys(("id", "slot_id", *order))
    booked = admitted.select(*columns, F.lit(1).alias("_change"))
    if cancelled is not None:
        booked = booked.unionByName(cancelled.select(*columns, F.lit(-1).alias("_change")))
    booked = booked.join(_slot_classes(slots, classes), "slot_id")
    booked = booked.join(totals.select("class_id", "stored_bookings"), "class_id", "left").withColumn(
        "stored_bookings", F.coalesce("stored_bookings", F.lit(0))
    )
    if per_statement:
        batch = booked.groupBy("class_id").agg(F.count(F.lit(1)).alias("_batch"))
        counted = booked.join(batch, "class_id").withColumn(
            "class_bookings", F.col("stored_bookings") + F.col("_batch")
        )
    else:
        counted = count_before(
            booked, ["class_id"], order, weight=F.col("_change"), name="_earlier", partitions=partitions
        ).where("_change > 0")
        counted = counted.withColumn(
            "class_bookings", F.col("stored_bookings") + F.col("_earlier") + 1
        )
    fired = counted.where(F.col("class_bookings") >= threshold)
    numbered = count_before(fired, ["branch_id"], order, name="_before", partitions=partitions)
    return numbered.select(
        F.col("id").alias("booking_id"),
        "class_id",
        F.col("class_bookings").cast("long").alias("class_bookings"),
        "branch_id",
        (F.col("_before") + 1).alias("position"),
        *order,
    )


def allocate_machines(fired: DataFrame, ranks: DataFrame) -> DataFrame:
    """The k-th firing of a branch takes the machine ranked k there (NULL when none)."""
    return fired.join(ranks, ["branch_id", "position"], "left").select(
        "booking_id", "class_id", "class_bookings", "branch_id", "machine_id"
    )


def schedule_maintenance(
    stored: DataFrame,
    admitted: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    machines: DataFrame,
    threshold: int = THRESHOLD,
    per_statement: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per firing: ``booking_id, class_id, class_bookings, branch_id, machine_id``."""
    return schedule_against(
        class_totals(stored, slots, classes), admitted, slots, classes, machines, threshold, per_statement, partitions
    )


def schedule_against(
    totals: DataFrame,
    admitted: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    machines: DataFrame,
    threshold: int = THRESHOLD,
    per_statement: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``schedule_maintenance`` given bookings already counted per class."""
    fired = firings_against(totals, admitted, slots, classes, threshold, per_statement, partitions)
    return allocate_machines(fired, active_machine_ranks(machines, partitions))


def with_notices(events: DataFrame, classes: DataFrame) -> DataFrame:
    """The firings with ``notice``, the text that tells the branch which class wore its machines."""
    names = classes.groupBy(F.col("id").alias("class_id")).agg(F.min("name").alias("_name"))
    notice = maintenance_notice(F.col("_name"), F.col("class_bookings"), F.col("branch_id"))
    return events.join(names, "class_id", "left").select(*events.columns, notice.alias("notice"))


def maintenance_events_by_branch(events: DataFrame) -> DataFrame:
    """Firings per branch, split by whether a machine was found."""
    return events.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("firings"),
        F.count("machine_id").alias("machines_taken"),
        F.sum(F.when(F.col("machine_id").isNull(), 1).otherwise(0)).cast("long").alias("without_machine"),
    )
