"""Ordered admission of booking requests against slot capacity.

Requests are handled as if one at a time in ``(booked_at, id)`` order. The
first matching rule decides each outcome:

* ``FULL`` - the slot is known and its stored bookings plus earlier admitted
  requests already reach its capacity;
* ``DUPLICATE`` - member and slot are both set and the pair is already held
  by a stored booking or an earlier admitted request;
* ``UNKNOWN_REFERENCE`` - a set member or slot id matches no row;
* ``ADMITTED`` - otherwise. A request without a slot is admitted; a request
  without a member takes a seat and is never a duplicate.

Set form. Call a request a *candidate* when its slot is known, its
references are valid, and its pair is neither stored nor seen on an earlier
request. Only candidates can take a seat, and while a slot is not full every
candidate is admitted, so a slot is full for a request exactly when its
stored seats plus the candidates of the slot before it reach the capacity.
A repeated pair is admitted at most once: the first request of the pair
either takes the seat (making the later ones duplicates) or finds the slot
full (and then so do the later ones). So the bookings are dealt out by pair
once, which shows what came before each request (``with_earlier``), and one
ordered count per slot, ``count_before``, stays balanced even when one slot
holds a third of all requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_lit
from turnstile.operators.ordering import count_before, sum_in_order
from turnstile.sources.workspace import materialize

ADMITTED = "ADMITTED"
FULL = "FULL"
DUPLICATE = "DUPLICATE"
UNKNOWN_REFERENCE = "UNKNOWN_REFERENCE"

REQUEST_ORDER = ("booked_at", "id")


#: One running sum counts stored bookings and requests: a stored one weighs more than all requests.
_STORED = 1 << 32
#: What ``with_earlier`` adds.
EARLIER = ("held", "asked")


def with_earlier(bookings: DataFrame, stored: Column) -> DataFrame:
    """Each booking once, with what its member has booked of the same slot before.

    ``held`` is the number of ``stored`` bookings of the pair of member and slot before this one, and
    ``asked`` that of its requests. Stored bookings must come first in ``REQUEST_ORDER``. Bookings
    without member or slot are no pair and are dealt out one by one.
    """
    pair = ("member_id", "slot_id")
    both = F.col("member_id").isNotNull() & F.col("slot_id").isNotNull()
    in_order = bookings.repartition(*pair, F.when(~both, F.col("id"))).withColumn(
        "_weight", F.when(stored, _STORED).otherwise(1).cast("long")
    ).sortWithinPartitions(*pair, *REQUEST_ORDER)
    counted = sum_in_order(in_order, pair, "_weight", "_before", copies=(*pair, *REQUEST_ORDER))
    before = F.when(both, F.col("_before")).otherwise(0)
    return counted.select(*bookings.columns, F.shiftright(before, 32).alias("held"), (before % _STORED).alias("asked"))


def split_at_cutoff(bookings: DataFrame, cutoff: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(stored, requests)``: one row per booking id, split by ``booked_at < cutoff``.

    Requests come ``with_earlier``. Both are written once, since admission and maintenance read them
    several times. Redelivered rows would otherwise have to be removed from the whole log each time.
    """
    is_stored = F.col("booked_at") < ts_lit(cutoff)
    log = materialize(with_earlier(bookings.where("booked_at is not null"), is_stored), "bookings-once")
    return log.where(is_stored).drop(*EARLIER), log.where(~is_stored)


def seat_counts(stored: DataFrame) -> DataFrame:
    """``slot_id, stored_seats``: seats already taken per slot (partial aggregation)."""
    return stored.where(F.col("slot_id").isNotNull()).groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("stored_seats")
    )


def held_pairs(stored: DataFrame) -> DataFrame:
    """``member_id, slot_id``: the member and slot pairs already holding a seat."""
    both = F.col("member_id").isNotNull() & F.col("slot_id").isNotNull()
    return stored.where(both).select("member_id", "slot_id").distinct()


def admit(
    stored: DataFrame,
    requests: DataFrame,
    slots: DataFrame,
    members: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """The requests with ``candidate`` and ``outcome``, given what ``split_at_cutoff`` returns."""
    return admit_against(seat_counts(stored), requests, slots, members, partitions)


def admit_against(
    seats: DataFrame,
    requests: DataFrame,
    slots: DataFrame,
    members: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Admission against seat counts (``slot_id, stored_seats``) instead of the stored
    bookings themselves, so a caller that keeps those compact (a stream) never
    re-aggregates its history. ``requests`` come ``with_earlier``."""
    known_members = members.select(F.col("id").alias("member_id"), F.lit(True).alias("_member_known"))
    slot_room = slots.select(F.col("id").alias("slot_id"), "capacity").join(seats, "slot_id", "left").select(
        "slot_id", (F.col("capacity") - F.coalesce("stored_seats", F.lit(0))).alias("_room")
    )
    both = F.col("member_id").isNotNull() & F.col("slot_id").isNotNull()
    slot_known = F.col("_room").isNotNull()
    valid = (F.col("member_id").isNull() | F.col("_member_known").isNotNull()) & (F.col("slot_id").isNull() | slot_known)
    enriched = (
        requests.join(known_members, "member_id", "left").join(slot_room, "slot_id", "left")
        .withColumn("_valid", valid).drop("_member_known")
        .withColumn("candidate", slot_known & F.col("_valid") & (F.col("held") + F.col("asked") == 0))
    )
    counted = count_before(
        enriched, ["slot_id"], REQUEST_ORDER, weight=F.col("candidate").cast("int"), name="_earlier", partitions=partitions
    )
    outcome = (
        F.when(slot_known & (F.col("_earlier") >= F.col("_room")), F.lit(FULL))
        .when(both & ((F.col("held") > 0) | ((F.col("asked") > 0) & F.col("_valid"))), F.lit(DUPLICATE))
        .when(~F.col("_valid"), F.lit(UNKNOWN_REFERENCE))
        .otherwise(F.lit(ADMITTED))
    )
    return counted.withColumn("outcome", outcome).drop(*EARLIER, "_room", "_valid", "_earlier")


def admit_bookings(
    bookings: DataFrame,
    slots: DataFrame,
    members: DataFrame,
    cutoff: str | dt.datetime,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Admission of the bookings at or after ``cutoff`` against those before it.

    Returns ``(stored, decided)``: the stored bookings and every request with
    its outcome.
    """
    stored, requests = split_at_cutoff(bookings, cutoff)
    return stored, admit(stored, requests, slots, members, partitions).select(*stored.columns, "outcome")


def admitted_bookings(stored: DataFrame, decided: DataFrame) -> DataFrame:
    """The new bookings table: stored rows plus admitted requests."""
    admitted = decided.where(F.col("outcome") == ADMITTED).select(*stored.columns)
    return stored.unionByName(admitted)


def refusals_by_slot(decided: DataFrame) -> DataFrame:
    """Refused requests per slot and reason, for slots with at least one refusal."""
    counts = decided.groupBy("slot_id").agg(
        *[
            F.sum(F.when(F.col("outcome") == o, 1).otherwise(0)).cast("long").alias(name)
            for o, name in (
                (FULL, "full_refusals"),
                (DUPLICATE, "duplicate_refusals"),
                (UNKNOWN_REFERENCE, "unknown_refusals"),
                (ADMITTED, "admitted"),
            )
        ]
    )
    return counts.where(
        F.col("full_refusals") + F.col("duplicate_refusals") + F.col("unknown_refusals") > 0
    )
