"""Another session for members who were refused because theirs was full.

Requests are handled in the order they were made. Each gets the earliest later session of the
same class name at the same branch that has a seat left and that the member has not booked.

Sessions of one class and branch are filled by one pass over their requests, which a task reads
in order. Requests that can't get a seat are known before and left out: the sessions open to a
request are open to all earlier ones for the same refused slot. If one is still free, each of
these has a seat of the later sessions or holds one in the free session itself. So once more
have asked than there are free seats later on plus seats in a session, nothing is left. What a
task reads is bounded by the timetable, however many requests were refused.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import session_start
from turnstile.operators.admission import FULL, admitted_bookings, seat_counts
from turnstile.operators.ordering import count_before
from turnstile.sources.workspace import materialize

#: Sessions that can stand in for each other.
_KIND = ("branch_id", "class_name")


def _give_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places the requests of each kind of session; its open sessions come before its requests."""
    kind, sessions, free, given = None, [], {}, set()
    names = (*_KIND, "slot_id", "at", "free", "booking_id", "member_id", "held", "again")
    for batch in batches:
        placed, places = [], []
        for branch, name, slot, at, seats, booking, member, held, again in zip(*(batch.column(n).to_pylist() for n in names)):
            if (branch, name) != kind:
                kind, sessions, free, given = (branch, name), [], {}, set()
            if booking is None:
                sessions.append((at, slot))
                free[slot] = seats
                continue
            for k in range(bisect_right(sessions, at, key=lambda session: session[0]), len(sessions)):
                found = sessions[k][1]
                if found not in (held or ()) and (member, found) not in given:
                    placed.append(booking)
                    places.append(found)
                    free[found] -= 1
                    if again:
                        given.add((member, found))
                    if not free[found]:
                        del sessions[k]
                    break
        yield pa.RecordBatch.from_arrays([pa.array(placed, pa.int64()), pa.array(places, pa.int64())], ["booking_id", "new_slot_id"])


def refused_requests(decided: DataFrame) -> DataFrame:
    """``booking_id, member_id, slot_id, booked_at``: a known member's first request for each full slot.

    Members who hold a booking of the slot are left out: their requests are no candidates. Nor are
    later requests for a slot, whose first one was refused too or else got a seat.
    """
    return decided.where((F.col("outcome") == FULL) & F.col("candidate") & F.col("member_id").isNotNull()).select(
        F.col("id").alias("booking_id"), "member_id", "slot_id", "booked_at"
    )


def rebook(stored: DataFrame, decided: DataFrame, slots: DataFrame, classes: DataFrame) -> DataFrame:
    """``booking_id, slot_id, new_slot_id`` for every request handled; the last is NULL if no session fits.

    ``stored`` are the bookings made before and ``decided`` is what ``admission.admit`` returns.
    """
    bookings = admitted_bookings(stored, decided).select("id", "member_id", "slot_id")
    asked = refused_requests(decided)
    names = classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    sessions = materialize(
        slots.where("branch_id is not null").join(names, "class_id").join(
            seat_counts(bookings).withColumnRenamed("slot_id", "id"), "id", "left"
        ).select(
            F.col("id").alias("slot_id"), *_KIND, session_start(F.col("class_date"), F.col("start_time")).alias("starts"), "capacity",
            F.greatest(F.col("capacity") - F.coalesce("stored_seats", F.lit(0)), F.lit(0)).alias("free"),
        ), "sessions",
    )
    # Free seats of the later sessions of the same kind: those that come first from the end.
    backwards = F.unix_micros(F.col("starts").cast("timestamp")) * -1
    later = count_before(
        sessions.withColumn("_backwards", backwards), _KIND, ["_backwards", "slot_id"], weight=F.col("free"), name="free_later"
    )
    largest = sessions.where("free > 0").groupBy(*_KIND).agg(F.max("capacity").alias("largest"))
    placed = asked.join(later.join(largest, list(_KIND)).select("slot_id", *_KIND, "starts", "free_later", "largest"), "slot_id")
    ranked = count_before(placed, ["slot_id"], ["booked_at", "booking_id"], name="_rank")
    hopeful = ranked.where(F.col("_rank") < F.col("free_later") + F.col("largest"))

    open_sessions = sessions.where("free > 0")
    people = hopeful.groupBy("member_id", *_KIND).agg((F.count(F.lit(1)) > 1).alias("again"))
    held = (
        bookings.join(people.select("member_id").distinct(), "member_id", "left_semi").join(open_sessions, "slot_id")
        .groupBy("member_id", *_KIND).agg(F.collect_set("slot_id").alias("held"))
    )
    requests = hopeful.join(people.join(held, ["member_id", *_KIND], "left"), ["member_id", *_KIND]).select(
        *_KIND, F.lit(1).alias("step"), F.greatest("starts", "booked_at").alias("at"), "booked_at", "booking_id", "member_id", "held", "again"
    )
    rows = open_sessions.select(*_KIND, F.lit(0).alias("step"), F.col("starts").alias("at"), "slot_id", "free").join(
        people.select(*_KIND).distinct(), list(_KIND), "left_semi"
    ).unionByName(requests, allowMissingColumns=True)
    in_order = rows.repartition(*_KIND).sortWithinPartitions(
        *_KIND, "step", F.coalesce("booked_at", "at"), F.coalesce("booking_id", "slot_id")
    )
    found = in_order.mapInArrow(_give_seats, "booking_id long, new_slot_id long")
    return asked.select("booking_id", "slot_id").join(found, "booking_id", "left")


def with_new_slots(stored: DataFrame, decided: DataFrame, rebooked: DataFrame) -> DataFrame:
    """The bookings that stand, with the rebooked requests in their new slots."""
    moved = rebooked.where("new_slot_id is not null").select(F.col("booking_id").alias("id"), "new_slot_id")
    added = decided.where(F.col("outcome") == FULL).join(moved, "id").withColumn("slot_id", F.col("new_slot_id")).select(*stored.columns)
    return admitted_bookings(stored, decided).unionByName(added)
