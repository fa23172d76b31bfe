"""Sign-ups, cancellations and bookings handled one after another, as they came in.

Each request is judged on the tables as all earlier ones left them, by the rules of
``registration``, ``cancellation``, ``admission`` and ``maintenance``. All requests get a
``turn``, their number in the order handled. Then each kind is decided in set form:

- Sign-ups depend on earlier sign-ups only.
- Whether a cancellation is allowed depends on its booking, the member and the time. So the
  turn at which a booking would be given up is known before it is known whether the booking
  was ever admitted.
- Bookings compete for the seats of a slot, and a seat is free again once its booking is
  cancelled. Most requests change nothing but the number of seats taken: their member asks
  once and never cancels. These are only counted. The few *events* (cancellations, bookings
  cancelled later, members who ask for a slot repeatedly) are gone through one by one for each
  slot, with the counts between them. What they leave says for each stretch between two events
  how many more requests get a seat.

So a slot that a third of all requests ask for is spread over many tasks, and one task sees its
events alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_lit
from turnstile.operators import cancellation
from turnstile.operators.admission import ADMITTED, DUPLICATE, EARLIER, FULL, UNKNOWN_REFERENCE, seat_counts
from turnstile.operators.ordering import count_before, number_rows
from turnstile.sources.tables import once_per_key
from turnstile.sources.workspace import materialize

#: The kinds of requests, in the order they are handled in at equal times.
KINDS = ("signup", "cancel", "booking")
SIGNUP, CANCEL, BOOKING = KINDS

#: One running sum counts events and plain requests: an event weighs more than all the others.
_EVENT = 1 << 32


def requests_in_turn(booked: DataFrame, desk_requests: DataFrame) -> DataFrame:
    """All requests once, with ``kind``, ``request_id``, the time ``at`` and their ``turn``.

    Requests are the ones to book, as ``admission.split_at_cutoff`` returns them, and the sign-ups
    and cancellations among ``desk_requests``; they keep their other columns.
    """
    desk = once_per_key(desk_requests.where(F.col("kind").isin(SIGNUP, CANCEL))).withColumnRenamed("submitted_at", "at")
    booked = booked.select(
        F.lit(BOOKING).alias("kind"), F.col("id").alias("request_id"), F.col("booked_at").alias("at"), "member_id", "slot_id", *EARLIER
    )
    rows = desk.unionByName(booked, allowMissingColumns=True)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return number_rows(rows.withColumn("_place", place), ["at", "_place", "request_id"], name="turn").drop("_place")


def judge_cancellations(
    requests: DataFrame, booked: DataFrame, bookings: DataFrame, slots: DataFrame, memberships: DataFrame, joined: DataFrame
) -> DataFrame:
    """Cancellations with ``reason``, the outcome each has if its booking was admitted and is still there.

    ``booked`` holds the booking requests and ``joined`` the new members: ``member_id``, the
    turn ``since`` which they are one, and the ``end_date`` of their membership.
    """
    asked = requests.select("request_id", "turn", "at", "booking_id", F.col("member_id").alias("requester"))
    new = joined.select(F.col("member_id").alias("requester"), "since", "end_date")
    dated = cancellation.with_latest_end(asked, memberships).join(new, "requester", "left").withColumn(
        "latest_end", F.greatest("latest_end", F.when(F.col("since") < F.col("turn"), F.col("end_date")))
    ).drop("since", "end_date")
    made = booked.select(F.col("request_id").alias("booking_id"), F.col("turn").alias("made"))
    checked = cancellation.check_each(dated, bookings, slots, F.col("at")).join(made, "booking_id", "left")
    early = F.col("made") > F.col("turn")
    return checked.withColumn("reason", F.when(early, F.lit(cancellation.NOT_FOUND)).otherwise(F.col("reason"))).select(
        "request_id", "turn", "booking_id", "requester", "reason", F.col("owner").alias("member_id"), "slot_id", "booked_at"
    )


def given_up(judged: DataFrame) -> DataFrame:
    """``booking_id, leaves``: the turn at which a booking is cancelled, if it was admitted.

    Its ``member_id``, ``slot_id`` and ``booked_at`` come along.
    """
    passed = judged.where(F.col("reason") == cancellation.CANCELLED)
    return passed.groupBy("booking_id", "member_id", "slot_id", "booked_at").agg(F.min("turn").alias("leaves"))


def _through_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each event its ``outcome``, if it is a request, and the ``room`` it leaves.

    The events of a slot arrive in turn. ``room`` enters as the free seats at the very start,
    below zero in an overbooked slot, and ``plain`` as the number of plain requests so far.
    """
    slot, room, counted, seated = None, 0, 0, {}
    for batch in batches:
        names = ("slot_id", "member_id", "request_id", "frees", "plain", "room")
        outcomes, rooms = [], []
        for slot_id, member, request, frees, plain, at_first in zip(*(batch.column(n).to_pylist() for n in names)):
            if slot_id != slot:
                slot, room, counted, seated = slot_id, at_first, 0, {}
            room -= min(max(room, 0), plain - counted)
            counted, outcome = plain, None
            if frees == "stored":
                room += 1
            elif frees == "requested":
                if seated.get(member) == request:
                    del seated[member]
                    room += 1
            elif room <= 0:
                outcome = FULL
            elif member in seated:
                outcome = DUPLICATE
            else:
                outcome, seated[member] = ADMITTED, request
                room -= 1
            outcomes.append(outcome)
            rooms.append(room)
        kept = batch.drop_columns(["room"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(rooms, pa.int64()), pa.array(outcomes, pa.string())], [*kept.schema.names, "room", "outcome"]
        )


def admit_in_turn(
    stored: DataFrame, requests: DataFrame, leaving: DataFrame, slots: DataFrame, members: DataFrame, joined: DataFrame,
    cutoff: str | dt.datetime,
) -> DataFrame:
    """Booking requests with ``outcome``: ``request_id, member_id, slot_id, at, turn, outcome``.

    ``leaving`` is what ``given_up`` returns and ``joined`` has the new members, see
    ``judge_cancellations``.
    """
    columns = ["request_id", "member_id", "slot_id", "at", "turn"]
    requests = requests.select(*columns, *EARLIER)
    pair = ["member_id", "slot_id"]
    repeated = requests.where("asked > 0").select(*pair, F.lit(True).alias("again")).distinct()
    # A pair is held until the last of its stored bookings is cancelled, if all are.
    leaving_stored = leaving.where(F.col("booked_at") < ts_lit(cutoff))
    released = leaving_stored.groupBy(*pair).agg(F.count(F.lit(1)).alias("released"), F.max("leaves").alias("held_until"))
    asked_slots = requests.where("slot_id is not null").select("slot_id").distinct()
    room = F.col("capacity").cast("long") - F.coalesce("stored_seats", F.lit(0))
    slot_room = (
        slots.select(F.col("id").alias("slot_id"), "capacity").join(asked_slots, "slot_id", "left_semi")
        .join(seat_counts(stored), "slot_id", "left").select("slot_id", room.alias("room"))
    )
    known = members.select(F.col("id").alias("member_id"), F.lit(0).cast("long").alias("since")).unionByName(
        joined.select("member_id", "since")
    )
    flagged = (
        requests.join(repeated.join(released, pair, "full"), pair, "left").join(known, "member_id", "left")
        .join(leaving.select(F.col("booking_id").alias("request_id"), "leaves"), "request_id", "left")
        .withColumn("known", F.col("member_id").isNull() | F.coalesce(F.col("since") < F.col("turn"), F.lit(False)))
        .withColumn("held", (F.col("held") > F.coalesce("released", F.lit(0))) | F.coalesce(F.col("held_until") > F.col("turn"), F.lit(False)))
        .withColumn("special", F.col("again").isNotNull() | F.col("leaves").isNotNull())
    )
    flagged = materialize(flagged.select(*columns, "leaves", "known", "held", "special", F.lit(None).cast("string").alias("frees")), "booking-flags")
    # A seat is free again when its booking is cancelled.
    freed = flagged.where("leaves is not null and known and not held").withColumn("turn", F.col("leaves")).withColumn("frees", F.lit("requested"))
    freed_stored = leaving_stored.select(
        F.col("booking_id").alias("request_id"), *pair, F.col("leaves").alias("turn"), F.lit("stored").alias("frees")
    )
    rows = flagged.unionByName(freed).unionByName(freed_stored, allowMissingColumns=True).join(slot_room, "slot_id", "left")
    competes = F.col("room").isNotNull() & F.col("known") & ~F.col("held")
    rows = rows.withColumn("event", F.col("room").isNotNull() & (F.col("frees").isNotNull() | (competes & F.col("special"))))
    weight = F.when(F.col("event"), _EVENT).when(competes, 1).otherwise(0)
    counted = count_before(rows, ["slot_id"], ["turn"], weight=weight, name="_before").select(
        *columns, "known", "held", "event", "frees", "room",
        F.shiftright("_before", 32).alias("stretch"), (F.col("_before") % _EVENT).alias("plain"),
    )
    events = counted.where("event").select(*columns, "frees", "stretch", "plain", "room").repartition("slot_id")
    seen = events.sortWithinPartitions("slot_id", "turn")
    passed = materialize(seen.mapInArrow(_through_events, seen.drop("room").schema.add("room", "long").add("outcome", "string")), "slot-events")
    # The stretch after an event starts with the room and the count that it left.
    starts = passed.select(
        "slot_id", (F.col("stretch") + 1).alias("stretch"), F.col("room").alias("left"), F.col("plain").alias("plain_then")
    )
    others = counted.where("not event and frees is null").join(starts, ["slot_id", "stretch"], "left")
    taken = F.col("plain") - F.coalesce("plain_then", F.lit(0))
    outcome = (
        F.when(taken >= F.coalesce("left", "room"), FULL).when(F.col("held"), DUPLICATE)
        .when(~F.col("known") | (F.col("slot_id").isNotNull() & F.col("room").isNull()), UNKNOWN_REFERENCE).otherwise(ADMITTED)
    )
    return others.select(*columns, outcome.alias("outcome")).unionByName(
        passed.where("outcome is not null").select(*columns, "outcome")
    )


def settle_cancellations(judged: DataFrame, leaving: DataFrame, decided: DataFrame) -> DataFrame:
    """The judged cancellations with ``outcome``, now that it is known which bookings were admitted."""
    refused = decided.where(F.col("outcome") != ADMITTED).select(F.col("request_id").alias("booking_id"), F.lit(True).alias("refused"))
    gone = F.col("refused").isNotNull() | F.coalesce(F.col("turn") > F.col("leaves"), F.lit(False))
    return judged.join(leaving.select("booking_id", "leaves"), "booking_id", "left").join(refused, "booking_id", "left").select(
        *judged.columns, F.when(gone, F.lit(cancellation.NOT_FOUND)).otherwise(F.col("reason")).alias("outcome")
    )
