"""Class and session reports over the booking log.

The booking log is the largest table and very skewed: one chain-wide session
can hold a large share of all bookings. Counting reports therefore reduce
bookings to one row per slot first (``seats_per_slot``: partial aggregation,
so a hot slot costs no more than any other) and only then join the small
per-slot result with slots, classes and branches. Only the history reports
need booking-level rows; they enrich slots first and join bookings last, so
the one large join meets a fully prepared dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import date_lit, session_start, timestamp_value, ts_lit
from turnstile.sources.tables import once_per_key


def seats_per_slot(bookings: DataFrame) -> DataFrame:
    """``slot_id, seats``: distinct booking ids per slot id (NULL slot included)."""
    return bookings.groupBy("slot_id").agg(F.countDistinct("id").alias("seats"))


def by_member(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by member, over all shuffle partitions of the session. What they are joined with follows.

    Ids pack so well that adaptive execution, which goes by packed size, would otherwise put tens
    of millions of them into one task, which then has to hold them in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "member_id")


def _slot_classes(slots: DataFrame, classes: DataFrame) -> DataFrame:
    """Slots whose class is known, with the class name."""
    names = classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    return slots.withColumnRenamed("id", "slot_id").join(names, "class_id")


# ---------------------------------------------------------------- booked classes

def member_booked_classes(
    members: DataFrame, bookings: DataFrame, slots: DataFrame, classes: DataFrame
) -> DataFrame:
    """Every class each member has booked, with its date and times.

    Bookings whose member, slot or class is unknown are left out.
    """
    sessions = _slot_classes(slots, classes).select(
        "slot_id", "class_name", "class_date", "start_time", "end_time"
    ).distinct()
    known = by_member(members.select(F.col("id").alias("member_id")))
    # Redelivered rows go while bookings are still narrow and lie together by member. Members and
    # sessions are looked up in memory, so that the log is not sorted for them: one session can
    # hold a third of it.
    booked = once_per_key(
        bookings.select(F.col("id").alias("booking_id"), "member_id", "slot_id")
        .join(known.hint("shuffle_hash"), "member_id", "left_semi")
    )
    return booked.join(sessions.hint("shuffle_hash"), "slot_id").select(
        "member_id", "booking_id", "class_name", "class_date", "start_time", "end_time"
    )


MEMBER_BOOKED_CLASSES_SQL = """
SELECT b.member_id, b.id AS booking_id, c.name AS class_name, s.class_date, s.start_time, s.end_time
FROM (SELECT DISTINCT * FROM bookings) b
JOIN slots s ON s.id = b.slot_id JOIN classes c ON c.id = s.class_id
WHERE b.member_id IN (SELECT id FROM members)
"""


def booked_classes_on_date(
    members: DataFrame, bookings: DataFrame, slots: DataFrame, classes: DataFrame, day: str | dt.date
) -> DataFrame:
    held = slots.where(F.col("class_date") == date_lit(day))
    # The few sessions of a day reduce the log first.
    booked = bookings.join(held.select(F.col("id").alias("slot_id")), "slot_id", "left_semi")
    return member_booked_classes(members, booked, held, classes)


BOOKED_CLASSES_ON_DATE_SQL = (
    f"SELECT * FROM ({MEMBER_BOOKED_CLASSES_SQL}) WHERE class_date = DATE '2026-03-01'"
)


def booked_classes_count(
    members: DataFrame, bookings: DataFrame, slots: DataFrame, classes: DataFrame
) -> DataFrame:
    """Number of classes each member has booked; 0 when none."""
    # Bookings are dealt out by member before they are counted. Else the task of a session that
    # a third of all bookings are for would keep a count for nearly every member.
    counts = (
        by_member(member_booked_classes(members, bookings, slots, classes).select("member_id"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("booked_classes"))
    )
    return (
        members.select(F.col("id").alias("member_id"))
        .join(counts, "member_id", "left")
        .select("member_id", F.coalesce("booked_classes", F.lit(0)).cast("long").alias("booked_classes"))
    )


BOOKED_CLASSES_COUNT_SQL = f"""
SELECT m.id AS member_id, COALESCE(c.n, 0) AS booked_classes
FROM members m LEFT JOIN (SELECT member_id, count(*) AS n FROM ({MEMBER_BOOKED_CLASSES_SQL}) GROUP BY 1) c
  ON c.member_id = m.id
"""


# ---------------------------------------------------------------- popularity

def class_popularity(bookings: DataFrame, slots: DataFrame, classes: DataFrame) -> DataFrame:
    """Bookings per class name (exact text), most booked first, then by name."""
    return (
        seats_per_slot(bookings)
        .join(_slot_classes(slots, classes), "slot_id")
        .groupBy("class_name")
        .agg(F.sum("seats").alias("bookings"))
        .orderBy(F.col("bookings").desc(), F.col("class_name").asc())
    )


CLASS_POPULARITY_SQL = """
SELECT c.name AS class_name, count(DISTINCT b.id) AS bookings
FROM bookings b JOIN slots s ON s.id = b.slot_id JOIN classes c ON c.id = s.class_id
GROUP BY c.name ORDER BY bookings DESC, class_name ASC
"""


def top_classes(bookings: DataFrame, slots: DataFrame, classes: DataFrame, k: int = 3) -> DataFrame:
    return class_popularity(bookings, slots, classes).limit(k)


TOP_CLASSES_SQL = f"SELECT * FROM ({CLASS_POPULARITY_SQL}) ORDER BY bookings DESC, class_name ASC LIMIT 3"


def classes_over_threshold(
    bookings: DataFrame, slots: DataFrame, classes: DataFrame, n: int = 5
) -> DataFrame:
    return class_popularity(bookings, slots, classes).where(F.col("bookings") > n)


CLASSES_OVER_THRESHOLD_SQL = (
    f"SELECT * FROM ({CLASS_POPULARITY_SQL}) WHERE bookings > 5 ORDER BY bookings DESC, class_name"
)


def class_popularity_by_branch(bookings: DataFrame, slots: DataFrame, classes: DataFrame) -> DataFrame:
    """Bookings per (slot's branch, class name); a NULL branch is its own group."""
    return (
        seats_per_slot(bookings)
        .join(_slot_classes(slots, classes), "slot_id")
        .groupBy("branch_id", "class_name")
        .agg(F.sum("seats").alias("bookings"))
    )


CLASS_POPULARITY_BY_BRANCH_SQL = """
SELECT s.branch_id, c.name AS class_name, count(DISTINCT b.id) AS bookings
FROM bookings b JOIN slots s ON s.id = b.slot_id JOIN classes c ON c.id = s.class_id
GROUP BY 1, 2
"""


def top_classes_per_branch(
    bookings: DataFrame, slots: DataFrame, classes: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` most booked class names at each branch, with their position."""
    ranked = Window.partitionBy("branch_id").orderBy(F.col("bookings").desc(), F.col("class_name").asc())
    return (
        class_popularity_by_branch(bookings, slots, classes)
        .where(F.col("branch_id").isNotNull())
        .withColumn("position", F.row_number().over(ranked))
        .where(F.col("position") <= k)
        .select("branch_id", "position", "class_name", "bookings")
    )


TOP_CLASSES_PER_BRANCH_SQL = f"""
SELECT branch_id, position, class_name, bookings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY bookings DESC, class_name ASC) AS INT) AS position
  FROM ({CLASS_POPULARITY_BY_BRANCH_SQL}) WHERE branch_id IS NOT NULL) WHERE position <= 3
"""


# ---------------------------------------------------------------- history

def class_history(
    members: DataFrame,
    bookings: DataFrame,
    slots: DataFrame,
    classes: DataFrame,
    staff: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """One row per booking with member, class, date, times, instructor and the
    slot's branch; any NULL or unknown link drops the booking."""
    sessions = (
        _slot_classes(slots, classes)
        .join(staff.select(F.col("id").alias("staff_id"), F.col("name").alias("instructor")), "staff_id")
        .join(branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch")), "branch_id")
        .select("slot_id", "class_name", "class_date", "start_time", "end_time", "instructor", "branch")
    )
    people = by_member(members.select(F.col("id").alias("member_id"), F.col("name").alias("member_name")))
    # The texts of sessions are joined last, so that the log is narrow while redelivered rows go.
    booked = once_per_key(
        bookings.select(F.col("id").alias("booking_id"), "member_id", "slot_id").join(people.hint("shuffle_hash"), "member_id")
    )
    return (
        booked.join(sessions.distinct().hint("shuffle_hash"), "slot_id")
        .select(
            "booking_id", "member_id", "member_name", "class_name", "class_date",
            "start_time", "end_time", "instructor", "branch",
        )
        .orderBy(F.col("member_id").asc(), F.col("class_date").desc(), F.col("start_time").asc())
    )


CLASS_HISTORY_SQL = """
WITH sessions AS (
  SELECT slots.id AS slot_id, classes.name AS class_name, class_date, start_time, end_time,
         staff.name AS instructor, branches.name AS branch
  FROM slots, classes, staff, branches
  WHERE class_id = classes.id AND staff_id = staff.id AND slots.branch_id = branches.id)
SELECT DISTINCT bookings.id AS booking_id, member_id, members.name AS member_name, class_name, class_date,
       start_time, end_time, instructor, branch
FROM bookings JOIN sessions USING (slot_id) JOIN members ON members.id = member_id
ORDER BY member_id, class_date DESC, start_time
"""


def history_by_member(history: DataFrame, member_id: int) -> DataFrame:
    return history.where(F.col("member_id") == member_id)


def history_by_class(history: DataFrame, class_name: str) -> DataFrame:
    return history.where(F.col("class_name") == class_name)


def history_by_branch(history: DataFrame, branch_name: str) -> DataFrame:
    return history.where(F.col("branch") == branch_name)


def history_by_date(history: DataFrame, day: str | dt.date) -> DataFrame:
    return history.where(F.col("class_date") == date_lit(day))


HISTORY_BY_MEMBER_SQL = f"SELECT * FROM ({CLASS_HISTORY_SQL}) WHERE member_id = 1 ORDER BY class_date DESC, start_time"
HISTORY_BY_CLASS_SQL = f"SELECT * FROM ({CLASS_HISTORY_SQL}) WHERE class_name = 'Ciclo Indoor'"
HISTORY_BY_BRANCH_SQL = f"SELECT * FROM ({CLASS_HISTORY_SQL}) WHERE branch = 'Sede Matriz'"
HISTORY_BY_DATE_SQL = f"SELECT * FROM ({CLASS_HISTORY_SQL}) WHERE class_date = DATE '2026-03-20'"


# ---------------------------------------------------------------- occupancy

def slot_occupancy(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Capacity, seats taken and seats left for every slot (negative when overbooked)."""
    return (
        slots.select(F.col("id").alias("slot_id"), "capacity")
        .join(seats_per_slot(bookings), "slot_id", "left")
        .select(
            "slot_id",
            "capacity",
            F.coalesce("seats", F.lit(0)).cast("long").alias("seats_taken"),
            (F.col("capacity") - F.coalesce("seats", F.lit(0))).cast("long").alias("seats_left"),
        )
    )


SLOT_OCCUPANCY_SQL = """
SELECT s.id AS slot_id, s.capacity, COALESCE(n.seats, 0) AS seats_taken,
       s.capacity - COALESCE(n.seats, 0) AS seats_left
FROM slots s LEFT JOIN (SELECT slot_id, count(DISTINCT id) AS seats FROM bookings GROUP BY 1) n
  ON n.slot_id = s.id
"""


def overbooked_slots(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Slots holding more bookings than their capacity, worst first."""
    return (
        slot_occupancy(slots, bookings)
        .where(F.col("seats_taken") > F.col("capacity"))
        .select(
            "slot_id", "capacity", "seats_taken",
            (F.col("seats_taken") - F.col("capacity")).alias("excess"),
        )
        .orderBy(F.col("excess").desc(), F.col("slot_id").asc())
    )


OVERBOOKED_SLOTS_SQL = f"""
SELECT slot_id, capacity, seats_taken, seats_taken - capacity AS excess
FROM ({SLOT_OCCUPANCY_SQL}) WHERE seats_taken > capacity ORDER BY excess DESC, slot_id
"""


def open_seats(
    slots: DataFrame,
    classes: DataFrame,
    bookings: DataFrame,
    as_of: str | dt.datetime,
    days: int = 7,
) -> DataFrame:
    """Sessions starting within ``days`` after ``as_of`` that still have free seats."""
    now = timestamp_value(as_of)
    until = now + dt.timedelta(days=days)
    start = session_start(F.col("class_date"), F.col("start_time"))
    # Date bounds first: a plain column predicate the Parquet scan can use.
    upcoming = slots.where(
        (F.col("class_date") >= date_lit(now.date())) & (F.col("class_date") <= date_lit(until.date()))
    ).where((start > ts_lit(now)) & (start <= ts_lit(until)))
    names = classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    taken = seats_per_slot(bookings.join(upcoming.select(F.col("id").alias("slot_id")), "slot_id", "left_semi"))
    return (
        upcoming.withColumnRenamed("id", "slot_id")
        .join(taken, "slot_id", "left")
        .join(names, "class_id", "left")
        .withColumn("seats_free", (F.col("capacity") - F.coalesce("seats", F.lit(0))).cast("long"))
        .where(F.col("seats_free") > 0)
        .select("slot_id", "class_name", "branch_id", "class_date", "start_time", "capacity", "seats_free")
    )


OPEN_SEATS_SQL = """
SELECT s.id AS slot_id, c.name AS class_name, s.branch_id, s.class_date, s.start_time, s.capacity,
       s.capacity - COALESCE(n.seats, 0) AS seats_free
FROM slots s LEFT JOIN classes c ON c.id = s.class_id
LEFT JOIN (SELECT slot_id, count(DISTINCT id) AS seats FROM bookings GROUP BY 1) n ON n.slot_id = s.id
WHERE s.class_date + to_seconds(s.start_time) > TIMESTAMP '2026-03-01 09:00:00'
  AND s.class_date + to_seconds(s.start_time) <= TIMESTAMP '2026-03-08 09:00:00'
  AND s.capacity - COALESCE(n.seats, 0) > 0
"""


def daily_bookings_by_branch(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sessions held and seats booked per (branch, day)."""
    return (
        slots.select(F.col("id").alias("slot_id"), "branch_id", "class_date")
        .join(seats_per_slot(bookings), "slot_id", "left")
        .groupBy("branch_id", "class_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("bookings"),
        )
    )


DAILY_BOOKINGS_BY_BRANCH_SQL = """
SELECT s.branch_id, s.class_date, count(*) AS sessions, COALESCE(sum(n.seats), 0) AS bookings
FROM slots s LEFT JOIN (SELECT slot_id, count(DISTINCT id) AS seats FROM bookings GROUP BY 1) n
  ON n.slot_id = s.id
GROUP BY 1, 2
"""


def instructor_load(staff: DataFrame, slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sessions taught and seats booked per staff member (any role)."""
    per_staff = (
        slots.where(F.col("staff_id").isNotNull())
        .select(F.col("id").alias("slot_id"), "staff_id")
        .join(seats_per_slot(bookings), "slot_id", "left")
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("seats").alias("booked_seats"))
    )
    return (
        staff.select(F.col("id").alias("staff_id"), "name")
        .join(per_staff, "staff_id", "left")
        .select(
            "staff_id",
            "name",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("booked_seats", F.lit(0)).cast("long").alias("booked_seats"),
        )
    )


INSTRUCTOR_LOAD_SQL = """
SELECT t.id AS staff_id, t.name, COALESCE(x.sessions, 0) AS sessions, COALESCE(x.seats, 0) AS booked_seats
FROM staff t LEFT JOIN (
  SELECT s.staff_id, count(*) AS sessions, sum(COALESCE(n.seats, 0)) AS seats
  FROM slots s LEFT JOIN (SELECT slot_id, count(DISTINCT id) AS seats FROM bookings GROUP BY 1) n
    ON n.slot_id = s.id
  GROUP BY 1) x ON x.staff_id = t.id
"""


# ---------------------------------------------------------------- distinct bookers

def _branch_member_pairs(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Distinct (slot, member) pairs, reduced before the join with slots.

    A NULL member is kept so a branch whose bookings all lack a member still
    appears (with zero bookers).
    """
    pairs = bookings.select("slot_id", "member_id").distinct()
    branch_of = slots.where(F.col("branch_id").isNotNull()).select(F.col("id").alias("slot_id"), "branch_id")
    return pairs.join(branch_of, "slot_id")


def distinct_bookers_by_branch(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Exact number of different members who booked at each branch."""
    return _branch_member_pairs(bookings, slots).groupBy("branch_id").agg(
        F.countDistinct("member_id").alias("bookers")
    )


DISTINCT_BOOKERS_BY_BRANCH_SQL = """
SELECT s.branch_id, count(DISTINCT b.member_id) AS bookers
FROM bookings b JOIN slots s ON s.id = b.slot_id
WHERE s.branch_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 0
"""


def distinct_bookers_by_branch_approx(
    bookings: DataFrame, slots: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct bookers per branch from mergeable HyperLogLog sketches.

    One sketch per slot is built by partial aggregation over the booking log,
    the small per-slot sketches are joined with slots, and the sketches of a
    branch are merged. The relative standard error is about
    ``1.04 / sqrt(2**lg_config_k)`` (0.8% at the default).
    """
    sketches = (
        bookings.groupBy("slot_id")
        .agg(F.hll_sketch_agg("member_id", lg_config_k).alias("sketch"))
    )
    branch_of = slots.where(F.col("branch_id").isNotNull()).select(F.col("id").alias("slot_id"), "branch_id")
    return (
        sketches.join(branch_of, "slot_id")
        .groupBy("branch_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("bookers_estimate"))
    )


def class_fill_rate(slots: DataFrame, classes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sessions, seats offered, seats booked and fill rate per class name and branch.

    ``fill_rate`` is booked over offered seats (NULL when no seat was offered);
    it exceeds 1 where sessions were overbooked.
    """
    per_session = _slot_classes(slots, classes).join(seats_per_slot(bookings), "slot_id", "left")
    return (
        per_session.groupBy("branch_id", "class_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.col("capacity").cast("long")).alias("seats_offered"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats_booked"),
        )
        .withColumn(
            "fill_rate",
            F.when(F.col("seats_offered") > 0, F.col("seats_booked") / F.col("seats_offered")),
        )
    )


CLASS_FILL_RATE_SQL = """
SELECT s.branch_id, c.name AS class_name, count(*) AS sessions, sum(CAST(s.capacity AS BIGINT)) AS seats_offered,
       COALESCE(sum(n.seats), 0) AS seats_booked,
       CASE WHEN sum(s.capacity) > 0 THEN COALESCE(sum(n.seats), 0) / sum(s.capacity) END AS fill_rate
FROM slots s JOIN classes c ON c.id = s.class_id
LEFT JOIN (SELECT slot_id, count(DISTINCT id) AS seats FROM bookings GROUP BY 1) n ON n.slot_id = s.id
GROUP BY 1, 2
"""


def schedule_clashes(slots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Members and staff due at two overlapping sessions: ``role, person_id, slot_id, other_slot_id``.

    Of two overlapping sessions, one is under way when the other starts. So each start is
    looked up among the person's sessions of that hour, not among all of that day.
    """
    times = slots.where(F.col("end_time") > F.col("start_time")).select(
        F.col("id").alias("slot_id"), "staff_id", "class_date", "start_time", "end_time"
    ).distinct()
    booked = bookings.where("member_id is not null and slot_id is not null").select("member_id", "slot_id").distinct()
    session = ["slot_id", "class_date", "start_time", "end_time"]
    due = (
        booked.join(times, "slot_id").select(F.lit("member").alias("role"), F.col("member_id").alias("person_id"), *session)
        .unionAll(times.where("staff_id is not null").select(F.lit("staff"), "staff_id", *session))
    )
    hour = F.floor(F.col("start_time") / 3600)
    starting = due.select(
        "role", "person_id", "class_date", hour.alias("hour"), F.col("slot_id").alias("_next"), F.col("start_time").alias("_next_start")
    )
    running = due.withColumn("hour", F.explode(F.sequence(hour, F.floor((F.col("end_time") - 1) / 3600))))
    first = (F.col("start_time") < F.col("_next_start")) | (
        (F.col("start_time") == F.col("_next_start")) & (F.col("slot_id") < F.col("_next"))
    )
    return (
        running.join(starting, ["role", "person_id", "class_date", "hour"])
        .where(first & (F.col("_next_start") < F.col("end_time")) & (F.col("slot_id") != F.col("_next")))
        .select("role", "person_id", F.least("slot_id", "_next").alias("slot_id"), F.greatest("slot_id", "_next").alias("other_slot_id"))
    )


SCHEDULE_CLASHES_SQL = """
WITH s AS (SELECT DISTINCT id, staff_id, class_date, start_time, end_time FROM slots WHERE end_time > start_time),
due AS (
  SELECT DISTINCT 'member' AS role, b.member_id AS person_id, s.* FROM s JOIN bookings b ON b.slot_id = s.id
  WHERE b.member_id IS NOT NULL
  UNION ALL SELECT 'staff', staff_id, s.* FROM s WHERE staff_id IS NOT NULL)
SELECT a.role, a.person_id, a.id AS slot_id, b.id AS other_slot_id
FROM due a JOIN due b ON a.role = b.role AND a.person_id = b.person_id AND a.class_date = b.class_date
  AND a.id < b.id AND a.start_time < b.end_time AND b.start_time < a.end_time
"""
