"""Structured Streaming jobs over the booking log.

Booking files arrive in a folder; each job reads them with the declared
schema through a file stream source and a checkpoint, so a stopped job
resumes where it left off.

* ``ingest_bookings`` - exactly-once copy into a typed table. Streaming
  ``dropDuplicates`` keeps the ids already seen in the state store and the
  file sink commits each micro-batch atomically through its metadata log, so
  a replayed batch never writes a row twice. Nothing else is filtered: late
  ``booked_at`` values are kept (there is no watermark to drop them).
* ``class_popularity_stream`` - de-duplicated bookings joined with the static
  slots and classes, counted per class name in the state store; each
  micro-batch publishes the counts it changed.
* ``admission_stream`` - admission and maintenance per micro-batch. What later
  batches need (seats per slot, bookings per class, held member and slot pairs,
  the current machines) lies in tables in buckets, of which a batch reads only
  those that its requests ask for (see ``batch_table``). A batch replayed after
  a failure starts from the state before it and gives exactly the same output.
  Rows before the cutoff join the stored bookings as they arrive; later rows are
  requests, handled after all earlier batches in ``(booked_at, id)`` order.
* ``daily_bookings_stream`` - bookings per branch and day, with late arrivals
  counted and set apart.

For very large id sets use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import ts_lit
from turnstile.operators import admission, maintenance
from turnstile.sources.schema import SCHEMAS, STATE_MAINTENANCE
from turnstile.sources.tables import Tables, table_path
from turnstile.sources.workspace import intermediate_scope, is_folder, materialize, run_folder
from turnstile.streaming.batch_table import START, BatchTable, different, newest, summed

BOOKING_FILES = "bookings*.parquet"
BATCH = "batch_id"


def booking_stream(spark: SparkSession, source_folder: str, files: str = BOOKING_FILES,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking files of ``source_folder`` as a stream with the declared schema."""
    return table_stream(spark, source_folder, "bookings", files, max_files_per_trigger)


def table_stream(spark: SparkSession, source_folder: str, name: str, files: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one table as a stream with the declared schema.

    ``<name>.parquet`` may also be a folder of part files, as Spark writes tables;
    the stream then follows that folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if is_folder(spark, table_path(source_folder, name)):
        source_folder = table_path(source_folder, name)
    else:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_folder)


def run_to_end(spark: SparkSession, writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a query until the files present at start are processed.

    ``state_partitions`` sets how many partitions the query's state store uses.
    It is fixed when the checkpoint is first created (later runs keep it), so
    choose it for the expected state size, not for one batch.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest

def ingest_bookings(
    spark: SparkSession, source_folder: str, table_folder: str, checkpoint: str,
    files: str = BOOKING_FILES, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Copy every new booking id once into ``table_folder``; returns the table."""
    stream = booking_stream(spark, source_folder, files, max_files_per_trigger).dropDuplicates(["id"])
    writer = stream.writeStream.format("parquet").option("path", table_folder).outputMode("append")
    run_to_end(spark, writer, checkpoint, state_partitions)
    return spark.read.schema(SCHEMAS["bookings"]).parquet(table_folder)


# ---------------------------------------------------------------- popularity

def class_popularity_stream(
    spark: SparkSession, source_folder: str, tables: Tables, counts_folder: str, checkpoint: str,
    files: str = BOOKING_FILES, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Keep bookings per class name up to date; returns the latest counts."""
    names = tables.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    slot_names = tables.slots.select(F.col("id").alias("slot_id"), "class_id").join(names, "class_id")
    counts = (
        booking_stream(spark, source_folder, files, max_files_per_trigger)
        .dropDuplicates(["id"])
        .join(slot_names, "slot_id")
        .groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(counts_folder)
        )

    run_to_end(spark, counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, state_partitions)
    return latest_counts(spark, counts_folder)


def latest_counts(spark: SparkSession, counts_folder: str) -> DataFrame:
    """The newest published count of every class name."""
    published = spark.read.schema("class_name string, bookings long, batch_id long").parquet(counts_folder)
    return published.groupBy("class_name").agg(
        F.max_by("bookings", BATCH).cast("long").alias("bookings")
    )


# ---------------------------------------------------------------- admission and maintenance

_LOG_SCHEMA = (
    "id long, member_id long, slot_id long, booked_at timestamp_ntz, outcome string, batch_id long"
)
_EVENT_SCHEMA = (
    "booking_id long, class_id long, class_bookings long, branch_id long, machine_id long, batch_id long"
)


class _AdmissionState:
    """What admission keeps between micro-batches, under ``output_folder``."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        def table(name: str, schema: str, by: str, merge) -> BatchTable:
            return BatchTable(spark, os.path.join(output_folder, "state", name), schema, by, merge)

        self.seats = table("seats", "slot_id long, stored_seats long", "slot_id", summed("slot_id"))
        self.classes = table("class_bookings", "class_id long, stored_bookings long", "class_id", summed("class_id"))
        self.pairs = table("pairs", "member_id long, slot_id long", "slot_id", different)
        self.machines = machine_list(spark, output_folder)


def machine_list(spark: SparkSession, output_folder: str) -> BatchTable:
    """The current machines, one row each; a change replaces the machine's row by id."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["machines"])
    return BatchTable(spark, os.path.join(output_folder, "machines"), schema, "branch_id", newest("id"), most_parts=1)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(folder)
    )


def _add_counts(previous: DataFrame, delta: DataFrame, key: str, value: str) -> DataFrame:
    return previous.unionByName(delta.select(key, value)).groupBy(key).agg(F.sum(value).cast("long").alias(value))


def admission_stream(
    spark: SparkSession,
    source_folder: str,
    tables: Tables,
    output_folder: str,
    checkpoint: str,
    cutoff: str | dt.datetime,
    threshold: int = maintenance.THRESHOLD,
    files: str = BOOKING_FILES,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Admit streamed booking requests and schedule maintenance, batch by batch.

    Redelivered ids are dropped by streaming de-duplication (state store), so
    each batch sees only new bookings. Of seats and held pairs a batch reads the
    buckets of the slots that its requests ask for, of the machines those of the
    branches where these are held, and of the class totals, one row per class,
    those of the classes booked. Sinks: ``log`` (stored rows with a NULL outcome,
    requests with theirs), ``events`` (maintenance firings) and ``machines`` (the
    current list, see ``current_machines``).
    """
    log_folder = os.path.join(output_folder, "log")
    events_folder = os.path.join(output_folder, "events")
    state = _AdmissionState(spark, output_folder)
    if state.machines.is_new():
        state.machines.add(tables.machines, START)
    columns = SCHEMAS["bookings"].fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        with intermediate_scope(batch.sparkSession):
            handle_batch(batch, batch_id)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # The arrivals are read by several steps below; pin them once.
        arrived = materialize(batch.select(*columns), "stream-arrivals")
        is_stored = F.col("booked_at") < ts_lit(cutoff)
        new_stored = arrived.where(is_stored)

        asked = arrived.where(~is_stored).where(F.col("slot_id").isNotNull()).select("slot_id").distinct()
        seats = _add_counts(state.seats.rows(batch_id, asked), admission.seat_counts(new_stored), "slot_id", "stored_seats")
        # Pairs held since earlier batches have no id and no time, so they come first.
        known = arrived.where("booked_at is not null").unionByName(state.pairs.rows(batch_id, asked), allowMissingColumns=True)
        requests = admission.with_earlier(known, F.coalesce(is_stored, F.lit(True))).where(~is_stored)
        decided = materialize(
            admission.admit_against(seats, requests, tables.slots, tables.members).drop("candidate"), "stream-decided"
        )
        write_batch(
            new_stored.withColumn("outcome", F.lit(None).cast("string")).unionByName(decided),
            log_folder, batch_id,
        )
        admitted = decided.where(F.col("outcome") == admission.ADMITTED).select(*columns)

        booked = tables.slots.select(F.col("id").alias("slot_id"), "class_id", "branch_id").join(
            admitted.select("slot_id").distinct(), "slot_id", "left_semi"
        )
        totals = _add_counts(
            state.classes.rows(batch_id, booked.where("class_id is not null")),
            maintenance.class_totals(new_stored, tables.slots, tables.classes),
            "class_id", "stored_bookings",
        )
        machines = materialize(state.machines.rows(batch_id, booked.where("branch_id is not null")), "stream-machines")
        events = materialize(
            maintenance.schedule_against(totals, admitted, tables.slots, tables.classes, machines, threshold),
            "stream-events",
        )
        write_batch(events, events_folder, batch_id)
        taken = events.where(F.col("machine_id").isNotNull()).select(F.col("machine_id").alias("id"))
        state.machines.add(
            machines.join(taken, "id", "left_semi").withColumn("state_id", F.lit(STATE_MAINTENANCE).cast("long")), batch_id
        )
        # For later batches: this batch's stored rows and admissions.
        held = new_stored.unionByName(admitted)
        state.seats.add(admission.seat_counts(held), batch_id)
        state.classes.add(maintenance.class_totals(held, tables.slots, tables.classes), batch_id)
        state.pairs.add(admission.held_pairs(held), batch_id)

    stream = booking_stream(spark, source_folder, files, max_files_per_trigger).dropDuplicates(["id"])
    run_to_end(spark, stream.writeStream.foreachBatch(handle), checkpoint, state_partitions)


def admission_outcomes(spark: SparkSession, output_folder: str) -> DataFrame:
    """``booking_id, outcome`` for every request the stream has handled."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(output_folder, "log"))
    return log.where(F.col("outcome").isNotNull()).select(F.col("id").alias("booking_id"), "outcome")


def maintenance_events(spark: SparkSession, output_folder: str) -> DataFrame:
    """One row per firing the stream has handled."""
    return spark.read.schema(_EVENT_SCHEMA).parquet(os.path.join(output_folder, "events")).select(
        "booking_id", "class_id", "class_bookings", "branch_id", "machine_id"
    )


def current_machines(spark: SparkSession, output_folder: str) -> DataFrame:
    """The machines as the stream's last micro-batch left them, each once."""
    return machine_list(spark, output_folder).rows().select(*SCHEMAS["machines"].fieldNames())


# ---------------------------------------------------------------- bookings per day

#: A day closes once a booking made so long after its end has been seen.
CLOSING_DELAY = dt.timedelta(hours=24)


def daily_totals(spark: SparkSession, output_folder: str) -> BatchTable:
    """``branch_id, booked_on, bookings, late``, as of the last micro-batch."""
    return BatchTable(
        spark, os.path.join(output_folder, "totals"), "branch_id long, booked_on date, bookings long, late long",
        "booked_on", summed("branch_id", "booked_on"),
    )


def daily_bookings_stream(
    spark: SparkSession, source_folder: str, tables: Tables, output_folder: str, checkpoint: str,
    files: str = BOOKING_FILES, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Count bookings per branch and day as they arrive; returns the current totals.

    A booking is late if its day was closed by an earlier micro-batch. A watermark would drop
    such rows, so the latest ``booked_at`` seen is kept here instead, and late bookings are
    counted and also written to ``late``. ``closed`` gets the counts of each day when it closes.
    """
    totals = daily_totals(spark, output_folder)
    clock = BatchTable(
        spark, os.path.join(output_folder, "clock"), "one int, seen timestamp_ntz", "one",
        lambda rows: rows.groupBy("one").agg(F.max("seen").alias("seen")), buckets=1,
    )
    branches = tables.slots.select(F.col("id").alias("slot_id"), "branch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with intermediate_scope(batch.sparkSession):
            arrived = materialize(
                batch.withColumn("booked_on", F.to_date("booked_at")).join(branches, "slot_id", "left"), "daily-arrivals"
            )
            before = clock.rows(batch_id).select(F.max("seen")).first()[0]
            newest_seen = arrived.select(F.max("booked_at")).first()[0]
            if newest_seen is None:
                return
            after = max(newest_seen, before or newest_seen)

            def closed(at: dt.datetime | None) -> F.Column:
                return F.lit(False) if at is None else F.col("booked_on") < F.to_date(ts_lit(at - CLOSING_DELAY))

            late = arrived.where(closed(before))
            write_batch(late.select(*SCHEMAS["bookings"].fieldNames(), "branch_id"), os.path.join(output_folder, "late"), batch_id)
            totals.add(
                arrived.groupBy("branch_id", "booked_on").agg(
                    F.count(F.lit(1)).alias("bookings"), F.sum(closed(before).cast("long")).alias("late")
                ), batch_id,
            )
            clock.add(batch.sparkSession.createDataFrame([(1, after)], "one int, seen timestamp_ntz"), batch_id)
            closing = totals.rows(batch_id + 1).where(closed(after) & ~closed(before))
            write_batch(closing, os.path.join(output_folder, "closed"), batch_id)

    stream = booking_stream(spark, source_folder, files, max_files_per_trigger).dropDuplicates(["id"])
    run_to_end(spark, stream.writeStream.foreachBatch(handle), checkpoint, state_partitions)
    return totals.rows()


# ---------------------------------------------------------------- packaged runs over a table folder

# A table folder holds the whole booking log as one file.
TABLE_FILE = "bookings.parquet"


def _state_partitions(spark: SparkSession) -> int:
    """One state partition per core the cluster offers."""
    return spark.sparkContext.defaultParallelism


def stream_ingest_bookings_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_ingest_bookings")
    return ingest_bookings(
        spark, folder, os.path.join(run, "bookings"), os.path.join(run, "checkpoint"), TABLE_FILE,
        state_partitions=_state_partitions(spark),
    )


def stream_class_popularity_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_class_popularity")
    return class_popularity_stream(
        spark, folder, Tables(spark, folder), os.path.join(run, "counts"), os.path.join(run, "checkpoint"),
        TABLE_FILE, state_partitions=_state_partitions(spark),
    )


def _admission_run(spark: SparkSession, folder: str, name: str) -> str:
    from turnstile.plans.catalog import MAINTENANCE_THRESHOLD, REQUEST_CUTOFF

    run = run_folder(spark, name)
    admission_stream(
        spark, folder, Tables(spark, folder), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
        REQUEST_CUTOFF, MAINTENANCE_THRESHOLD, TABLE_FILE, state_partitions=_state_partitions(spark),
    )
    return os.path.join(run, "out")


def stream_admit_bookings_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return admission_outcomes(spark, _admission_run(spark, folder, "stream_admit_bookings"))


def stream_schedule_maintenance_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance_events(spark, _admission_run(spark, folder, "stream_schedule_maintenance"))


def stream_current_machines_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return current_machines(spark, _admission_run(spark, folder, "stream_current_machines"))


def stream_daily_bookings_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_daily_bookings")
    return daily_bookings_stream(
        spark, folder, Tables(spark, folder), os.path.join(run, "out"), os.path.join(run, "checkpoint"), TABLE_FILE,
        state_partitions=_state_partitions(spark),
    )


DAILY_BOOKINGS_SQL = """
SELECT s.branch_id, CAST(b.booked_at AS DATE) AS booked_on, count(*) AS bookings, CAST(0 AS BIGINT) AS late
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN slots s ON s.id = b.slot_id GROUP BY ALL
"""

# Final results of the packaged streams once the whole booking log has been read.
INGESTED_BOOKINGS_SQL = "SELECT DISTINCT id, member_id, slot_id, booked_at FROM bookings"
STREAMED_CLASS_POPULARITY_SQL = """
SELECT c.name AS class_name, count(DISTINCT b.id) AS bookings
FROM bookings b JOIN slots s ON s.id = b.slot_id JOIN classes c ON c.id = s.class_id
GROUP BY c.name
"""
