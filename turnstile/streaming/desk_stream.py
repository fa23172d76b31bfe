"""The front desk as a stream: sign-ups and cancellations handled as they arrive.

Each micro-batch is handled after all earlier ones, its requests in ``request_id`` order, by
the rules of ``registration`` and ``cancellation``. What a batch has to know of earlier ones
lies in tables in buckets (see ``batch_table``), of which it reads only those it asks for:

- ``emails``: the e-mails of all members, those that the stream registered included;
- ``last_ids``: the largest id of members, memberships and payments;
- ``bookings``: the stored bookings without the cancelled ones. A cancelled booking stays as
  a row that is marked as gone until its bucket is merged, and readers never see it.

A batch that is repeated after a failure starts from the state before it and writes the same
outcomes, ids and rows in place of its own.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import cancellation, registration
from turnstile.sources.schema import SCHEMAS
from turnstile.sources.tables import Tables
from turnstile.sources.workspace import intermediate_scope, materialize, run_folder
from turnstile.streaming.batch_table import START, BatchTable, different, newest
from turnstile.streaming.bookings_stream import BATCH, run_to_end, table_stream, write_batch

REQUEST_FILES = "desk_requests*.parquet"
NEW_ROWS = ("members", "memberships", "payments")
_LOG_SCHEMA = f"request_id long, kind string, outcome string, member_id long, {BATCH} long"


def stored_bookings(spark: SparkSession, output_folder: str) -> BatchTable:
    """The bookings with their cancellations; ``gone`` marks the cancelled ones."""
    return BatchTable(
        spark, os.path.join(output_folder, "bookings"),
        "id long, member_id long, slot_id long, booked_at timestamp_ntz, gone boolean", "id", newest("id"),
    )


def remaining_bookings(spark: SparkSession, output_folder: str) -> DataFrame:
    """The bookings that no request has cancelled so far, each once."""
    return stored_bookings(spark, output_folder).rows().where("not gone").drop("gone")


def desk_stream(
    spark: SparkSession, source_folder: str, tables: Tables, output_folder: str, checkpoint: str, as_of: str | dt.datetime,
    files: str = REQUEST_FILES, max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Handle the requests that have arrived since the last run; returns all outcomes so far.

    Reads ``desk_requests`` as a stream; ``tables`` are static, so cancellations look only at
    the memberships given. Requests of other kinds are ignored, and a request delivered again
    has no second outcome. Sinks: ``log``, new rows of ``members``, ``memberships`` and
    ``payments``, and the bookings that remain (``remaining_bookings``).
    """
    emails = BatchTable(spark, os.path.join(output_folder, "state", "emails"), "email string", "email", different)
    last_ids = BatchTable(
        spark, os.path.join(output_folder, "state", "last_ids"), "name string, id long", "name",
        lambda rows: rows.groupBy("name").agg(F.max("id").alias("id")), buckets=1,
    )
    bookings = stored_bookings(spark, output_folder)
    if last_ids.is_new():  # written last, so a start that was broken off begins again
        emails.add(tables.members.select("email").distinct(), START)
        bookings.add(tables.once("bookings").withColumn("gone", F.lit(False)), START)
        largest = [getattr(tables, name).select(F.lit(name).alias("name"), F.max("id").alias("id")) for name in NEW_ROWS]
        last_ids.add(largest[0].unionAll(largest[1]).unionAll(largest[2]), START)

    def sign_up(requests: DataFrame, batch_id: int) -> DataFrame:
        asked = registration.signup_requests(requests)
        largest = last_ids.rows(batch_id)
        known = largest.where("name = 'members'").select("id", F.lit(None).cast("string").alias("email")).unionByName(
            emails.rows(batch_id, asked.where("email is not null")).select(F.lit(None).cast("long").alias("id"), "email")
        )
        made = registration.register_members(
            asked, known, tables.branches, tables.plans, tables.payment_methods,
            largest.where("name = 'memberships'"), largest.where("name = 'payments'"), as_of,
        )
        for name in NEW_ROWS:
            write_batch(made[name].select(*SCHEMAS[name].fieldNames()), os.path.join(output_folder, name), batch_id)
        emails.add(made["members"].select("email"), batch_id)
        new_ids = [made[name].select(F.lit(name).alias("name"), "id") for name in NEW_ROWS]
        added = new_ids[0].unionAll(new_ids[1]).unionAll(new_ids[2]).groupBy("name").agg(F.max("id").alias("id"))
        last_ids.add(added, batch_id)
        return made["outcomes"].select("request_id", F.lit("signup").alias("kind"), "outcome", "member_id")

    def cancel(requests: DataFrame, batch_id: int) -> DataFrame:
        asked = cancellation.cancel_requests(requests)
        named = asked.where("booking_id is not null").select(F.col("booking_id").alias("id"))
        held = materialize(bookings.rows(batch_id, named).where("not gone"), "asked-bookings")
        decided = materialize(
            cancellation.decide_cancellations(asked, held.drop("gone"), tables.slots, tables.memberships, as_of), "cancellations"
        )
        cancelled = decided.where(F.col("outcome") == cancellation.CANCELLED).select(F.col("booking_id").alias("id"))
        bookings.add(held.join(cancelled, "id", "left_semi").withColumn("gone", F.lit(True)), batch_id)
        return decided.select("request_id", F.lit("cancel").alias("kind"), "outcome", F.lit(None).cast("long").alias("member_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with intermediate_scope(batch.sparkSession):
            requests = materialize(batch, "desk-requests")
            outcomes = sign_up(requests, batch_id).unionByName(cancel(requests, batch_id))
            write_batch(outcomes, os.path.join(output_folder, "log"), batch_id)

    stream = table_stream(spark, source_folder, "desk_requests", files, max_files_per_trigger).dropDuplicates(["request_id"])
    run_to_end(spark, stream.writeStream.foreachBatch(handle), checkpoint, state_partitions)
    return spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(output_folder, "log")).drop(BATCH)


def stream_desk_requests_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    from turnstile.plans.catalog import AS_OF

    run = run_folder(spark, "stream_desk_requests")
    return desk_stream(
        spark, folder, Tables(spark, folder), os.path.join(run, "out"), os.path.join(run, "checkpoint"), AS_OF,
        "desk_requests.parquet", state_partitions=spark.sparkContext.defaultParallelism,
    )
