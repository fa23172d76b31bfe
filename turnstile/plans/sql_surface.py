"""SQL access to the reports: named views and functions callable from Spark SQL.

``register_views`` makes the directory, popularity, history and status
reports queryable by name. ``register_functions`` adds

* ``total_paid(member_id)`` - lifetime total paid, 0.00 for an unknown id;
* ``membership_status(member_id)`` - four-way status at the registration
  clock, ``SIN MEMBRESIA`` for an unknown id;
* ``booked_classes(member_id)`` - a table function of the member's booked
  classes, usable in ``FROM`` and laterally per member.

The functions are SQL functions over registered views, so Spark inlines and
decorrelates them into joins: calling one per member row does not run one
query per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from turnstile.functions.columns import timestamp_value
from turnstile.operators import classes, members, payments
from turnstile.plans.catalog import AS_OF
from turnstile.sources.tables import Tables

VIEWS = ("member_directory", "class_popularity", "class_history", "member_status_report")


def register_tables(spark: SparkSession, tables: Tables) -> None:
    """Each stored table as a temporary view under its own name."""
    for name in ("members", "branches", "staff", "plans", "payment_methods", "memberships",
                 "classes", "slots", "bookings", "payments", "machines", "desk_requests"):
        getattr(tables, name).createOrReplaceTempView(name)


def register_views(spark: SparkSession, tables: Tables, as_of: str | dt.datetime) -> None:
    """The four reports as temporary views named after them."""
    t = tables
    members.member_directory(t.members, t.branches).createOrReplaceTempView("member_directory")
    classes.class_popularity(t.bookings, t.slots, t.classes).createOrReplaceTempView("class_popularity")
    classes.class_history(t.members, t.bookings, t.slots, t.classes, t.staff, t.branches).createOrReplaceTempView(
        "class_history"
    )
    members.member_status_report(t.members, t.memberships, t.plans, as_of).createOrReplaceTempView(
        "member_status_report"
    )


def register_functions(spark: SparkSession, tables: Tables, as_of: str | dt.datetime) -> None:
    """``total_paid``, ``membership_status`` and ``booked_classes`` as SQL functions.

    ``booked_classes`` selects from the view ``member_booked_classes``. The stored tables are
    registered as views under their own names too.
    """
    t = tables
    register_tables(spark, tables)
    today = timestamp_value(as_of).date().isoformat()
    payments.payment_totals(t.payments).join(
        t.members.selectExpr("id AS member_id"), "member_id", "left_semi"
    ).createOrReplaceTempView("member_payment_totals")
    members.latest_end_dates(t.memberships).join(
        t.members.selectExpr("id AS member_id"), "member_id", "left_semi"
    ).createOrReplaceTempView("member_latest_end")
    classes.member_booked_classes(t.members, t.bookings, t.slots, t.classes).createOrReplaceTempView("member_booked_classes")
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION total_paid(member BIGINT) RETURNS DECIMAL(20,2)
        RETURN SELECT COALESCE(max(p.total_paid), CAST(0 AS DECIMAL(20,2)))
               FROM member_payment_totals p WHERE p.member_id = member
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION membership_status(member BIGINT) RETURNS STRING
        RETURN SELECT CASE
                 WHEN max(l.latest_end) IS NULL THEN 'SIN MEMBRESIA'
                 WHEN max(l.latest_end) < DATE '{today}' THEN 'VENCIDA'
                 WHEN max(l.latest_end) < add_months(DATE '{today}', 1) THEN 'A PUNTO DE VENCER'
                 ELSE 'VIGENTE' END
               FROM member_latest_end l WHERE l.member_id = member
        """
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION booked_classes(member BIGINT)
        RETURNS TABLE (member_id BIGINT, booking_id BIGINT, class_name STRING, class_date DATE,
                       start_time INT, end_time INT)
        RETURN SELECT b.member_id, b.booking_id, b.class_name, b.class_date, b.start_time, b.end_time
               FROM member_booked_classes b WHERE b.member_id = member
        """
    )


def named_views(spark: SparkSession, tables: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Register the report views and list them with their row counts, read by name."""
    register_views(spark, tables, as_of)
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEWS)
    )


def members_through_functions(spark: SparkSession, tables: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Every member with total paid and status, both computed by the SQL functions."""
    register_functions(spark, tables, as_of)
    return spark.sql(
        "SELECT id AS member_id, name, total_paid(id) AS total_paid, membership_status(id) AS status "
        "FROM members"
    )


def booked_classes_through_function(spark: SparkSession, tables: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Every member's booked classes, from the table function called laterally per member."""
    register_functions(spark, tables, as_of)
    return spark.sql("SELECT c.* FROM members m, LATERAL booked_classes(m.id) c")


def named_views_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return named_views(spark, Tables(spark, folder), AS_OF)


def scalar_functions_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return members_through_functions(spark, Tables(spark, folder), AS_OF)


def table_function_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    return booked_classes_through_function(spark, Tables(spark, folder), AS_OF)


MEMBERS_THROUGH_FUNCTIONS_SQL = f"""
SELECT t.member_id, t.name, t.total_paid, s.status
FROM ({payments.MEMBER_TOTAL_WITH_NAME_SQL}) t JOIN ({members.MEMBERSHIP_STATUS_SQL}) s ON s.member_id = t.member_id
"""
BOOKED_CLASSES_THROUGH_FUNCTION_SQL = classes.MEMBER_BOOKED_CLASSES_SQL
