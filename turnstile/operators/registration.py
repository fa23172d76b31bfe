"""Bulk onboarding: sign-up requests become a member, a membership and a payment.

Requests are handled as if one at a time in ``request_id`` order at the clock
``as_of``. The first failing rule decides:

1. ``TOO_LONG`` - name or e-mail over 100 characters, or phone over 15
   (trailing spaces not counted);
2. ``MISSING_FIELD`` - no name, e-mail or birth date;
3. ``DUPLICATE_EMAIL`` - the e-mail (exact text) belongs to a member or to an
   earlier registered request;
4. ``UNKNOWN_BRANCH`` - a branch id that matches no branch;
5. ``UNKNOWN_PLAN`` - no plan id, or one that matches no plan;
6. ``REGISTERED`` - all three rows are created; otherwise none is.

Set form: apart from rule 3's "earlier registered request", every rule looks
at one request only. The request that registers an e-mail is the first one
passing all the other rules (a per-e-mail minimum, found by partial
aggregation); later requests with that e-mail that get past rules 1 and 2
are duplicates. Registered requests then get consecutive ids after each
table's largest id, numbered by ``number_rows`` (balanced, never one task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import (
    CASH,
    NAME_LIMIT,
    PHONE_LIMIT,
    date_lit,
    timestamp_value,
    trimmed_length,
)
from turnstile.functions.messages import signup_message
from turnstile.operators.ordering import number_rows
from turnstile.sources.tables import once_per_key
from turnstile.sources.workspace import materialize

TOO_LONG = "TOO_LONG"
MISSING_FIELD = "MISSING_FIELD"
DUPLICATE_EMAIL = "DUPLICATE_EMAIL"
UNKNOWN_BRANCH = "UNKNOWN_BRANCH"
UNKNOWN_PLAN = "UNKNOWN_PLAN"
REGISTERED = "REGISTERED"

SIGNUP_COLUMNS = ("request_id", "name", "email", "branch_id", "phone", "birth_date", "plan_id", "method_name")


def signup_requests(desk_requests: DataFrame) -> DataFrame:
    """One row per sign-up request with its form fields."""
    return once_per_key(desk_requests.where(F.col("kind") == "signup").select(*SIGNUP_COLUMNS))


def resolve_payment_methods(requests: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """``method_id`` and ``matched`` for each request's ``method_name``.

    The lowest method id whose name equals the text exactly; otherwise the
    lowest id named ``Efectivo`` (cash), or NULL when there is none.
    """
    # payment_methods is a fixed catalogue of a handful of rows.
    by_name = (
        payment_methods.where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("method_name"))
        .agg(F.min("id").alias("_exact_id"))
    )
    cash_id = payment_methods.where(F.col("name") == CASH).select(F.min("id")).scalar()
    return (
        requests.join(by_name, "method_name", "left")
        .withColumn("matched", F.col("_exact_id").isNotNull())
        .withColumn("method_id", F.coalesce(F.col("_exact_id"), cash_id))
        .drop("_exact_id")
    )


def decide_signups(
    requests: DataFrame, members: DataFrame, branches: DataFrame, plans: DataFrame, order: str = "request_id"
) -> DataFrame:
    """The requests with ``outcome`` and, from ``plans``, ``price`` and ``duration_days``.

    They are handled by ``order``, a column without repeats.
    """
    asked = requests.where(F.col("email").isNotNull()).select("email").distinct()
    taken = (
        members.select("email").join(asked, "email", "left_semi").distinct().withColumn("_taken", F.lit(True))
    )
    known_branches = branches.select(F.col("id").alias("branch_id")).withColumn("_branch_ok", F.lit(True))
    # plans is a fixed catalogue of a handful of rows.
    plan_terms = plans.select(F.col("id").alias("plan_id"), "price", "duration_days")
    checked = (
        requests.join(taken, "email", "left")
        .join(known_branches, "branch_id", "left")
        .join(plan_terms, "plan_id", "left")
    )
    too_long = (
        (trimmed_length(F.col("name")) > NAME_LIMIT)
        | (trimmed_length(F.col("email")) > NAME_LIMIT)
        | (trimmed_length(F.col("phone")) > PHONE_LIMIT)
    )
    too_long = F.coalesce(too_long, F.lit(False))
    missing = F.col("name").isNull() | F.col("email").isNull() | F.col("birth_date").isNull()
    email_taken = F.col("_taken").isNotNull()
    bad_branch = F.col("branch_id").isNotNull() & F.col("_branch_ok").isNull()
    bad_plan = F.col("plan_id").isNull() | F.col("duration_days").isNull()
    first_rules = (
        F.when(too_long, F.lit(TOO_LONG)).when(missing, F.lit(MISSING_FIELD)).when(email_taken, F.lit(DUPLICATE_EMAIL))
    )
    checked = checked.withColumn(
        "_own",
        first_rules.when(bad_branch, F.lit(UNKNOWN_BRANCH))
        .when(bad_plan, F.lit(UNKNOWN_PLAN))
        .otherwise(F.lit(REGISTERED)),
    )
    # The first request passing every rule takes the e-mail; later ones are duplicates.
    takers = (
        checked.where(F.col("_own") == REGISTERED)
        .groupBy("email")
        .agg(F.min(order).alias("_taker"))
    )
    later_duplicate = (F.col("_taker").isNotNull()) & (F.col(order) > F.col("_taker"))
    outcome = (
        F.when(F.col("_own").isin(TOO_LONG, MISSING_FIELD, DUPLICATE_EMAIL), F.col("_own"))
        .when(later_duplicate, F.lit(DUPLICATE_EMAIL))
        .otherwise(F.col("_own"))
    )
    return (
        checked.join(takers, "email", "left")
        .withColumn("outcome", outcome)
        .select(*requests.columns, "price", "duration_days", "outcome")
    )


def register_members(
    requests: DataFrame,
    members: DataFrame,
    branches: DataFrame,
    plans: DataFrame,
    payment_methods: DataFrame,
    memberships: DataFrame,
    payments: DataFrame,
    as_of: str | dt.datetime | Column,
    partitions: int | None = None,
    order: str = "request_id",
) -> dict[str, DataFrame]:
    """Decide every sign-up and build the rows to append.

    ``as_of`` is one time for all or a column of ``requests``; ``order`` is the column they
    are handled by.

    Returns ``outcomes`` (``request_id, outcome, member_id, message``) and the new
    ``members``, ``memberships`` and ``payments`` rows. The decisions and the
    accepted set are each written once, so the three appends and the outcome
    log all come from the same decision.
    """
    start = as_of.cast("date") if isinstance(as_of, Column) else date_lit(timestamp_value(as_of))
    decided = materialize(decide_signups(requests, members, branches, plans, order), "signups-decided")
    accepted = decided.where(F.col("outcome") == REGISTERED)
    accepted = resolve_payment_methods(accepted, payment_methods)
    accepted = number_rows(accepted, [order], start=0, name="_seq", partitions=partitions)
    next_member = members.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    next_membership = memberships.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    next_payment = payments.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    accepted = (
        accepted.withColumn("member_id", next_member + F.col("_seq") + 1)
        .withColumn("membership_id", next_membership + F.col("_seq") + 1)
        .withColumn("payment_id", next_payment + F.col("_seq") + 1)
    )
    accepted = materialize(accepted, "signups-accepted")
    outcomes = decided.select("request_id", "outcome", "name", "email", "branch_id", "plan_id").join(
        accepted.select("request_id", "member_id"), "request_id", "left"
    )
    outcomes = outcomes.select(
        "request_id",
        "outcome",
        "member_id",
        signup_message(
            F.col("outcome"), F.col("request_id"), F.col("name"), F.col("email"), F.col("branch_id"),
            F.col("plan_id"), F.col("member_id"),
        ).alias("message"),
    )
    new_members = accepted.select(
        F.col("member_id").alias("id"), "name", "email", "branch_id", "phone", "birth_date",
        start.alias("registered_on"),
    )
    new_memberships = accepted.select(
        F.col("membership_id").alias("id"),
        "member_id",
        "plan_id",
        start.alias("start_date"),
        F.date_add(start, F.col("duration_days")).alias("end_date"),
    )
    new_payments = accepted.select(
        F.col("payment_id").alias("id"),
        "member_id",
        F.col("price").alias("amount"),
        start.cast("timestamp_ntz").alias("paid_at"),
        "method_id",
    )
    return {
        "outcomes": outcomes,
        "members": new_members,
        "memberships": new_memberships,
        "payments": new_payments,
    }


def assign_ids(rows: DataFrame, table: DataFrame, order: list[str], name: str = "new_id",
               partitions: int | None = None) -> DataFrame:
    """Give ``rows`` consecutive ids after ``table``'s largest id, in ``order``."""
    top = table.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return number_rows(rows, order, start=top + 1, name=name, partitions=partitions)


ASSIGN_IDS_SQL = """
SELECT request_id, (SELECT max(id) FROM members) + row_number() OVER (ORDER BY request_id) AS new_id
FROM (SELECT DISTINCT request_id FROM desk_requests WHERE kind = 'signup')
"""

RESOLVE_PAYMENT_METHODS_SQL = """
SELECT r.request_id, r.method_name, COALESCE(e.id, (SELECT min(id) FROM payment_methods WHERE name = 'Efectivo')) AS method_id,
       e.id IS NOT NULL AS matched
FROM (SELECT DISTINCT request_id, method_name FROM desk_requests WHERE kind = 'signup') r
LEFT JOIN (SELECT name, min(id) AS id FROM payment_methods GROUP BY name) e ON e.name = r.method_name
"""
