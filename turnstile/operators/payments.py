"""Payment reports: member totals, revenue by branch and month, method mix.

Payments may arrive twice with identical values, so every report counts a
payment id once. Sums stay exact decimals, widened to ``decimal(20,2)`` so a
very large member total cannot overflow and fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import money_total, zero_money
from turnstile.sources.tables import once_per_key


def payment_totals(payments: DataFrame) -> DataFrame:
    """``member_id, total_paid`` for every member id that has payments."""
    return (
        once_per_key(payments)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(money_total(F.col("amount")).alias("total_paid"))
    )


def member_payment_total(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Lifetime total paid by every member; 0.00 without payments."""
    return (
        members.select(F.col("id").alias("member_id"))
        .join(payment_totals(payments), "member_id", "left")
        .select("member_id", F.coalesce("total_paid", zero_money()).alias("total_paid"))
    )


MEMBER_PAYMENT_TOTAL_SQL = """
SELECT m.id AS member_id, COALESCE(t.total, CAST(0 AS DECIMAL(20,2))) AS total_paid
FROM members m LEFT JOIN (
  SELECT member_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total
  FROM (SELECT DISTINCT * FROM payments) GROUP BY member_id) t ON t.member_id = m.id
"""


def member_total_with_name(members: DataFrame, payments: DataFrame) -> DataFrame:
    return (
        members.select(F.col("id").alias("member_id"), "name")
        .join(payment_totals(payments), "member_id", "left")
        .select("member_id", "name", F.coalesce("total_paid", zero_money()).alias("total_paid"))
    )


MEMBER_TOTAL_WITH_NAME_SQL = """
SELECT m.id AS member_id, m.name, COALESCE(t.total, CAST(0 AS DECIMAL(20,2))) AS total_paid
FROM members m LEFT JOIN (
  SELECT member_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total
  FROM (SELECT DISTINCT * FROM payments) GROUP BY member_id) t ON t.member_id = m.id
"""


def branch_revenue_by_month(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Payments and revenue per member home branch and calendar month."""
    home = members.select(F.col("id").alias("member_id"), "branch_id")
    return (
        once_per_key(payments)
        .join(home, "member_id", "left")
        .groupBy("branch_id", F.trunc(F.col("paid_at").cast("date"), "month").alias("pay_month"))
        .agg(F.count(F.lit(1)).alias("payments"), money_total(F.col("amount")).alias("revenue"))
    )


BRANCH_REVENUE_BY_MONTH_SQL = """
SELECT m.branch_id, CAST(date_trunc('month', p.paid_at) AS DATE) AS pay_month,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN members m ON m.id = p.member_id
GROUP BY 1, 2
"""


def payment_method_mix(payments: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Number and amount of payments per method name (ids sharing a name merge)."""
    # payment_methods is a fixed catalogue of a handful of rows.
    names = (
        payment_methods.select(F.col("id").alias("method_id"), F.col("name").alias("method_name"))
    )
    return (
        once_per_key(payments)
        .join(names, "method_id", "left")
        .groupBy("method_name")
        .agg(F.count(F.lit(1)).alias("payments"), money_total(F.col("amount")).alias("amount"))
    )


PAYMENT_METHOD_MIX_SQL = """
SELECT pm.name AS method_name, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN payment_methods pm ON pm.id = p.method_id
GROUP BY 1
"""


def revenue_by_plan_month(memberships: DataFrame, plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Memberships sold, how many were paid and their revenue, per plan and month of the start date.

    A payment fits a membership of the same member if it was made on the start date and
    equals the plan's price. Where several fit, they pair up in the order of their ids.
    """
    fit = ["member_id", "day", "amount"]
    turn = Window.partitionBy(*fit).orderBy("id")  # one member's purchases of one day
    sold = memberships.join(
        plans.select(F.col("id").alias("plan_id"), F.col("price").alias("amount")), "plan_id", "left"
    ).select("id", "member_id", "plan_id", F.col("start_date").alias("day"), "amount")
    paid = once_per_key(payments.select(
        "id", "member_id", F.to_date("paid_at").alias("day"), "amount"
    )).where("member_id is not null").withColumn("turn", F.row_number().over(turn))
    priced = sold.where("amount is not null").withColumn("turn", F.row_number().over(turn))
    matched = priced.join(paid.select(*fit, "turn", F.lit(True).alias("paid")), [*fit, "turn"], "left")
    every = matched.select("plan_id", "day", "paid", "amount").unionAll(
        sold.where("amount is null").select("plan_id", "day", F.lit(None).cast("boolean"), "amount")
    )
    return every.groupBy("plan_id", F.trunc("day", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("memberships"), F.count("paid").alias("paid"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


REVENUE_BY_PLAN_MONTH_SQL = """
WITH sold AS (
  SELECT m.*, price, row_number() OVER (PARTITION BY member_id, start_date, price ORDER BY m.id) AS turn
  FROM memberships m LEFT JOIN plans ON plans.id = plan_id),
given AS (
  SELECT member_id, amount, CAST(paid_at AS DATE) AS day,
         row_number() OVER (PARTITION BY member_id, CAST(paid_at AS DATE), amount ORDER BY id) AS turn
  FROM (SELECT DISTINCT * FROM payments))
SELECT plan_id, CAST(date_trunc('month', start_date) AS DATE) AS sale_month, count(*) AS memberships,
       count(amount) AS paid, CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
FROM sold LEFT JOIN given ON given.member_id = sold.member_id AND day = start_date AND amount = price AND given.turn = sold.turn
GROUP BY 1, 2
"""
