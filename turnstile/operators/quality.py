"""Integrity rules of the operational store, run as data-quality checks.

Parquet tables enforce no keys or CHECK constraints, so each rule of the
source schema becomes a query returning one row per violation:
``table_name, column_name, row_id``. ``integrity_report`` runs all of them
and tags each row with its rule.

Row-level rules (required values, positive amounts, period order, text
length) are evaluated in a single pass per table: every row yields the array
of rules it breaks, which is exploded and filtered. The references of a table
are checked in one scan of it too, by chained left joins to the parents' ids.
Keys, uniqueness and totals use aggregations, whose partial aggregation keeps
hot keys cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.columns import NAME_LIMIT, PHONE_LIMIT, fits_money, trimmed_length
from turnstile.operators.payments import payment_totals
from turnstile.sources.schema import STORED_TABLES

# Required (NOT NULL) columns of each table, besides its id.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "branches": ("name", "address"),
    "members": ("name", "email", "birth_date", "registered_on"),
    "staff": ("name", "email"),
    "plans": ("name", "price", "duration_days"),
    "payment_methods": ("name",),
    "memberships": ("member_id", "plan_id", "start_date", "end_date"),
    "classes": ("name",),
    "slots": ("class_date", "start_time", "end_time", "capacity"),
    "bookings": ("booked_at",),
    "payments": ("amount", "paid_at"),
    "machines": ("name", "price"),
}

# Columns that must be above zero.
POSITIVE: dict[str, tuple[str, ...]] = {
    "plans": ("price", "duration_days"),
    "slots": ("capacity",),
    "payments": ("amount",),
    "machines": ("price",),
}

# (start, end) pairs where the end must be strictly after the start.
PERIOD_ORDER: dict[str, tuple[str, str]] = {
    "memberships": ("start_date", "end_date"),
    "slots": ("start_time", "end_time"),
}

# Longest allowed text, in characters, trailing spaces not counted.
MAX_LENGTH: dict[str, tuple[tuple[str, int], ...]] = {
    "branches": (("name", NAME_LIMIT), ("phone", PHONE_LIMIT)),
    "members": (("name", NAME_LIMIT), ("email", NAME_LIMIT), ("phone", PHONE_LIMIT)),
    "staff": (("name", NAME_LIMIT), ("email", NAME_LIMIT), ("phone", PHONE_LIMIT)),
    "plans": (("name", NAME_LIMIT),),
    "payment_methods": (("name", NAME_LIMIT),),
    "classes": (("name", NAME_LIMIT),),
    "machines": (("name", NAME_LIMIT),),
}

# (table, column, referenced table); references always point at ``id``.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("members", "branch_id", "branches"),
    ("staff", "branch_id", "branches"),
    ("slots", "branch_id", "branches"),
    ("machines", "branch_id", "branches"),
    ("memberships", "member_id", "members"),
    ("bookings", "member_id", "members"),
    ("payments", "member_id", "members"),
    ("memberships", "plan_id", "plans"),
    ("slots", "class_id", "classes"),
    ("slots", "staff_id", "staff"),
    ("bookings", "slot_id", "slots"),
    ("payments", "method_id", "payment_methods"),
)

UNIQUE_EMAIL_TABLES = ("members", "staff")
VIOLATION_COLUMNS = ("table_name", "column_name", "row_id")
REPORT_COLUMNS = ("rule",) + VIOLATION_COLUMNS

TableSource = Callable[[str], DataFrame]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_rules(table: str, rules: Iterable[str]) -> list[tuple[str, str, Column]]:
    """(rule, column, violated) triples of the row-level rules of one table."""
    out: list[tuple[str, str, Column]] = []
    rules = set(rules)
    if "not_null" in rules:
        out += [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
    if "positive" in rules:
        out += [("positive", c, F.col(c) <= 0) for c in POSITIVE.get(table, ())]
    if "period_order" in rules and table in PERIOD_ORDER:
        start, end = PERIOD_ORDER[table]
        out.append(("period_order", end, F.col(end) <= F.col(start)))
    if "max_length" in rules:
        out += [("max_length", c, trimmed_length(F.col(c)) > n) for c, n in MAX_LENGTH.get(table, ())]
    return out


def row_rule_violations(
    df: DataFrame, table: str, rules: Iterable[str], distinct: bool = True
) -> DataFrame | None:
    """Violations of row-level rules in one scan of ``df``: ``rule, table_name, column_name, row_id``.

    Identical repeated rows give one output row (unless ``distinct`` is off
    because the caller removes repeats itself). NULL comparisons pass.
    """
    checks = row_rules(table, rules)
    if not checks:
        return None
    broken = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in checks
        ]
    )
    rows = df.select(
        F.col("id").alias("row_id"), F.explode(F.filter(broken, lambda v: v.isNotNull())).alias("v")
    ).select(
        F.col("v.rule").alias("rule"),
        F.lit(table).alias("table_name"),
        F.col("v.column_name").alias("column_name"),
        "row_id",
    )
    return rows.distinct() if distinct else rows


def _row_rule_check(tables: TableSource, rule: str) -> DataFrame:
    frames = [row_rule_violations(tables(t), t, [rule]) for t in STORED_TABLES]
    return _union(f for f in frames if f is not None).select(*VIOLATION_COLUMNS)


def check_not_null(tables: TableSource) -> DataFrame:
    return _row_rule_check(tables, "not_null")


def check_positive(tables: TableSource) -> DataFrame:
    return _row_rule_check(tables, "positive")


def check_period_order(tables: TableSource) -> DataFrame:
    return _row_rule_check(tables, "period_order")


def check_max_length(tables: TableSource) -> DataFrame:
    return _row_rule_check(tables, "max_length")


def primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    """Ids held by two or more rows (copies count), and one NULL row if any id is NULL."""
    return (
        df.groupBy("id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("id").isNull() | (F.col("_rows") > 1))
        .select(F.lit(table).alias("table_name"), F.lit("id").alias("column_name"), F.col("id").alias("row_id"))
    )


def check_primary_key(tables: TableSource) -> DataFrame:
    """One row per repeated id (grouping by id already gives each once)."""
    return _union(primary_key_violations(tables(t), t) for t in STORED_TABLES)


def later_repeats(df: DataFrame, columns: list[str], distinct: bool = True) -> DataFrame:
    """Rows (by id) whose non-NULL ``columns`` equal those of a row with a lower id.

    Partial aggregation finds the values that more than one id holds. Only those
    are joined back, so a value held by very many rows is not gathered into one task.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    first = keyed.groupBy(*columns).agg(F.min("id").alias("_first_id"), F.max("id").alias("_last_id")).where(
        "_first_id < _last_id"
    ).drop("_last_id")
    later = keyed.join(first, columns).where(F.col("id") > F.col("_first_id")).select("id")
    return later.distinct() if distinct else later


def check_unique_email(tables: TableSource, distinct: bool = True) -> DataFrame:
    return _union(
        later_repeats(tables(t), ["email"], distinct).select(
            F.lit(t).alias("table_name"), F.lit("email").alias("column_name"), F.col("id").alias("row_id")
        )
        for t in UNIQUE_EMAIL_TABLES
    )


def check_unique_booking(tables: TableSource, distinct: bool = True) -> DataFrame:
    return later_repeats(tables("bookings"), ["member_id", "slot_id"], distinct).select(
        F.lit("bookings").alias("table_name"),
        F.lit("member_id,slot_id").alias("column_name"),
        F.col("id").alias("row_id"),
    )


def table_dangling_references(
    child: DataFrame, table: str, references: list[tuple[str, DataFrame]], distinct: bool = True
) -> DataFrame:
    """All dangling references of one table.

    The distinct keys of all references are held against the parents' ids first.
    Only the short list of unknown keys is then joined to the table's rows, so the
    rows themselves are not shuffled by keys that a third of them may share.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(col).cast("long").alias("key")) for col, _ in references
    ])).alias("reference")
    rows = child.select("id", keys).select("id", "reference.*").where("key is not null")
    known = _union(parent.select(F.lit(col).alias("column_name"), F.col("id").alias("key")) for col, parent in references)
    unknown = rows.select("column_name", "key").distinct().join(known, ["column_name", "key"], "left_anti")
    found = rows.join(unknown, ["column_name", "key"]).select(
        F.lit(table).alias("table_name"), "column_name", F.col("id").alias("row_id")
    )
    return found.distinct() if distinct else found


def check_foreign_keys(tables: TableSource, distinct: bool = True) -> DataFrame:
    children: dict[str, list[tuple[str, DataFrame]]] = {}
    for table, col, parent in FOREIGN_KEYS:
        children.setdefault(table, []).append((col, tables(parent)))
    return _union(
        table_dangling_references(tables(table), table, references, distinct)
        for table, references in children.items()
    )


def check_decimal_range(tables: TableSource) -> DataFrame:
    """Members whose lifetime payment total does not fit ``decimal(10,2)`` (one row each)."""
    totals = payment_totals(tables("payments")).where(~fits_money(F.col("total_paid")))
    members = tables("members").select(F.col("id").alias("member_id"))
    return totals.join(members, "member_id", "left_semi").select(
        F.lit("members").alias("table_name"),
        F.lit("total_paid").alias("column_name"),
        F.col("member_id").alias("row_id"),
    )


# Rules comparing rows, each giving its violations without removing repeats;
# the report removes repeats once, over the union.
SET_CHECKS: dict[str, Callable[[TableSource], DataFrame]] = {
    "primary_key": check_primary_key,
    "unique_email": lambda tables: check_unique_email(tables, distinct=False),
    "unique_booking": lambda tables: check_unique_booking(tables, distinct=False),
    "foreign_keys": lambda tables: check_foreign_keys(tables, distinct=False),
    "decimal_range": check_decimal_range,
}
ROW_RULES = ("not_null", "positive", "period_order", "max_length")


def integrity_report(tables: TableSource) -> DataFrame:
    """Every violation of every rule: ``rule, table_name, column_name, row_id``, without repeats.

    Repeats are removed once, over the union, rather than inside every check.
    """
    row_level = [row_rule_violations(tables(t), t, ROW_RULES, distinct=False) for t in STORED_TABLES]
    set_level = [
        check(tables).select(F.lit(rule).alias("rule"), *VIOLATION_COLUMNS)
        for rule, check in SET_CHECKS.items()
    ]
    return _union([f for f in row_level if f is not None] + set_level).distinct()


# ---------------------------------------------------------------- DuckDB statements of the checks

def _sql_union(parts: list[str]) -> str:
    return "\nUNION\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id FROM {t} WHERE {c} IS NULL"
        for t, cols in NOT_NULL.items()
        for c in cols
    ]
)
CHECK_POSITIVE_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id FROM {t} WHERE {c} <= 0"
        for t, cols in POSITIVE.items()
        for c in cols
    ]
)
CHECK_PERIOD_ORDER_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{e}' AS column_name, id AS row_id FROM {t} WHERE {e} <= {s}"
        for t, (s, e) in PERIOD_ORDER.items()
    ]
)
CHECK_MAX_LENGTH_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id FROM {t} "
        f"WHERE length(rtrim({c}, ' ')) > {n}"
        for t, cols in MAX_LENGTH.items()
        for c, n in cols
    ]
)
CHECK_PRIMARY_KEY_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, 'id' AS column_name, id AS row_id FROM {t} "
        f"GROUP BY id HAVING id IS NULL OR count(*) > 1"
        for t in STORED_TABLES
    ]
)
CHECK_UNIQUE_EMAIL_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, 'email' AS column_name, a.id AS row_id FROM {t} a "
        f"WHERE EXISTS (SELECT 1 FROM {t} b WHERE b.email = a.email AND b.id < a.id)"
        for t in UNIQUE_EMAIL_TABLES
    ]
)
CHECK_UNIQUE_BOOKING_SQL = """
SELECT DISTINCT 'bookings' AS table_name, 'member_id,slot_id' AS column_name, a.id AS row_id FROM bookings a
WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.member_id = a.member_id AND b.slot_id = a.slot_id AND b.id < a.id)
"""
CHECK_FOREIGN_KEYS_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
        for t, c, p in FOREIGN_KEYS
    ]
)
CHECK_DECIMAL_RANGE_SQL = """
SELECT 'members' AS table_name, 'total_paid' AS column_name, m.id AS row_id
FROM members m JOIN (SELECT member_id, sum(amount) AS t FROM (SELECT DISTINCT * FROM payments) GROUP BY 1) p
  ON p.member_id = m.id
WHERE abs(p.t) >= 100000000
"""
INTEGRITY_REPORT_SQL = _sql_union(
    [
        f"SELECT '{rule}' AS rule, * FROM ({sql})"
        for rule, sql in (
            ("not_null", CHECK_NOT_NULL_SQL),
            ("primary_key", CHECK_PRIMARY_KEY_SQL),
            ("unique_email", CHECK_UNIQUE_EMAIL_SQL),
            ("unique_booking", CHECK_UNIQUE_BOOKING_SQL),
            ("foreign_keys", CHECK_FOREIGN_KEYS_SQL),
            ("positive", CHECK_POSITIVE_SQL),
            ("period_order", CHECK_PERIOD_ORDER_SQL),
            ("max_length", CHECK_MAX_LENGTH_SQL),
            ("decimal_range", CHECK_DECIMAL_RANGE_SQL),
        )
    ]
)
