"""Column expressions shared by the reports and workflows.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.sources.schema import MONEY, MONEY_TOTAL

# Membership statuses, as the gym's staff know them.
VIGENTE = "VIGENTE"
A_PUNTO_DE_VENCER = "A PUNTO DE VENCER"
VENCIDA = "VENCIDA"
SIN_MEMBRESIA = "SIN MEMBRESIA"

# Customer labels of the status report, keyed by membership status.
STATUS_LABELS = {
    VIGENTE: "Cliente Activo",
    A_PUNTO_DE_VENCER: "Requiere Renovacion",
    VENCIDA: "Cliente Inactivo",
    SIN_MEMBRESIA: "Sin Membresia",
}
NO_PLAN = "Ninguna"
NO_EXPIRY = "N/A"
CASH = "Efectivo"

# Length limits of the operational store's text columns, in characters.
NAME_LIMIT = 100
PHONE_LIMIT = 15


def timestamp_value(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A wall-clock (zone-less) timestamp literal."""
    text = timestamp_value(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.isoformat()).cast("date")


def membership_status(latest_end: Column, today: Column) -> Column:
    """Four-way status from the latest end date of a member's memberships.

    The horizon for "about to expire" is one calendar month after ``today``;
    ``add_months`` clamps to the month end like calendar arithmetic does.
    """
    return (
        F.when(latest_end.isNull(), F.lit(SIN_MEMBRESIA))
        .when(latest_end < today, F.lit(VENCIDA))
        .when(latest_end < F.add_months(today, 1), F.lit(A_PUNTO_DE_VENCER))
        .otherwise(F.lit(VIGENTE))
    )


def status_label(status: Column) -> Column:
    expr = F.when(status == VIGENTE, F.lit(STATUS_LABELS[VIGENTE]))
    for key in (A_PUNTO_DE_VENCER, VENCIDA):
        expr = expr.when(status == key, F.lit(STATUS_LABELS[key]))
    return expr.otherwise(F.lit(STATUS_LABELS[SIN_MEMBRESIA]))


def session_start(class_date: Column, start_time: Column) -> Column:
    """Timestamp at which a session starts: its date plus seconds after midnight."""
    return F.timestamp_add("SECOND", start_time, class_date.cast("timestamp_ntz"))


def _second_of_day(time: Column) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)


def whole_hours_between(earlier: Column, later: Column) -> Column:
    """Hours from one wall-clock time to another, rounded down, whatever the session's time zone."""
    days = F.date_diff(later.cast("date"), earlier.cast("date"))
    return F.floor((days * 86400 + _second_of_day(later) - _second_of_day(earlier)) / 3600).cast("long")


def seconds_to_clock(seconds: Column) -> Column:
    """Seconds after midnight as ``HH:mm:ss`` text."""
    return F.when(
        seconds.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(seconds / 3600).cast("int"),
            F.floor((seconds % 3600) / 60).cast("int"),
            (seconds % 60).cast("int"),
        ),
    )


def clock_to_seconds(text: Column) -> Column:
    """``HH:mm[:ss]`` text as seconds after midnight; NULL when it does not parse."""
    pattern = r"^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"
    ok = text.rlike(pattern)
    hours = F.regexp_extract(text, pattern, 1).cast("int")
    minutes = F.regexp_extract(text, pattern, 2).cast("int")
    secs_text = F.regexp_extract(text, pattern, 3)
    secs = F.when(secs_text == "", F.lit(0)).otherwise(secs_text.cast("int"))
    valid = ok & (hours < 24) & (minutes < 60) & (secs < 60)
    return F.when(valid, hours * 3600 + minutes * 60 + secs)


def trimmed_length(text: Column) -> Column:
    """Characters of a text with trailing spaces not counted (leading ones are)."""
    return F.char_length(F.rtrim(text))


def money_total(amount: Column) -> Column:
    """Exact sum of money, widened so a large total cannot overflow."""
    return F.sum(amount).cast(MONEY_TOTAL)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_TOTAL)


def fits_money(value: Column) -> Column:
    """True when a value fits ten digits with two decimals."""
    return F.abs(value) < F.lit(100000000).cast(MONEY_TOTAL)


def as_money(text: Column) -> Column:
    return text.try_cast(MONEY)
