"""Equipment reports and state changes of machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def machines_by_state(machines: DataFrame, branch_id: int, state_id: int) -> DataFrame:
    """Machines of one branch in one state (NULL branch or state never match)."""
    return machines.where((F.col("branch_id") == branch_id) & (F.col("state_id") == state_id)).select(
        "id", "name", "state_id"
    )


MACHINES_BY_STATE_SQL = "SELECT id, name, state_id FROM machines WHERE branch_id = 1 AND state_id = 2"


def machines_state_by_branch(machines: DataFrame) -> DataFrame:
    """Machine count per (branch, state); NULLs form their own groups."""
    return machines.groupBy("branch_id", "state_id").agg(F.count(F.lit(1)).alias("machines"))


MACHINES_STATE_BY_BRANCH_SQL = (
    "SELECT branch_id, state_id, count(*) AS machines FROM machines GROUP BY 1, 2"
)


def set_state(machines: DataFrame, machine_ids: DataFrame, state_id: int) -> DataFrame:
    """The machines table with ``state_id`` set on the machines listed in ``machine_ids``.

    ``machine_ids`` has one column, ``machine_id``. Other rows and columns are
    unchanged. The ids are reduced to a distinct set before the join, so the
    table never gains rows.
    """
    hits = machine_ids.where(F.col("machine_id").isNotNull()).select(
        F.col("machine_id").alias("id"), F.lit(True).alias("_hit")
    ).distinct()
    return (
        machines.join(hits, "id", "left")
        .withColumn(
            "state_id",
            F.when(F.col("_hit"), F.lit(state_id).cast("long")).otherwise(F.col("state_id")),
        )
        .select(*machines.columns)
    )
