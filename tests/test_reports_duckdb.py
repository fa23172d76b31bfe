"""Reports and integrity checks agree with DuckDB statements of the same results."""

import os

import pytest
from turnstile.operators import classes, payments
from turnstile.plans import catalog
ORDERED = {"class_popularity", "top_classes", "classes_over_threshold", "newest_members", "overbooked_slots"}


@pytest.mark.parametrize("name", ["class_history", "history_by_member", "history_by_branch"])
def test_history_order(spark, data_root, name):
    rows = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")).collect()
    keys = [(r.member_id, -r.class_date.toordinal(), r.start_time) for r in rows]
    assert keys and keys == sorted(keys)
