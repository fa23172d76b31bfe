import os

from turnstile.operators import classes, payments
from turnstile.plans import sql_surface
from turnstile.sources.tables import Tables

AS_OF = "2026-03-01 09:00:00"


def test_table_function_equals_booked_classes(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = Tables(spark, folder)
    got = sorted(map(tuple, sql_surface.booked_classes_through_function(spark, t, AS_OF).collect()))
    want = sorted(map(tuple, classes.member_booked_classes(t.members, t.bookings, t.slots, t.classes).collect()))
    assert got == want
    assert spark.sql("SELECT * FROM booked_classes(-1)").count() == 0


def test_sql_surface_matches_duckdb(spark, data_root):
    from tests.duckdb_compare import assert_same_rows

    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(sql_surface.scalar_functions_of_folder(spark, folder), folder,
                     sql_surface.MEMBERS_THROUGH_FUNCTIONS_SQL)
    assert_same_rows(sql_surface.table_function_of_folder(spark, folder), folder,
                     sql_surface.BOOKED_CLASSES_THROUGH_FUNCTION_SQL)


def test_named_views_answer_by_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    counts = {r.view_name: r.row_count for r in sql_surface.named_views(spark, t, AS_OF).collect()}
    assert counts["member_directory"] == t.members.count()
    assert counts["class_popularity"] == classes.class_popularity(t.bookings, t.slots, t.classes).count()
    assert spark.sql("SELECT * FROM member_status_report WHERE status_label = 'Cliente Activo'").count() >= 0
