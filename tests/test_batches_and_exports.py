"""Change batches over several runs, numbering after deletes, and refreshed report exports.

All members, orders and posts are made up for the tests.
"""

import shutil

import pytest
from gymlytics.plans.reports import export_reports
from gymlytics.sources.tables import club_tables

POST = ("change_id long, submitted_at timestamp, op string, customer_id long, first_name string, last_name string, age string, "
        "birth_date string, country string")


def post(change, op, key=None, age="30", name="New"):
    filled = (name, "Person", age, "1990-01-01", "x") if op != "delete" else (None,) * 5
    return (change, None, op, key, *filled)


def test_export_is_refreshed_by_a_new_day_and_resumed_after_a_stop(spark, data_dir, tmp_path):
    folder, out = str(data_dir / "sf0.001"), str(tmp_path / "reports")
    written = lambda day: [t.written_now for t in export_reports(spark, folder, out, day)]
    assert written("2026-07-01") == [True] * 12
    assert written("2026-07-01") == [False] * 12
    shutil.rmtree(tmp_path / "reports" / "campaign_recommendations")
    assert sum(written("2026-07-01")) == 1
    assert written("2026-11-01") == [True] * 12
    assert club_tables(spark, folder).members.count() > 0
