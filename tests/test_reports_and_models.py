"""Report pages, CSV deliveries and learned jobs on small rows with answers worked out by hand."""

import datetime as dt
import random

import pytest

from gymlytics import jobs
from gymlytics.sources import seed_csv
from gymlytics.sources.schemas import MEMBERS, ORDER_LINES, STAFF

DAY = dt.date(2026, 7, 1)


@pytest.fixture
def club(spark, tmp_path):
    """Three customers, two employees and five order lines as a snapshot folder."""
    members = [(1, "Ann", "Able", 30, "1996-07-05", "Austria"), (2, "Bob", "Bold", 40, "1986-01-02", "Italy"),
               (3, "Cy", None, None, "05.07.1990", None)]
    staff = [(7, "Eve", "East", "e@x", 50, "Italy", "1", "2015-04-12", "Boss", 9.5, None, 100),
             (8, "Flo", "Fern", "f@x", 30, "Italy", "2", "2020-4-1", "Coach", 5.0, 7, 101)]
    lines = [(1, 1, 7, "Mat", 10.0, 2, "2026-06-01"), (2, 1, 7, "Mat", 10.0, 2, "2026-06-01"),
             (3, 2, 8, "Bar", 5.0, 1, "2025-01-01"), (4, 2, 8, "Mat", 10.0, 1, "2025-01-01"),
             (5, 9, 8, "Bar", 50.0, 1, "2026-05-01")]
    for name, rows, schema in [("members", members, MEMBERS), ("staff", staff, STAFF), ("order_lines", lines, ORDER_LINES)]:
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows_of(df, section, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect() if r[0] == section)


def test_campaign_page(spark, club, tmp_path):
    page = jobs.campaigns_report(spark, club, DAY, str(tmp_path / "pages"))
    assert rows_of(page, "birthday", "customer_id", "first_name", "last_name", "birth_date", "country") == [
        (1, "Ann", "Able", dt.date(1996, 7, 5), "Austria")]
    assert rows_of(page, "inactive", "customer_id", "country", "age") == [(2, "Italy", 40), (3, None, None)]
    assert rows_of(page, "recommendation", "customer_id", "first_name", "position", "product") == [
        (1, "Ann", 1, "Bar"), (2, "Bob", None, None), (3, "Cy", 1, "Mat"), (3, "Cy", 2, "Bar")]
    assert rows_of(page, "low_performer", "position", "product", "units") == [(1, "Bar", 2), (2, "Mat", 5)]
    assert rows_of(page, "summary", "month_name", "birthday_count", "inactive_count") == [("July", 1, 2)]
    assert spark.read.parquet(str(tmp_path / "pages" / "campaign_inactive")).count() == 2


def test_dashboard_and_leaderboards_replace_their_tables(spark, club, tmp_path):
    out = str(tmp_path / "pages")
    for _ in range(2):
        page = jobs.dashboard_report(spark, club, out)
        boards = jobs.leaderboard_report(spark, club, out)
    assert rows_of(page, "spending", "customer_id", "age", "value") == [(1, 30, 40.0), (2, 40, 15.0)]
    assert rows_of(page, "bestseller", "position", "label", "value") == [(1, "Mat", 5.0), (2, "Bar", 2.0)]
    assert rows_of(page, "department", "label", "value", "share") == [("Department 101", 1.0, 50.0), ("Executive", 1.0, 50.0)]
    assert rows_of(boards, "customers_by_orders", "rank", "id", "value") == [(1, 1, 2.0), (2, 2, 2.0)]
    assert rows_of(boards, "customers_by_revenue", "rank", "id", "value") == [(1, 1, 40.0), (2, 2, 15.0)]
    assert rows_of(boards, "staff_by_orders", "rank", "id", "value") == [(1, 8, 3.0), (2, 7, 2.0)]
    assert rows_of(boards, "department_revenue", "rank", "department", "value") == [
        (1, "Department 101", 65.0), (2, "Executive", 40.0)]


def test_order_table_without_repeats_is_written(spark, club, tmp_path):
    out = str(tmp_path / "once")
    assert sorted(r.order_id for r in jobs.dedup_order_lines(spark, club, out).collect()) == [1, 3, 4, 5]
    assert spark.read.parquet(out).columns == ORDER_LINES.names


def test_csv_deliveries(spark, tmp_path):
    """Names with quotes, commas and line breaks, made up for the test."""
    path = tmp_path / "customers.csv"
    path.write_text('CustomerID,FirstName,LastName,Age,BirthDate,Country\n1,"Ann ""Annie""","Able, Jr.",23,2003-08-02,\n'
                    '2," Bo\nb",\\,,2003-02-30,"Italy"\n', encoding="utf-8")
    got = [tuple(r) for r in seed_csv.read_seed_members_csv(spark, str(path)).orderBy("customer_id").collect()]
    assert got == [(1, 'Ann "Annie"', "Able, Jr.", 23, dt.date(2003, 8, 2), "2003-08-02", True, None),
                   (2, " Bo\nb", "\\", None, None, "2003-02-30", False, "Italy")]
    staff = spark.createDataFrame([(1, 'A "x"', "b\\", "c,d", 5, None, "9", "2020-4-1", "J", 1.5, None, 100)], STAFF)
    seed_csv.write_seed_staff_csv(staff, str(tmp_path / "staff"))
    text = next((tmp_path / "staff").glob("*.csv")).read_text()
    assert text.splitlines()[1] == '1,"A ""x""",b\\,"c,d",5,,9,2020-4-1,J,1.5,,100'
    assert [tuple(r) for r in seed_csv.read_seed_staff_csv(spark, str(tmp_path / "staff")).collect()] == [
        (1, 'A "x"', "b\\", "c,d", 5, None, dt.date(2020, 4, 1), "J", 1.5, None, 100)]


def order_lines(spark, rows):
    """(customer, employee, product, amount, date) as order lines of price 10."""
    return spark.createDataFrame([(i, c, e, p, 10.0, n, d) for i, (c, e, p, n, d) in enumerate(rows)], ORDER_LINES)
