"""Clean sales, membership periods, erasure, mailing list, backtest, CSV, saved SQL and searches against plain versions."""

import datetime as dt
import re
from collections import Counter

import pytest

from gymlytics import jobs
from gymlytics.operators.search_index import SearchIndex
from gymlytics.sources.seed_csv import load_member_csv
from gymlytics.sources.tables import club_tables, run_sql_texts


def dicts(df):
    return [r.asDict() for r in df.collect()]


def day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    try:
        return dt.date(*map(int, text.split("-")))
    except ValueError:
        return None


def canonical(text):
    return " ".join(text.split()).lower()


@pytest.fixture(scope="module")
def club(spark, data_dir):
    t = club_tables(spark, str(data_dir / "odd"))
    return t, dicts(t.members), dicts(t.order_lines)


def test_customer_csv(spark, tmp_path):
    """Names made up for the test: quotes, line breaks, white space and backslashes."""
    (tmp_path / "customers.csv").write_bytes('CustomerID,FirstName,LastName,Age,BirthDate,Country\n1,"A ""B"", C"," x\r\ny ",0,1990-2-3,\n2,,a\\b,5,,"\tZ"\n3,c\\,d,7,03.02.1990,é\n'.encode())
    got = load_member_csv(spark, str(tmp_path / "customers.csv"), str(tmp_path / "typed"))
    assert [tuple(r) for r in got.orderBy("customer_id").collect()] == [
        (1, 'A "B", C', " x\r\ny ", 0, dt.date(1990, 2, 3), ""), (2, "", "a\\b", 5, None, "\tZ"), (3, "c\\", "d", 7, None, "é")]


def test_saved_sql_texts(spark, data_dir, club):
    _, members, lines = club
    texts = {"two": "SELECT CustomerID, Country AS c, NULL AS c FROM Customer_data ORDER BY CustomerID DESC LIMIT 2",
             "all": "SELECT Description, COUNT(*) AS n FROM Order_data GROUP BY Description ORDER BY n DESC, Description", "none": "SELECT Age FROM Employees_data WHERE Age < 0"}
    got = {(r.name, r.position): [tuple(c) for c in r.cells] for r in run_sql_texts(spark, str(data_dir / "odd"), texts).collect()}
    last = sorted(members, key=lambda m: -m["customer_id"])[:2]
    products = sorted(Counter(r["description"] for r in lines).items(), key=lambda r: (-r[1], r[0]))
    assert got == {("two", i): [("CustomerID", str(m["customer_id"])), ("c", m["country"]), ("c", None)] for i, m in enumerate(last, 1)} | {
        ("all", i): [("Description", p), ("n", str(n))] for i, (p, n) in enumerate(products, 1)}


def test_searches_equal_the_list_pages(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    t = club_tables(spark, folder)
    index = SearchIndex(spark, str(tmp_path / "index"))
    index.build(t.members, t.order_lines, t.staff)
    terms = [" Stöck ", "STÖCK", "r_ß%i", "é", "-2", "retreat%7", "germany_", "a\\b", "", "Day Pass", "%%", "50.0", "zzzz", "é"]
    expected = set()
    for term in terms:
        expected |= {(term, "customers", r.customer_id) for r in jobs.search_members(spark, folder, term).collect()}
        expected |= {(term, "orders", r.order_id) for r in jobs.search_order_lines(spark, folder, term).collect()}
    got = [tuple(r) for r in index.answer(terms).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def _dealt(df):
    """The shuffles in the plan of df."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]


def test_index_shuffles_only_distinct_texts_and_keys(spark, data_dir, tmp_path, monkeypatch):
    t, written = club_tables(spark, str(data_dir / "sf0.001")), {}
    index = SearchIndex(spark, str(tmp_path / "index"))
    write = index._write
    monkeypatch.setattr(index, "_write", lambda part, tables, key: (written.setdefault(part, tables), write(part, tables, key)))
    index.build(t.members, t.order_lines, t.staff)
    assert not any(_dealt(rows) for part in ("places", "people") for rows in written[part])
