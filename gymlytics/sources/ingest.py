"""Load the stored tables into typed tables: parsed dates, flags, line values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.functions.dates import parse_ymd
from gymlytics.sources.tables import read_table

STAFF_COLUMNS = ["employee_id", "first_name", "last_name", "email", "age", "country", "hire_date",
                 "job_id", "salary", "manager_id", "department_id"]


def typed_members(members: DataFrame) -> DataFrame:
    """Members with birth_date parsed (null when not a real year-month-day date), the raw
    text kept and a flag; all other text exactly as stored, age never derived."""
    b = parse_ymd("birth_date")
    return members.select("customer_id", "first_name", "last_name", "age", b.alias("birth_date"),
                          F.col("birth_date").alias("birth_date_raw"),
                          b.isNotNull().alias("birth_date_ok"), "country")


def typed_staff(staff: DataFrame) -> DataFrame:
    """Staff without the phone column and with hire_date parsed."""
    return staff.withColumn("hire_date", parse_ymd("hire_date")).select(*STAFF_COLUMNS)


def typed_order_lines(order_lines: DataFrame) -> DataFrame:
    """Every line kept, order_date parsed with a flag, and its value price x amount."""
    d = parse_ymd("order_date")
    return order_lines.select("order_id", "customer_id", "employee_id", "description", "price",
                              "amount", d.alias("order_date"), d.isNotNull().alias("date_ok"),
                              (F.col("price") * F.col("amount")).alias("line_total"))


def ingest_members(spark: SparkSession, folder: str) -> DataFrame:
    return typed_members(read_table(spark, folder, "members"))


def ingest_staff(spark: SparkSession, folder: str) -> DataFrame:
    return typed_staff(read_table(spark, folder, "staff"))


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return typed_order_lines(read_table(spark, folder, "order_lines"))


@dataclass
class IngestSummary:
    table: str
    rows: int
    bad_dates: int
    path: str


def write_typed_table(spark: SparkSession, folder: str, name: str, out_folder: str) -> IngestSummary:
    """Write one typed table below out_folder and report its rows and unparsable dates.

    A rerun after a stop replaces a partial write instead of appending to it. Blank and missing
    dates count as unparsable.
    """
    build, bad = {"members": (ingest_members, ~F.col("birth_date_ok")), "staff": (ingest_staff, F.col("hire_date").isNull()),
                  "order_lines": (ingest_order_lines, ~F.col("date_ok"))}[name]
    path = f"{out_folder.rstrip('/')}/{name}"
    build(spark, folder).write.mode("overwrite").parquet(path)
    rows, bad_dates = spark.read.parquet(path).agg(F.count("*"), F.count(F.when(bad, 1))).first()
    return IngestSummary(name, rows, bad_dates, path)


def write_typed_tables(spark: SparkSession, folder: str, out_folder: str) -> list[IngestSummary]:
    """Write the three typed tables below out_folder and report rows and unparsable dates."""
    return [write_typed_table(spark, folder, name, out_folder) for name in ("members", "staff", "order_lines")]
