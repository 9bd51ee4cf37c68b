"""Customers and employees delivered as CSV files.

The files have a header row, comma separators and an empty field for null. Text that holds a
comma, quote or line break is quoted, and a quote inside it is doubled. Columns bind by position
to the stored tables' schemas. Employee files carry a phone number, which is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gymlytics.sources.ingest import typed_members, typed_staff
from gymlytics.sources.schemas import MEMBERS, STAFF
from gymlytics.sources.sinks import write_snapshot

FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**FORMAT, multiLine=True, mode="FAILFAST").csv(path)


def read_seed_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read customer CSV (a file or a folder of files) into the typed table."""
    return typed_members(_read(spark, path, MEMBERS))


def load_member_csv(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Write the typed customer table from CSV and return it. Empty names and countries are empty texts, not null."""
    columns = ["customer_id", "first_name", "last_name", "age", "birth_date", "country"]
    members = read_seed_members_csv(spark, path).select(*columns).fillna("", ["first_name", "last_name", "country"])
    return spark.read.parquet(write_snapshot(members, out_path))


def read_seed_staff_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read employee CSV (a file or a folder of files) into the typed table."""
    return typed_staff(_read(spark, path, STAFF))


def write_seed_staff_csv(staff: DataFrame, path: str) -> None:
    """Write staff in the seed layout as one CSV file (staff tables are small)."""
    staff.select(STAFF.names).coalesce(1).write.mode("overwrite").options(**FORMAT).csv(path)
