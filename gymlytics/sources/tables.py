"""Read the club's stored tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.functions.ranking import global_position
from gymlytics.sources.schemas import TABLE_SCHEMAS
from gymlytics.sources.sinks import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Declaring the schema keeps types stable across deliveries and lets the Parquet scan
    prune to the columns a job uses.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ClubTables:
    """Lazily read tables of one database snapshot."""

    spark: SparkSession
    folder: str

    @property
    def members(self) -> DataFrame:
        return read_table(self.spark, self.folder, "members")

    @property
    def staff(self) -> DataFrame:
        return read_table(self.spark, self.folder, "staff")

    @property
    def order_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "order_lines")

    @property
    def member_changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "member_changes")

    @property
    def order_changes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "order_changes")


def club_tables(spark: SparkSession, folder: str) -> ClubTables:
    return ClubTables(spark, folder)


# The web application's names for the tables and their columns.
WEB_NAMES = {
    "Customer_data": ("members", {"customer_id": "CustomerID", "first_name": "FirstName", "last_name": "LastName", "age": "Age",
                                  "birth_date": "BirthDate", "country": "Country"}),
    "Employees_data": ("staff", {"employee_id": "EmployeeID", "first_name": "FirstName", "last_name": "LastName", "email": "Email", "age": "Age",
                                 "country": "Country", "hire_date": "HireDate", "job_id": "JobID", "salary": "Salary", "manager_id": "ManagerID",
                                 "department_id": "DepartmentID"}),
    "Order_data": ("order_lines", {"order_id": "OrderID", "customer_id": "CustomerID", "employee_id": "EmployeeID", "description": "Description",
                                   "price": "Price", "amount": "Amount", "order_date": "Date"}),
}


def run_sql_texts(spark: SparkSession, folder: str, texts: dict[str, str]) -> DataFrame:
    """Rows of saved SQL texts over the web application's tables: name, position in the text's order, and cells as text."""
    for view, (table, columns) in WEB_NAMES.items():
        read_table(spark, folder, table).select(*(F.col(c).alias(name) for c, name in columns.items())).createOrReplaceTempView(view)

    def rows(name: str, text: str) -> DataFrame:
        result = spark.sql(text)
        cells = [f"c{i}" for i in range(len(result.columns))]
        named = F.array(*(F.struct(F.lit(column).alias("name"), F.col(cell).cast("string").alias("value")) for column, cell in zip(result.columns, cells)))
        kept = result.toDF(*cells).withColumn("place", F.monotonically_increasing_id())
        return global_position(kept, [F.col("place")]).select(F.lit(name).alias("name"), "position", named.alias("cells"))

    return reduce(DataFrame.unionByName, (rows(*item) for item in texts.items()))


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every stored table of the snapshot as a temporary view named after it,
    so reports can also be written as SQL text (spark.sql) over the same files."""
    names = list(TABLE_SCHEMAS)
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return names


def broadcast_if_few(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """df marked for broadcasting when it has at most that many rows; else Spark chooses the join.

    For tables of few short columns, such as the names of all staff: order lines that meet them
    need not be shuffled then.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def unknown_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The distinct values of `key` in rows that `known` doesn't have, without null. Normally few: they are marked for broadcasting then."""
    distinct = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return broadcast_if_few(stored(distinct.join(known.select(key), key, "left_anti"), "unknown-keys"))


def with_known_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is in `known`. Only distinct keys are shuffled as long as few are unknown."""
    return rows.where(F.col(key).isNotNull()).join(unknown_keys(rows, known, key), key, "left_anti")
