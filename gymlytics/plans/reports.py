"""The three report pages (dashboard, leaderboards, campaigns) and their export.

Each page is a set of result tables; `*_tables` returns them by name, replace_tables writes
them, and the report functions union them into one long table with a section column. export_reports writes
all twelve tables in one run and skips tables already completely written, so a run that
stopped part-way resumes where it left off.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymlytics.functions.dates import as_date
from gymlytics.functions.labels import department_label
from gymlytics.operators import campaigns, customers, leaderboards, products, recommend, staff
from gymlytics.sources.tables import club_tables


def _typed_null(name: str, type_: str) -> Column:
    return F.lit(None).cast(type_).alias(name)


# Dashboard ------------------------------------------------------------------------------

DASHBOARD_COLUMNS = [("section", "string"), ("label", "string"), ("customer_id", "bigint"),
                     ("age", "int"), ("value", "double"), ("share", "double"), ("position", "int")]


def _dashboard_rows(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    out = [F.lit(section).alias("section")]
    for name, type_ in DASHBOARD_COLUMNS[1:]:
        out.append(cols[name].cast(type_).alias(name) if name in cols else _typed_null(name, type_))
    return df.select(*out)


def dashboard_tables(members: DataFrame, order_lines: DataFrame, staff_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "dashboard_country": customers.customers_by_country(members),
        "dashboard_spending": customers.age_vs_spending(members, order_lines),
        "dashboard_bestsellers": products.top_bestsellers(order_lines, 10),
        "dashboard_departments": staff.staff_share(staff_df),
    }


def dashboard_report(t: dict[str, DataFrame]) -> DataFrame:
    """The dashboard's tables as one: customers per country, spend per buying customer, ten
    bestsellers, staff shares."""
    country = _dashboard_rows(t["dashboard_country"], "country", label=F.col("country"),
                              value=F.col("customers"), position=F.col("position"))
    spending = _dashboard_rows(t["dashboard_spending"], "spending", customer_id=F.col("customer_id"),
                               age=F.col("age"), value=F.col("total_spending"))
    best = _dashboard_rows(t["dashboard_bestsellers"], "bestseller", label=F.col("description"),
                           value=F.col("units"), position=F.col("position"))
    dept = _dashboard_rows(t["dashboard_departments"], "department", label=F.col("department"),
                           value=F.col("headcount"), share=F.col("share_pct"))
    return country.unionByName(spending).unionByName(best).unionByName(dept)


# Leaderboards ---------------------------------------------------------------------------

def leaderboard_tables(members: DataFrame, order_lines: DataFrame, staff_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "leaderboard_customers_by_orders": leaderboards.top_customers_by_orders(members, order_lines),
        "leaderboard_customers_by_revenue": leaderboards.top_customers_by_revenue(members, order_lines),
        "leaderboard_staff_by_orders": leaderboards.top_staff(staff_df, order_lines),
        "leaderboard_department_revenue": leaderboards.department_revenue(staff_df, order_lines),
    }


def leaderboard_report(t: dict[str, DataFrame]) -> DataFrame:
    """All four boards in one table: board, rank, id, names or department, value."""
    def board(name, df, id_col, value_col, rank_col="rank", named=True):
        return df.select(F.lit(name).alias("board"), F.col(rank_col).cast("int").alias("rank"),
                         F.col(id_col).cast("bigint").alias("id"),
                         (F.col("first_name") if named else _typed_null("first_name", "string")).alias("first_name"),
                         (F.col("last_name") if named else _typed_null("last_name", "string")).alias("last_name"),
                         (_typed_null("department", "string") if named
                          else department_label(id_col).alias("department")),
                         F.col(value_col).cast("double").alias("value"))

    return (board("customers_by_orders", t["leaderboard_customers_by_orders"], "customer_id", "order_count")
            .unionByName(board("customers_by_revenue", t["leaderboard_customers_by_revenue"], "customer_id",
                               "total_spent"))
            .unionByName(board("staff_by_orders", t["leaderboard_staff_by_orders"], "employee_id", "order_count"))
            .unionByName(board("department_revenue", t["leaderboard_department_revenue"], "department_id",
                               "total_revenue", rank_col="position", named=False)))


# Campaigns ------------------------------------------------------------------------------

def campaign_tables(members: DataFrame, order_lines: DataFrame, as_of) -> dict[str, DataFrame]:
    return {
        "campaign_birthdays": campaigns.birthday_members(members, as_of),
        "campaign_inactive": campaigns.inactive_members(members, order_lines, as_of),
        "campaign_recommendations": recommend.product_recommendations(members, order_lines, ("first_name", "last_name")),
        "campaign_low_performers": products.low_performers(order_lines, 10),
    }


CAMPAIGN_COLUMNS = [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                    ("birth_date", "date"), ("country", "string"), ("age", "int"), ("position", "int"),
                    ("product", "string"), ("units", "bigint"), ("month_name", "string"),
                    ("birthday_count", "bigint"), ("inactive_count", "bigint")]


def campaigns_report(t: dict[str, DataFrame], as_of) -> DataFrame:
    """The campaign page's tables as one; columns that a section doesn't have are null.

    'birthday': members with birth date and country; 'inactive': members with country and age;
    'recommendation': one row per member and product with its place (1-3), or one row without a
    product; 'low_performer': the ten weakest products with units; 'summary': the month's name
    and both audience sizes.
    """
    def rows(section: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(section).alias("section"), *[
            F.col(name).cast(type_).alias(name) if name in df.columns else _typed_null(name, type_)
            for name, type_ in CAMPAIGN_COLUMNS])

    picks = t["campaign_recommendations"].select("customer_id", "first_name", "last_name",
                                                 F.posexplode_outer("recommendations").alias("place", "product"))
    birthdays, inactive = (t[name].agg(F.count(F.lit(1)).alias(count)) for name, count in [
        ("campaign_birthdays", "birthday_count"), ("campaign_inactive", "inactive_count")])
    summary = birthdays.crossJoin(inactive).withColumn("month_name", F.date_format(as_date(as_of), "MMMM"))
    weakest = t["campaign_low_performers"].select("position", F.col("description").alias("product"),
                                                  F.col("total_units").alias("units"))
    return (rows("birthday", t["campaign_birthdays"])
            .unionByName(rows("inactive", t["campaign_inactive"]))
            .unionByName(rows("recommendation", picks.withColumn("position", F.col("place") + 1)))
            .unionByName(rows("low_performer", weakest))
            .unionByName(rows("summary", summary)))


# Export ---------------------------------------------------------------------------------

def replace_tables(tables: dict[str, DataFrame], out_folder: str) -> dict[str, DataFrame]:
    """Write each table to its own folder below out_folder in place of the previous one; read them back."""
    written = {}
    for name, df in tables.items():
        path = f"{out_folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return written


@dataclass
class ExportedTable:
    name: str
    path: str
    written_now: bool


def _marker(spark: SparkSession, path: str):
    """A file path in Hadoop's terms and the store it lies in."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _state_of_input(spark: SparkSession, folder: str, as_of) -> str:
    """A name for the report day and the exact files behind the report tables."""
    files = None
    for name in ("members", "order_lines", "staff"):
        meta = spark.read.parquet(f"{folder}/{name}.parquet").select("_metadata.file_path", "_metadata.file_size",
                                                                     "_metadata.file_modification_time")
        files = meta if files is None else files.union(meta)
    total = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(f"{as_of}|{total}".encode()).hexdigest()[:16]


def export_reports(spark: SparkSession, folder: str, out_folder: str, as_of) -> list[ExportedTable]:
    """Write the twelve page tables below out_folder, one Parquet folder each.

    A finished table carries a marker for the report day and input files it was made from. A
    run replaces every table whose marker differs, so new data or a new day refresh the whole
    export, and a run after a stop only writes what is missing.
    """
    t = club_tables(spark, folder)
    tables = {**dashboard_tables(t.members, t.order_lines, t.staff),
              **leaderboard_tables(t.members, t.order_lines, t.staff),
              **campaign_tables(t.members, t.order_lines, as_of)}
    state, done = _state_of_input(spark, folder, as_of), []
    for name, df in tables.items():
        path = f"{out_folder.rstrip('/')}/{name}"
        marker, store = _marker(spark, f"{path}/_MADE_FROM_{state}")
        stale = not store.exists(marker)
        if stale:
            df.write.mode("overwrite").parquet(path)
            store.create(marker, True).close()
        done.append(ExportedTable(name, path, stale))
    return done


def exported_row_counts(spark: SparkSession, exported: list[ExportedTable]) -> DataFrame:
    """table, rows, path for the written tables, read back from storage."""
    parts = [spark.read.parquet(e.path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(e.name).alias("table"), "rows", F.lit(e.path).alias("path"))
             for e in exported]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
