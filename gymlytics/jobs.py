"""Every job as a function of (spark, folder): read the snapshot's tables, return the result.

`folder` holds one Parquet file per table (members, staff, order_lines, member_changes,
order_changes). Jobs that depend on a day use REPORT_DAY unless told otherwise: the
snapshot's change posts run through June 2026, so its reports are run on 2026-07-01.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from gymlytics.operators import (baskets, browse, campaigns, changes, customers, leaderboards, learned,
                                 products, quality, recommend, sales, staff, timeseries)
from gymlytics.operators.search_index import SearchIndex
from gymlytics.plans import reports
from gymlytics.plans.change_batches import BatchOutput, run_change_batch
from gymlytics.session import checkpoint_root, scratch_path
from gymlytics.sources import ingest, tables
from gymlytics.sources.sinks import write_snapshot
from gymlytics.sources.tables import club_tables

REPORT_DAY = dt.date(2026, 7, 1)
BACKTEST_DAY = dt.date(2026, 1, 1)
SAVED_TEXTS = {
    "bestsellers": "SELECT Description, SUM(Amount) AS Total FROM Order_data GROUP BY Description ORDER BY Total DESC, Description LIMIT 10",
    "staff": "SELECT DepartmentID, COUNT(*) AS Total FROM Employees_data GROUP BY DepartmentID ORDER BY DepartmentID",
}
SEARCH_TERMS = (" Stöck ", "STÖCK", "r_ß%i", "é", "-2", "retreat%7", "germany_", "a\\b")


def _written(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """df written as a snapshot at `path`, or at a new place below the checkpoint folder."""
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, path or scratch_path(df.sparkSession, name)))


# Browsing -------------------------------------------------------------------------------

def list_customers(spark: SparkSession, folder: str, search: str = "", sort: str = "id",
                   direction: str = "asc") -> DataFrame:
    return browse.list_customers(club_tables(spark, folder).members, search, sort, direction)


def list_orders(spark: SparkSession, folder: str, search: str = "", sort: str = "id",
                direction: str = "asc") -> DataFrame:
    t = club_tables(spark, folder)
    return browse.list_orders(t.order_lines, t.members, t.staff, search, sort, direction)


def search_members(spark: SparkSession, folder: str, term: str = "") -> DataFrame:
    return browse.search_members(club_tables(spark, folder).members, term)


def search_order_lines(spark: SparkSession, folder: str, term: str = "") -> DataFrame:
    t = club_tables(spark, folder)
    return browse.search_order_lines(t.order_lines, t.members, t.staff, term)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return browse.order_details(t.order_lines, t.members, t.staff)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return browse.order_history(t.members, t.order_lines)


def name_directory(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return browse.name_directory(t.members, t.staff)


def lookup_members_by_key(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return browse.lookup_members_by_key(t.member_changes, t.members)


# Orders and customers --------------------------------------------------------------------

def orders_with_age(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.orders_with_age(t.members, t.order_lines)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_totals(club_tables(spark, folder).order_lines)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_country(club_tables(spark, folder).members)


def age_vs_spending(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.age_vs_spending(t.members, t.order_lines)


def age_group_spending(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.age_group_spending(t.members, t.order_lines)


def customer_lifetime_summary(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.customer_lifetime_summary(t.members, t.order_lines, as_of)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.revenue_by_country(t.members, t.order_lines)


def country_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.country_product_mix(t.members, t.order_lines)


def rfm_scores(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return customers.rfm_scores(t.members, t.order_lines, as_of)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.purchase_intervals(club_tables(spark, folder).order_lines)


def member_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return customers.member_duplicates(club_tables(spark, folder).members)


def age_birth_mismatch(spark: SparkSession, folder: str, ref_year: int = REPORT_DAY.year) -> DataFrame:
    return customers.age_birth_mismatch(club_tables(spark, folder).members, ref_year)


# Campaigns ----------------------------------------------------------------------------------

def birthday_members(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    return campaigns.birthday_members(club_tables(spark, folder).members, as_of)


def active_member_ids(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    return campaigns.active_member_ids(club_tables(spark, folder).order_lines, as_of)


def inactive_members(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return campaigns.inactive_members(t.members, t.order_lines, as_of)


def campaign_summary(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return campaigns.campaign_summary(t.members, t.order_lines, as_of)


def lapsed_members(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return campaigns.lapsed_members(t.members, t.order_lines, as_of)


# Products ----------------------------------------------------------------------------------

def product_units(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_units(club_tables(spark, folder).order_lines)


def bestseller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return products.bestseller_ranking(club_tables(spark, folder).order_lines)


def top_bestsellers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return products.top_bestsellers(club_tables(spark, folder).order_lines, limit)


def low_performers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return products.low_performers(club_tables(spark, folder).order_lines, limit)


def customer_product_units(spark: SparkSession, folder: str) -> DataFrame:
    return products.customer_product_units(club_tables(spark, folder).order_lines)


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_sales_summary(club_tables(spark, folder).order_lines)


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_name_variants(club_tables(spark, folder).order_lines)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_price_changes(club_tables(spark, folder).order_lines)


# Baskets and recommendations -------------------------------------------------------------------

def product_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_cooccurrence(club_tables(spark, folder).order_lines)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(club_tables(spark, folder).order_lines)


def basket_association_rules(spark: SparkSession, folder: str, min_customers: int = 10) -> DataFrame:
    return baskets.basket_association_rules(club_tables(spark, folder).order_lines, min_customers)


def frequent_product_sets(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return baskets.frequent_product_sets(club_tables(spark, folder).order_lines, min_share)


def product_affinity_clusters(spark: SparkSession, folder: str, min_customers: int = 50) -> DataFrame:
    return baskets.product_affinity_clusters(club_tables(spark, folder).order_lines, min_customers)


def customer_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.customer_top_products(club_tables(spark, folder).order_lines)


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return recommend.cold_start_recommendations(t.members, t.order_lines)


def anchor_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return recommend.anchor_recommendations(t.members, t.order_lines)


def product_recommendations(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the recommendation lists of all members and return them."""
    t = club_tables(spark, folder)
    return _written(recommend.product_recommendations(t.members, t.order_lines), out_folder, "recommendations")


def recommendation_backtest(spark: SparkSession, folder: str, cutoff=BACKTEST_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return recommend.recommendation_backtest(t.members, t.order_lines, cutoff)


def campaign_mailing_list(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return campaigns.campaign_mailing_list(t.members, t.order_lines, as_of)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommendation_coverage(product_recommendations(spark, folder))


# Staff and leaderboards ------------------------------------------------------------------------

def attribute_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.attribute_orders(t.staff, t.order_lines)


def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.top_customers_by_orders(t.members, t.order_lines)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.top_customers_by_revenue(t.members, t.order_lines)


def top_staff(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.top_staff(t.staff, t.order_lines)


def department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.department_revenue(t.staff, t.order_lines)


def employee_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return leaderboards.employee_sales_summary(t.staff, t.order_lines)


def staff_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_by_department(club_tables(spark, folder).staff)


def staff_share(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_share(club_tables(spark, folder).staff)


def department_payroll(spark: SparkSession, folder: str) -> DataFrame:
    return staff.department_payroll(club_tables(spark, folder).staff)


def staff_managers(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_managers(club_tables(spark, folder).staff)


def org_depth(spark: SparkSession, folder: str) -> DataFrame:
    return staff.org_depth(club_tables(spark, folder).staff)


def team_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return staff.team_revenue_rollup(t.staff, t.order_lines)


# Quality --------------------------------------------------------------------------------------

def check_order_references(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return quality.check_order_references(t.order_lines, t.members, t.staff)


def duplicate_order_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_submissions(club_tables(spark, folder).order_lines)


def dedup_order_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the order table without repeated submissions as a new snapshot and return it."""
    return _written(quality.dedup_order_lines(club_tables(spark, folder).order_lines), out_folder, "order-lines-once")


def late_arrivals(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    return quality.late_arrivals(club_tables(spark, folder).order_lines, as_of)


def data_quality_report(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return quality.data_quality_report(t.members, t.staff, t.order_lines, t.member_changes,
                                       t.order_changes, as_of)


# Time series and approximations ----------------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.monthly_revenue(club_tables(spark, folder).order_lines)


def department_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return timeseries.department_monthly_revenue(t.staff, t.order_lines)


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.daily_revenue_running_total(club_tables(spark, folder).order_lines)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.cohort_retention(club_tables(spark, folder).order_lines)


def approx_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.approx_product_buyers(club_tables(spark, folder).order_lines)


def approx_weekly_active_members(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.approx_weekly_active_members(club_tables(spark, folder).order_lines)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return timeseries.approx_spend_quantiles(t.members, t.order_lines)


# Changes ----------------------------------------------------------------------------------------

def validate_member_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.validate_member_changes(club_tables(spark, folder).member_changes)


def validate_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return changes.validate_order_changes(t.order_changes, t.members, t.staff)


def _run_posts(spark: SparkSession, folder: str, kind: str, out_folder: str | None) -> BatchOutput:
    """Apply the posts that no earlier run with this output folder has handled; without one, start anew."""
    return run_change_batch(spark, folder, out_folder or scratch_path(spark, "change-batches"), kind)


def apply_member_changes(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the customer table after the posts, and the refused posts; return the table."""
    return spark.read.parquet(_run_posts(spark, folder, "members", out_folder).members_path)


def member_change_rejects(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    return spark.read.parquet(_run_posts(spark, folder, "members", out_folder).rejects_path)


def apply_order_changes(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the order table after the posts, and the refused posts; return the table."""
    return spark.read.parquet(_run_posts(spark, folder, "orders", out_folder).order_lines_path)


def order_change_rejects(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    return spark.read.parquet(_run_posts(spark, folder, "orders", out_folder).rejects_path)


def replay_all_posts(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write both tables after all posts as one log, and the refused posts; return what became of every post."""
    return spark.read.parquet(_run_posts(spark, folder, "all", out_folder).outcomes_path)


def member_change_history(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return changes.member_change_history(t.members, t.member_changes, t.order_lines)


def clean_sales_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the cleaned sales table (lines) and the unusable lines (quarantine); return the former."""
    t = club_tables(spark, folder)
    out, cleaned = out_folder or scratch_path(spark, "sales"), sales.clean_sales_lines(t.order_lines, t.members, t.staff)
    _written(cleaned.quarantine, f"{out}/quarantine", "")
    return _written(cleaned.lines, f"{out}/lines", "")


def erase_members(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the customer, order and post tables without the erased customers; return the order table."""
    t = club_tables(spark, folder)
    out, erased = out_folder or scratch_path(spark, "erased"), sales.erase_members(t.members, t.member_changes, t.order_lines)
    for name in ("members", "member_changes"):
        _written(getattr(erased, name), f"{out}/{name}.parquet", "")
    return _written(erased.order_lines, f"{out}/order_lines.parquet", "")


def membership_periods(spark: SparkSession, folder: str) -> DataFrame:
    return sales.membership_periods(club_tables(spark, folder).order_lines)


def answer_searches(spark: SparkSession, folder: str, terms: tuple[str, ...] = SEARCH_TERMS, index_folder: str | None = None) -> DataFrame:
    """Answers from the search index in `index_folder`; without one, an index is written first."""
    index = SearchIndex(spark, index_folder or scratch_path(spark, "search-index"))
    if not index_folder:
        t = club_tables(spark, folder)
        index.build(t.members, t.order_lines, t.staff)
    return index.answer(list(terms))


def run_sql_texts(spark: SparkSession, folder: str, texts: dict[str, str] | None = None) -> DataFrame:
    return tables.run_sql_texts(spark, folder, texts or SAVED_TEXTS)


# Typed tables -------------------------------------------------------------------------------

def _typed(spark: SparkSession, folder: str, name: str, out_folder: str | None) -> DataFrame:
    written = ingest.write_typed_table(spark, folder, name, out_folder or scratch_path(spark, "typed"))
    return spark.read.parquet(written.path)


def ingest_members(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the typed customer table and return it."""
    return _typed(spark, folder, "members", out_folder)


def ingest_staff(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the typed staff table and return it."""
    return _typed(spark, folder, "staff", out_folder)


def ingest_order_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the typed order table and return it."""
    return _typed(spark, folder, "order_lines", out_folder)


# Report pages -------------------------------------------------------------------------------

def _reports_folder(spark: SparkSession, folder: str, kind: str) -> str:
    """Where a snapshot's reports go unless told otherwise: the same place in every session
    that has the same checkpoint folder."""
    return f"{checkpoint_root(spark)}/{kind}/{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def dashboard_report(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Replace the dashboard's four tables and return them as one."""
    t = club_tables(spark, folder)
    tables = reports.dashboard_tables(t.members, t.order_lines, t.staff)
    return reports.dashboard_report(
        reports.replace_tables(tables, out_folder or _reports_folder(spark, folder, "pages")))


def leaderboard_report(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Replace the four leaderboards and return them as one table."""
    t = club_tables(spark, folder)
    tables = reports.leaderboard_tables(t.members, t.order_lines, t.staff)
    return reports.leaderboard_report(
        reports.replace_tables(tables, out_folder or _reports_folder(spark, folder, "pages")))


def campaigns_report(spark: SparkSession, folder: str, as_of=REPORT_DAY,
                     out_folder: str | None = None) -> DataFrame:
    """Replace the campaign page's four tables and return them, with the audience sizes, as one."""
    t = club_tables(spark, folder)
    tables = reports.campaign_tables(t.members, t.order_lines, as_of)
    return reports.campaigns_report(
        reports.replace_tables(tables, out_folder or _reports_folder(spark, folder, "pages")), as_of)


def export_reports(spark: SparkSession, folder: str, as_of=REPORT_DAY,
                   out_folder: str | None = None) -> DataFrame:
    """Write all twelve page tables (below the checkpoint folder unless told otherwise)
    and return their row counts as read back from storage."""
    target = out_folder or _reports_folder(spark, folder, "reports")
    return reports.exported_row_counts(spark, reports.export_reports(spark, folder, target, as_of))


# Learned models -----------------------------------------------------------------------------

def churn_propensity(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return learned.churn_propensity(t.members, t.order_lines, as_of)


def customer_segments(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return learned.customer_segments(t.members, t.order_lines, as_of)


def spend_forecast(spark: SparkSession, folder: str, as_of=REPORT_DAY) -> DataFrame:
    t = club_tables(spark, folder)
    return learned.spend_forecast(t.staff, t.order_lines, as_of)


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return learned.similar_customers(t.members, t.order_lines)


def collaborative_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = club_tables(spark, folder)
    return learned.collaborative_recommendations(t.members, t.order_lines)
