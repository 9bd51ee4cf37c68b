"""Revenue over time, retention cohorts and approximate distinct counts.

Only lines whose order_date is a valid year-month-day date take part in these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.functions.dates import month_start, parse_ymd, week_monday
from gymlytics.functions.labels import department_label
from gymlytics.operators.products import line_total


def _dated(order_lines: DataFrame) -> DataFrame:
    return (order_lines.withColumn("d", parse_ymd("order_date"))
            .filter(F.col("d").isNotNull()))


def monthly_revenue(order_lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct buyers per calendar month (future months too)."""
    return (_dated(order_lines).groupBy(month_start("d").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("units"),
                 F.sum(line_total()).alias("revenue"), F.countDistinct("customer_id").alias("buyers")))


def department_monthly_revenue(staff: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Revenue per department and month via the processing employee (known staff only).

    Lines are aggregated per (employee, month) first, so the staff join sees few rows.
    """
    per_emp = (_dated(order_lines).groupBy("employee_id", month_start("d").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(line_total()).alias("rev")))
    return (per_emp.join(staff.select("employee_id", "department_id"), "employee_id")
            .groupBy("department_id", "month")
            .agg(F.sum("n").cast("long").alias("lines"), F.sum("rev").alias("revenue"))
            .select("department_id", "month", department_label("department_id").alias("department"),
                    "lines", "revenue"))


def daily_revenue(order_lines: DataFrame) -> DataFrame:
    return (_dated(order_lines).groupBy(F.col("d").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_total()).alias("revenue")))


def daily_revenue_running_total(order_lines: DataFrame) -> DataFrame:
    """Revenue per sales day and the running total since the first day.

    The running sum runs over the per-day table, whose size is bounded by the calendar
    (a few thousand days), not by the number of lines.
    """
    days = daily_revenue(order_lines).select("order_date", "revenue")
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("running_revenue", F.sum("revenue").over(w))


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying again N months later."""
    active = (_dated(order_lines).select("customer_id", month_start("d").alias("m")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between("m", "cohort").cast("int")
    grid = (active.join(cohorts, "customer_id")
            .groupBy("cohort", months_after.alias("months_after"))
            .agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(sizes, "cohort")
            .select("cohort", "months_after", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def approx_product_buyers(order_lines: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct buyers per product; small counts are exact.

    Products whose estimate lies below or near `exact_below` are counted again. Each has few
    distinct buyers, so that count shuffles little however many lines there are.
    """
    sketched = (order_lines.groupBy("description")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimate")))
    near = F.col("estimate") <= exact_below * (1 + 10 * rsd)
    few = sketched.filter(near).select(F.col("description").alias("small"))
    counted = (order_lines.join(few, F.col("description").eqNullSafe(F.col("small")), "left_semi")
               .groupBy(F.col("description").alias("small")).agg(F.countDistinct("customer_id").alias("counted")))
    return (sketched.join(counted, F.col("description").eqNullSafe(F.col("small")), "left")
            .select("description", "lines", F.coalesce(F.col("counted").cast("double"), "estimate").alias("buyers_estimate")))


def approx_weekly_active_members(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and approximate distinct buyers per Monday-starting week."""
    return (_dated(order_lines).groupBy(week_monday("d").alias("week"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_spend_quantiles(members: DataFrame, order_lines: DataFrame,
                           quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate spend quantiles over buying members (rank error about 1/accuracy)."""
    spend = (order_lines.groupBy("customer_id").agg(F.sum(line_total()).alias("spend"))
             .join(members.select("customer_id"), "customer_id", "left_semi"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = spend.agg(F.count(F.lit(1)).alias("customers"),
                    F.percentile_approx("spend", qs, accuracy).alias("est"))
    return agg.select(F.posexplode(qs).alias("i", "q"), "customers", "est") \
        .select("q", "customers", F.col("est")[F.col("i")].alias("spend_estimate"))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.
_VALID_ORDER_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                     "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")

MONTHLY_REVENUE_SQL = f"""
WITH d AS (SELECT *, {_VALID_ORDER_DATE} AS d FROM order_lines)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS lines,
       CAST(SUM(amount) AS BIGINT) AS units, SUM(price * amount) AS revenue,
       COUNT(DISTINCT customer_id) AS buyers
FROM d WHERE d IS NOT NULL GROUP BY 1
"""

DEPARTMENT_MONTHLY_REVENUE_SQL = f"""
WITH d AS (SELECT o.*, s.department_id, {_VALID_ORDER_DATE} AS d
           FROM order_lines o JOIN staff s USING (employee_id))
SELECT department_id, CAST(date_trunc('month', d) AS DATE) AS month,
       CASE WHEN department_id = 100 THEN 'Executive' ELSE 'Department ' || department_id END
         AS department, COUNT(*) AS lines, SUM(price * amount) AS revenue
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT {_VALID_ORDER_DATE} AS order_date, SUM(price * amount) AS revenue
           FROM order_lines GROUP BY 1 HAVING order_date IS NOT NULL)
SELECT order_date, revenue, SUM(revenue) OVER (ORDER BY order_date) AS running_revenue FROM d
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {_VALID_ORDER_DATE}) AS DATE) AS m
           FROM order_lines WHERE {_VALID_ORDER_DATE} IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.m) AS INT) AS months_after, COUNT(*) AS active
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort, months_after, cohort_size, active, active / cohort_size AS retention
FROM g JOIN s USING (cohort)
"""
