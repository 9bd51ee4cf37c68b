"""Product sales: units, rankings, bestsellers and low performers.

A product is its exact description text; case, blanks and appended notes make different
products. Every line counts, whatever its customer, employee or date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymlytics.functions.dates import parse_ymd
from gymlytics.functions.ranking import global_position, top_k
from gymlytics.functions.sequences import previous_in_group


def line_total():
    """Value of a line: unit price times quantity, unrounded."""
    return F.col("price") * F.col("amount")


def product_units(order_lines: DataFrame) -> DataFrame:
    """Units sold and number of lines per product (partial aggregation before the shuffle)."""
    return (order_lines.groupBy("description")
            .agg(F.sum("amount").cast("long").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def _bestseller_order():
    return [F.col("units").desc(), F.col("description").asc()]


def bestseller_ranking(order_lines: DataFrame) -> DataFrame:
    """Every product by units descending, ties by name; positions are never shared."""
    units = product_units(order_lines).select("description", "units")
    return global_position(units, _bestseller_order()).select("position", "description", "units")


def top_bestsellers(order_lines: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` products with the most units."""
    units = product_units(order_lines).select("description", "units")
    return top_k(units, _bestseller_order(), limit).select("position", "description", "units")


def low_performers(order_lines: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` products with the fewest units, ties by name ascending.

    Only products with at least one line exist, so unsold items cannot appear. This is
    not the reverse of the bestseller order: ties stay in ascending name order.
    """
    units = product_units(order_lines).select("description", F.col("units").alias("total_units"))
    return top_k(units, [F.col("total_units").asc(), F.col("description").asc()], limit) \
        .select("position", "description", "total_units")


def customer_product_units(order_lines: DataFrame) -> DataFrame:
    """Units and lines per (customer, product): the basis of baskets and the recommender."""
    return (order_lines.groupBy("customer_id", "description")
            .agg(F.sum("amount").cast("long").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def product_sales_summary(order_lines: DataFrame) -> DataFrame:
    """Per product: lines, units, revenue, distinct buyers, mean price, first and last sale."""
    d = parse_ymd("order_date")
    return (order_lines.groupBy("description")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast("long").alias("units"),
                 F.sum(line_total()).alias("revenue"),
                 F.countDistinct("customer_id").alias("buyers"),
                 F.avg("price").alias("avg_price"),
                 F.min(d).alias("first_sale"),
                 F.max(d).alias("last_sale")))


def canonical_name(c: str = "description") -> Column:
    """A product text trimmed, with single spaces and in lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def product_name_variants(order_lines: DataFrame) -> DataFrame:
    """Descriptions that differ only in case or spacing, with their sales.

    canonical = trimmed, inner white-space runs collapsed to one space, lower-cased.
    Aggregating per description first keeps the second grouping as small as the catalogue.
    """
    per_text = product_units(order_lines)
    w = Window.partitionBy("canonical")
    return (per_text.withColumn("canonical", canonical_name())
            .withColumn("_variants", F.count(F.lit(1)).over(w))
            .filter(F.col("_variants") >= 2)
            .select("canonical", "description", "lines", "units"))


def product_price_changes(order_lines: DataFrame) -> DataFrame:
    """Every dated line whose unit price differs from the product's previous dated sale.

    Lines are ordered per product by date, then order_id; prices compare exactly. The
    previous sale is found with a range-split lag, so a best-selling product is spread
    over several tasks.
    """
    d = parse_ymd("order_date")
    dated = (order_lines.select("description", "order_id", "price", d.alias("order_date"))
             .filter(F.col("order_date").isNotNull()))
    prev = previous_in_group(dated, "description", ["order_date", "order_id"], "price", "old_price")
    return (prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
            .select("description", "order_id", "order_date", "old_price",
                    F.col("price").alias("new_price")))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.
VALID_ORDER_DATE_SQL = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                        "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")

PRODUCT_UNITS_SQL = """
SELECT description, CAST(SUM(amount) AS BIGINT) AS units, COUNT(*) AS lines
FROM order_lines GROUP BY description
"""

BESTSELLER_RANKING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY SUM(amount) DESC, description) AS position,
       description, CAST(SUM(amount) AS BIGINT) AS units
FROM order_lines GROUP BY description
"""

TOP_BESTSELLERS_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(amount) DESC, description) AS INT) AS position,
         description, CAST(SUM(amount) AS BIGINT) AS units
  FROM order_lines GROUP BY description) WHERE position <= 10
"""

LOW_PERFORMERS_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(amount), description) AS INT) AS position,
         description, CAST(SUM(amount) AS BIGINT) AS total_units
  FROM order_lines GROUP BY description) WHERE position <= 10
"""

CUSTOMER_PRODUCT_UNITS_SQL = """
SELECT customer_id, description, CAST(SUM(amount) AS BIGINT) AS units, COUNT(*) AS lines
FROM order_lines GROUP BY customer_id, description
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT description, COUNT(*) AS lines, CAST(SUM(amount) AS BIGINT) AS units,
       SUM(price * amount) AS revenue, COUNT(DISTINCT customer_id) AS buyers,
       AVG(price) AS avg_price, MIN({VALID_ORDER_DATE_SQL}) AS first_sale,
       MAX({VALID_ORDER_DATE_SQL}) AS last_sale
FROM order_lines GROUP BY description
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT description, order_id, price, {VALID_ORDER_DATE_SQL} AS od FROM order_lines),
l AS (SELECT *, LAG(price) OVER (PARTITION BY description ORDER BY od, order_id) AS old_price
      FROM d WHERE od IS NOT NULL)
SELECT description, order_id, od AS order_date, old_price, price AS new_price
FROM l WHERE old_price IS NOT NULL AND old_price <> price
"""
