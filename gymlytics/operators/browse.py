"""The list pages: keyword search, sorting, order details, pick lists and key lookups.

Search follows the database's case-insensitive LIKE: only A-Z fold to a-z, '%' and '_'
are wildcards, a backslash is an ordinary character, and the term must occur inside one
column (a full name spanning two columns finds nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymlytics.functions.ranking import global_position
from gymlytics.functions.text import full_name, matches_any, normalize_term, price_text
from gymlytics.sources.tables import broadcast_if_few

MEMBER_COLUMNS = ["customer_id", "first_name", "last_name", "age", "birth_date", "country"]
ORDER_COLUMNS = ["order_id", "customer_id", "employee_id", "description", "price", "amount",
                 "order_date"]

# Sort keys the list pages accept; anything else sorts by id.
CUSTOMER_SORT_KEYS = {"id": "customer_id", "first_name": "first_name", "last_name": "last_name",
                      "age": "age", "country": "country"}
ORDER_SORT_KEYS = {"id": "order_id", "customer": "customer_last_name",
                   "employee": "employee_last_name", "description": "description",
                   "price": "price", "amount": "amount", "date": "order_date"}


def _direction(column: str, direction: str | None):
    c = F.col(column)
    return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_first()


def search_members(members: DataFrame, term: str | None = "") -> DataFrame:
    """Members with the term inside first_name, last_name, birth_date, country, age or id."""
    t = normalize_term(term)
    if not t:
        return members.select(*MEMBER_COLUMNS)
    cols = [F.col("first_name"), F.col("last_name"), F.col("birth_date"), F.col("country"),
            F.col("age").cast("string"), F.col("customer_id").cast("string")]
    return members.filter(matches_any(cols, t)).select(*MEMBER_COLUMNS)


def list_customers(members: DataFrame, search: str | None = "", sort: str | None = "id",
                   direction: str | None = "asc") -> DataFrame:
    """The customer list: search, then number rows by the chosen column, ties by id."""
    key = CUSTOMER_SORT_KEYS.get(sort or "", "customer_id")
    hits = search_members(members, search)
    order = [_direction(key, direction)]
    if key != "customer_id":
        order.append(F.col("customer_id").asc())
    return global_position(hits, order).select("position", *MEMBER_COLUMNS)


def _lines_with_names(order_lines: DataFrame, members: DataFrame, staff: DataFrame) -> DataFrame:
    """Lines whose customer and employee both exist, with both people's names."""
    c = members.select("customer_id", F.col("first_name").alias("customer_first_name"),
                       F.col("last_name").alias("customer_last_name"))
    e = staff.select("employee_id", F.col("first_name").alias("employee_first_name"),
                     F.col("last_name").alias("employee_last_name"))
    return order_lines.join(c, "customer_id").join(broadcast_if_few(e), "employee_id")


def _order_search(lines: DataFrame, term: str | None) -> DataFrame:
    t = normalize_term(term)
    if not t:
        return lines
    cols = [F.col("customer_first_name"), F.col("customer_last_name"),
            F.col("employee_first_name"), F.col("employee_last_name"), F.col("description"),
            F.col("amount").cast("string"), F.col("order_date"), price_text("price")]
    return lines.filter(matches_any(cols, t))


def search_order_lines(order_lines: DataFrame, members: DataFrame, staff: DataFrame,
                       term: str | None = "") -> DataFrame:
    """Lines of existing customers and employees matching the term (never by order_id)."""
    return _order_search(_lines_with_names(order_lines, members, staff), term).select(*ORDER_COLUMNS)


def order_details(order_lines: DataFrame, members: DataFrame, staff: DataFrame) -> DataFrame:
    """Lines with both full names; lines with a missing customer or employee are hidden."""
    lines = _lines_with_names(order_lines, members, staff)
    return lines.select("order_id",
                        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
                        full_name("employee_first_name", "employee_last_name").alias("employee_name"),
                        "description", "price", "amount", "order_date")


def list_orders(order_lines: DataFrame, members: DataFrame, staff: DataFrame,
                search: str | None = "", sort: str | None = "id",
                direction: str | None = "asc") -> DataFrame:
    """The order list: search, then number rows by the chosen column, ties by order_id."""
    key = ORDER_SORT_KEYS.get(sort or "", "order_id")
    hits = _order_search(_lines_with_names(order_lines, members, staff), search)
    order = [_direction(key, direction)]
    if key != "order_id":
        order.append(F.col("order_id").asc())
    ranked = global_position(hits, order)
    return ranked.select("position", "order_id",
                         full_name("customer_first_name", "customer_last_name").alias("customer_name"),
                         full_name("employee_first_name", "employee_last_name").alias("employee_name"),
                         "description", "price", "amount", "order_date")


def order_history(members: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each member with all its lines as a list sorted by order_id; [] without lines."""
    per = order_lines.groupBy("customer_id").agg(F.sort_array(F.collect_list(
        F.struct("order_id", "description", "price", "amount", "order_date"))).alias("orders"))
    empty = F.array().cast("array<struct<order_id:bigint,description:string,price:double,"
                           "amount:int,order_date:string>>")
    return (members.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", empty).alias("orders")))


def name_directory(members: DataFrame, staff: DataFrame) -> DataFrame:
    """Pick lists: id and full name per customer and per employee, by last name then id."""
    def kind(df, key, label):
        rows = df.select(F.col(key).alias("id"), "last_name",
                         full_name("first_name", "last_name").alias("label"))
        ranked = global_position(rows, [F.col("last_name").asc_nulls_first(), F.col("id").asc()])
        return ranked.select(F.lit(label).alias("kind"), "id", "label", "position")

    return kind(members, "customer_id", "customer").unionByName(kind(staff, "employee_id", "employee"))


def lookup_members_by_key(member_changes: DataFrame, members: DataFrame) -> DataFrame:
    """The members that edit and delete posts target, with found = false for absent keys."""
    keys = member_changes.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    m = members.select(*MEMBER_COLUMNS).withColumn("found", F.lit(True))
    return (keys.join(m, "customer_id", "left")
            .select("customer_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "first_name", "last_name", "age", "birth_date", "country"))


# Reference SQL (DuckDB dialect) over the stored tables, for the default (empty) search,
# used to test the jobs above.
ORDER_DETAILS_SQL = """
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name,
       e.first_name || ' ' || e.last_name AS employee_name, o.description, o.price, o.amount,
       o.order_date
FROM order_lines o JOIN members c USING (customer_id) JOIN staff e USING (employee_id)
"""

LIST_CUSTOMERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY customer_id) AS position, customer_id, first_name, last_name,
       age, birth_date, country
FROM members
"""

LIST_ORDERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY o.order_id) AS position, o.order_id,
       c.first_name || ' ' || c.last_name AS customer_name,
       e.first_name || ' ' || e.last_name AS employee_name, o.description, o.price, o.amount,
       o.order_date
FROM order_lines o JOIN members c USING (customer_id) JOIN staff e USING (employee_id)
"""

NAME_DIRECTORY_SQL = """
SELECT 'customer' AS kind, customer_id AS id, first_name || ' ' || last_name AS label,
       ROW_NUMBER() OVER (ORDER BY last_name, customer_id) AS position FROM members
UNION ALL
SELECT 'employee', employee_id, first_name || ' ' || last_name,
       ROW_NUMBER() OVER (ORDER BY last_name, employee_id) FROM staff
"""

LOOKUP_MEMBERS_BY_KEY_SQL = """
SELECT k.customer_id, m.customer_id IS NOT NULL AS found, m.first_name, m.last_name, m.age,
       m.birth_date, m.country
FROM (SELECT DISTINCT customer_id FROM member_changes WHERE customer_id IS NOT NULL) k
LEFT JOIN members m USING (customer_id)
"""
