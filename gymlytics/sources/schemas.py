"""Declared schemas of the stored tables and of the typed tables the ingest jobs write."""

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("country", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hire_date", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("department_id", T.IntegerType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
])

MEMBER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("country", T.StringType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("order_date", T.StringType()),
])

TABLE_SCHEMAS = {
    "members": MEMBERS,
    "staff": STAFF,
    "order_lines": ORDER_LINES,
    "member_changes": MEMBER_CHANGES,
    "order_changes": ORDER_CHANGES,
}
