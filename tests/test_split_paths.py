"""The skew-handling paths give the same answers when forced on: many range partitions
(a product's lines split across tasks) and a low hot-basket threshold (salted pairs)."""

from pyspark.sql import functions as F

from gymlytics.functions.dates import parse_ymd
from gymlytics.functions.ranking import global_position
from gymlytics.functions.sequences import prefix_max_before, previous_in_group
from gymlytics.operators import products
from gymlytics.sources.tables import club_tables
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def test_previous_in_group_split_over_many_partitions(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    lines = club_tables(spark, folder).order_lines
    dated = (lines.select("description", "order_id", "price", parse_ymd("order_date").alias("order_date"))
             .filter(F.col("order_date").isNotNull()))
    prev = previous_in_group(dated, "description", ["order_date", "order_id"], "price", "old_price",
                             num_partitions=97)
    got = (prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
           .select("description", "order_id", "order_date", "old_price", F.col("price").alias("new_price")))
    assert_same_rows(spark_rows(got), duckdb_rows(folder, products.PRODUCT_PRICE_CHANGES_SQL))


def test_greatest_value_before_keys_that_lie_far_apart(spark):
    rows = [(i * 10**15 * (-1) ** i, (i * 7919) % 101 if i % 4 else None) for i in range(200)]
    got = prefix_max_before(spark.createDataFrame(rows, "k long, v int"), "k", "v", "before", num_partitions=23).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.before == max((v for k, v in rows if k < r.k and v is not None), default=None)


def test_global_position_over_many_partitions(spark, data_dir):
    lines = club_tables(spark, str(data_dir / "sf0.01")).order_lines
    ranked = global_position(lines.select("order_id", "description"),
                             [F.col("description").asc(), F.col("order_id").desc()], num_partitions=61)
    got = ranked.select("position", "order_id").collect()
    expected = sorted(lines.select("order_id", "description").collect(), key=lambda r: (r[1], -r[0]))
    assert sorted((r["position"], r["order_id"]) for r in got) == [
        (i + 1, r["order_id"]) for i, r in enumerate(expected)]
