"""How the order pages join lines with people's names."""

import pytest

from gymlytics.operators import browse


@pytest.mark.parametrize("page", [browse.order_details, browse.search_order_lines])
def test_lines_are_not_shuffled_for_the_names_of_staff(spark, page):
    lines = spark.createDataFrame([(1, 5, 7, "Day Pass", 9.5, 2, "2026-01-02"), (2, 5, 8, "Day Pass", 9.5, 1, "2026-01-03")],
                                  "order_id long, customer_id long, employee_id long, description string, price double, amount int, order_date string")
    people = spark.createDataFrame([(5, "Ann", "Lee"), (7, "Bo", "Ray")], "id long, first_name string, last_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = page(lines, people.withColumnRenamed("id", "customer_id"), people.withColumnRenamed("id", "employee_id"))
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(employee_id" not in plan
        assert [r["order_id"] for r in result.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
