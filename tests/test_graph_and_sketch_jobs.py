"""Hierarchy walk, product clusters and approximate buyer counts against direct Python
computations on the stored tables."""

import pytest

from gymlytics.operators import  timeseries
from gymlytics.sources.tables import club_tables


def _walk(managers: dict) -> dict:
    out = {}
    for e in managers:
        seen, cur, level = {e}, e, 0
        while True:
            m = managers[cur]
            if m is None:
                out[e] = (level, cur, "ok")
                break
            if m not in managers:
                out[e] = (None, None, "broken")
                break
            if m in seen:
                out[e] = (None, None, "loop")
                break
            seen.add(m)
            cur, level = m, level + 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_buyers_within_bounds(spark, data_dir, scale):
    t = club_tables(spark, str(data_dir / scale))
    exact = {r["description"]: r["n"] for r in t.order_lines.selectExpr("description", "customer_id")
             .distinct().groupBy("description").count().withColumnRenamed("count", "n").collect()}
    for r in timeseries.approx_product_buyers(t.order_lines).collect():
        n = exact[r["description"]]
        if n < 100:
            assert r["buyers_estimate"] == n
        else:
            assert abs(r["buyers_estimate"] - n) <= 0.05 * n
