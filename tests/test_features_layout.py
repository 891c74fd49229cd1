"""Feature tables keep their rows where they are, on rows made up for the tests."""

from formcast.operators import features as fx
from formcast.plans.history import HISTORY_SCHEMAS


def test_features_deal_their_rows_out_once(spark):
    results = [(n, "s1", 2024, n // 2 + 1, "R", ["a", None][n % 2], "t", n + 1, n + 1, float(n), "Finished") for n in range(8)]
    qualifying = [(n, "s1", 2024, n // 2 + 1, "Q", ["a", None][n % 2], "t", n + 11, None, None, None) for n in range(8)]
    tables = (spark.createDataFrame(rows, HISTORY_SCHEMAS[name]) for name, rows in (("results", results), ("qualifying", qualifying)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = fx.feature_table(*tables)
        assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3  # results, qualifying, team points
        found = {r.seq: r for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [found[n].quali_position for n in range(8)] == [11, 2, 13, 4, 15, 6, 17, 8]  # a result without a driver has no qualifying row
    assert [found[n].team_form for n in (0, 2, 4)] == [0.0, 1.0, 3.0]
