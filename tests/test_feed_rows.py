"""What session rows carry to their weekend, on rows made up for the test."""

from formcast.operators.ingest import feed_rows, normalize
from formcast.sources.feeds import SCHEMAS


def test_modern_rows_leave_their_fallback_columns_behind(spark):
    row = lambda number, driver, team, name: (number, "s", 2024, 1, "R", str(number), driver, team, name, name, 1.0, 1.0, 1.0, "Finished", None)
    results = spark.createDataFrame([row(1, "a", "t", "Team"), row(2, "b", None, "Team")], SCHEMAS["session_results"])
    rows = feed_rows(results, spark.createDataFrame([], SCHEMAS["quali_results"]))
    assert {r.seq: (r.DriverNumber, r.TeamName, r.ConstructorName) for r in rows.collect()} == {1: (None, None, None), 2: ("2", "Team", "Team")}
    assert {r.seq: (r.driver_id, r.constructor_id, r.layout) for r in normalize(rows).collect()} == {1: ("a", "t", "modern"), 2: ("b", None, "modern")}
