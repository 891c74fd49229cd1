"""Landed rows below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from formcast.operators import schedule
from formcast.operators.ingest import History
from formcast.sources.feeds import SCHEMAS, Feeds


def _schedule(spark, rows):
    # rows: (seq, series, year, round, date, sessions tuple, circuit)
    full = []
    for seq, series, year, rnd, date, slots, circuit in rows:
        slots = list(slots) + [None] * (5 - len(slots))
        full.append((seq, series, year, rnd, f"Event {rnd}", date, "Spa-Fran", "Belgium", *slots, circuit,
                     dt.datetime(year, 1, 1)))
    return spark.createDataFrame(full, SCHEMAS["schedule_feed"])


def _results(spark, rows):
    # rows: (seq, round, session_type, driver, team, grid, position, points, status)
    full = [(seq, "s1", 2024, rnd, st, drv[-1], drv, team, None, None, grid, pos, pts, status,
             dt.datetime(2024, 6, 1)) for seq, rnd, st, drv, team, grid, pos, pts, status in rows]
    return spark.createDataFrame(full, SCHEMAS["session_results"])


def _quali(spark, rows):
    full = [(seq, "s1", 2024, rnd, st, drv[-1], drv, team, None, None, pos, None, None, None,
             dt.datetime(2024, 6, 1)) for seq, rnd, st, drv, team, pos in rows]
    return spark.createDataFrame(full, SCHEMAS["quali_results"])


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_completed_events_stop_at_first_future_event(spark):
    d = dt.datetime
    sched = _schedule(spark, [
        (1, "s1", 2024, 0, d(2024, 2, 1), ("Practice 1",), None),
        (2, "s1", 2024, 1, d(2024, 3, 1), ("Race",), None),
        (3, "s1", 2024, 2, d(2024, 9, 1), ("Race",), None),
        (4, "s1", 2024, 3, d(2024, 4, 1), ("Race",), None),
    ])
    got = [r.race_round for r in schedule.completed_events(sched, "2024-06-01").collect()]
    assert got == [1]


def test_sprint_flags_by_season(spark):
    d = dt.datetime
    sched = _schedule(spark, [(1, "s1", y, 1, d(y, 3, 1), ("Qualifying", "Sprint", "Race"), None)
                              for y in (2020, 2022, 2023)] +
                      [(9, "s1", 2023, 2, d(2023, 4, 1), ("sprint", None, "Race"), None)])
    got = {(r.race_year, r.race_round): (r.is_sprint, r.sprint_quali_name)
           for r in schedule.sprint_weekends(sched, "2024-06-01").collect()}
    assert got == {(2020, 1): (False, None), (2022, 1): (True, "SQ"), (2023, 1): (True, "Sprint Shootout"),
                   (2023, 2): (False, None)}


def test_partial_circuit_record_falls_back_to_flat_fields(spark):
    d = dt.datetime
    sched = _schedule(spark, [
        (1, "s1", 2024, 1, d(2024, 3, 1), ("Race",), ("c1", ("Town", "Land"))),
        (2, "s1", 2024, 2, d(2024, 3, 8), ("Race",), ("c2", (None, "Land"))),
    ])
    got = {r.race_round: (r.circuit_id, r.name, r.location, r.country)
           for r in schedule.derive_circuits(sched, "2024-06-01").collect()}
    assert got == {1: ("c1", "Town", "Land", "Land"), 2: ("spa_fran", "Spa-Fran", "Spa-Fran", "Belgium")}


def _history(spark, results, quali):
    d = dt.datetime
    sched = _schedule(spark, [(1, "s1", 2024, 1, d(2024, 3, 1), ("Qualifying", "Race"), None),
                              (2, "s1", 2024, 2, d(2024, 3, 8), ("Qualifying", "Sprint", "Race"), None)])
    feeds = Feeds(sched, results, quali, _empty(spark, "driver_lookup"), _empty(spark, "team_lookup"))
    return History(feeds, "2024-06-01")


def test_first_landed_row_wins(spark):
    res = _results(spark, [(1, 1, "R", "dA", "X", 1.0, 1.0, 25.0, "Finished"),
                           (5, 1, "R", "dA", "X", 1.0, 1.0, 18.0, "Finished"),
                           (1, 1, "R", "dA", "X", 1.0, 1.0, 25.0, "Finished")])
    h = _history(spark, res, _quali(spark, []))
    assert [(r.seq, r.points) for r in h.results.collect()] == [(1, 25.0)]


def test_null_race_position_rejects_the_weekend_but_bad_quali_only_itself(spark):
    res = _results(spark, [(1, 1, "R", "dA", "X", 1.0, float("nan"), 25.0, "Finished"),
                           (2, 2, "R", "dA", "X", 1.0, 1.0, 25.0, "Finished"),
                           (3, 2, "S", "dA", "X", 1.0, 1.0, 8.0, "Finished")])
    quali = _quali(spark, [(10, 1, "Q", "dA", "X", 1.0), (11, 2, "Q", "dA", "X", None),
                           (12, 2, "Sprint Shootout", "dA", "X", 2.0)])
    h = _history(spark, res, quali)
    rej = {(r.race_round, r.session_type): r.reason for r in h.rejected_sessions.collect()}
    assert rej == {(1, "R"): "null_position", (1, "Q"): "race_session_invalid", (2, "Q"): "null_position"}
    assert sorted((r.race_round, r.session_type) for r in h.results.collect()) == [(2, "R"), (2, "S")]
    assert [(r.race_round, r.session_type) for r in h.qualifying.collect()] == [(2, "SQ")]
    assert [r.race_round for r in h.races.collect()] == [2]


def test_fallback_layout_and_missing_team_columns(spark):
    rows = [(1, "s1", 2024, 1, "R", "44", None, None, "Team A", None, 1.0, 1.0, 25.0, "Finished",
             dt.datetime(2024, 6, 1)),
            (2, "s1", 2024, 1, "R", "7", None, None, None, "Other", 2.0, 2.0, 18.0, "Finished",
             dt.datetime(2024, 6, 1)),
            (3, "s1", 2024, 2, "R", "7", None, None, None, None, 2.0, 2.0, 18.0, "Finished",
             dt.datetime(2024, 6, 1))]
    res = spark.createDataFrame(rows, SCHEMAS["session_results"])
    h = _history(spark, res, _quali(spark, []))
    norm = {r.seq: (r.driver_id, r.constructor_id, r.layout, r.rejected) for r in h.normalized.collect()}
    assert norm == {1: ("44", "Team A", "fallback", False), 2: ("7", None, "fallback", False),
                    3: ("7", None, "fallback", True)}
    rej = {(r.race_round, r.session_type): r.reason for r in h.rejected_sessions.collect()}
    assert rej == {(1, "R"): "missing_team", (2, "R"): "no_team_columns"}
    # a race rejected only for missing team columns still loads its event
    assert [r.race_round for r in h.races.collect()] == [2]
    labels = {r.driver_id: (r.code, r.given_name, r.family_name) for r in h.drivers.collect()}
    assert labels == {}
    assert h.results.filter(F.col("race_round") == 1).count() == 0


def test_tables_of_written_candidates_need_no_join_or_shuffle(spark):
    h = _history(spark, _results(spark, [(1, 2, "S", "dA", "X", 1.0, 1.0, 8.0, "Finished")]), _quali(spark, [(2, 2, "Q", "dA", "X", 1.0)])).materialize()
    assert [(h.results.count(), h.qualifying.count())] == [(1, 1)]
    for table in (h.results, h.qualifying):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
