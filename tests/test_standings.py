from formcast.operators import standings as sx

SCHEMA = ("seq long, series_id string, race_year int, race_round int, session_type string, driver_id string, "
          "constructor_id string, grid int, position int, points double, status string")


def _row(seq, rnd, driver, team, position, points, kind="R"):
    return (seq, "s1", 2025, rnd, kind, driver, team, 1, position, points, "Finished")


def test_teammate_battles_counts_shared_sessions_and_outright_wins(spark):
    rows = [
        _row(1, 1, "a", "t1", 1, 25.0), _row(2, 1, "b", "t1", 3, 15.0),      # a ahead of b
        _row(3, 2, "a", "t1", 4, 12.0), _row(4, 2, "b", "t1", 2, 18.0),      # b ahead of a
        _row(5, 3, "a", "t1", 5, 10.0), _row(6, 3, "b", "t1", 5, 10.0),      # tie: nobody ahead
        _row(7, 4, "a", "t1", 2, 18.0), _row(8, 4, "b", "t1", None, 0.0),    # b unclassified: no shared session
        _row(9, 1, "c", "t2", 2, 18.0),                                     # c alone in t2
    ]
    out = {(r.driver_id, r.constructor_id): (r.sessions, r.ahead, r.ahead_share)
           for r in sx.teammate_battles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {("a", "t1"): (3, 1, round(1 / 3, 6)), ("b", "t1"): (3, 1, round(1 / 3, 6))}


def test_constructor_standings_sums_team_points_and_ranks_ties_by_id(spark):
    rows = [_row(1, 1, "a", "t2", 1, 25.0), _row(2, 1, "b", "t1", 2, 18.0), _row(3, 1, "c", "t1", 9, 7.0),
            _row(4, 1, "d", None, 3, 15.0), _row(5, 1, "a", "t2", 8, 0.0, kind="S")]
    out = [(r.constructor_id, r.points, r.wins, r.entries, r.rank)
           for r in sx.constructor_standings(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()]
    assert out == [("t1", 25.0, 0, 2, 1), ("t2", 25.0, 1, 2, 2)]
