import pytest
from pyspark.sql import functions as F

from formcast.operators import features as fx
from formcast.operators import profiles as px
from golden import EXPECTED, frames


@pytest.mark.parametrize("scope", ["entity", "global"])
def test_feature_table_matches_golden_history(spark, scope):
    results, quali = frames(spark)
    rows = {r.seq: r for r in fx.feature_table(results, quali, scope).collect()}
    assert len(rows) == len(EXPECTED)
    for seq, (q, dnf, d_ent, d_glob, t_ent, t_glob) in EXPECTED.items():
        r = rows[seq]
        assert r.quali_position == q and r.dnf == dnf
        assert r.driver_form == pytest.approx(d_ent if scope == "entity" else d_glob, abs=1e-4)
        assert r.team_form == pytest.approx(t_ent if scope == "entity" else t_glob, abs=1e-4)


def test_team_round_points_and_points_sd(spark):
    results, _ = frames(spark)
    trp = {(r.constructor_id, r.race_round): r.team_points for r in fx.team_round_points(results).collect()}
    assert [trp[("X", k)] for k in (1, 2, 3)] == [43, 51, 43]
    assert [trp[("Y", k)] for k in (1, 2, 3)] == [15, 7, 15]
    sd = {r.series_id: r.points_sd for r in px.points_stddev(results).collect()}
    assert sd["s1"] == pytest.approx(8.1095, abs=1e-4) and sd[None] == pytest.approx(8.1095, abs=1e-4)


def test_profiles_with_cold_start_defaults(spark):
    results, quali = frames(spark)
    stats = px.HistoryStats(results, quali)
    roster = spark.createDataFrame(
        [("s1", d, None, float(i), i) for i, d in enumerate("ABCD")] + [("s1", "N", "Y", 0.0, 4)],
        "series_id string, driver_id string, constructor_id string, points double, standing_pos int")
    resolved = px.resolve_roster(roster, stats)
    got = {r.driver_id: r for r in px.fill_cold_start(stats.raw_profiles(resolved)).collect()}
    expected = {
        "A": ("X", 17.25, 45.6667, 1.5, 1.0, 0.25), "B": ("X", 21.5, 45.6667, 2, 0, 0),
        "C": ("X", 11.75, 45.6667, 2.5, 0.5774, 0.5), "D": ("Y", 15, 12.3333, 5, 3, 0),
        "N": ("Y", 0, 12.3333, 10, 3, 0.05),
    }
    for d, (team, form, tform, qp, qs, dnf) in expected.items():
        r = got[d]
        assert r.team_id == team
        assert (r.driver_form, r.team_form, r.q_proxy, r.q_stdev, r.dnf_rate) == pytest.approx(
            (form, tform, qp, qs, dnf), abs=1e-4)


def test_frame_limits_on_one_driver(spark):
    rows = [(i, "s1", 2024, i, "R", "A", "X", i, i, float(i), "Finished") for i in range(1, 13)]
    results = spark.createDataFrame(rows, "seq long, series_id string, race_year int, race_round int, "
                                          "session_type string, driver_id string, constructor_id string, grid int, "
                                          "position int, points double, status string")
    quali = spark.createDataFrame([(100 + i, "s1", 2024, i, "Q", "A", "X", i, None, None, None) for i in range(1, 13)],
                                  "seq long, series_id string, race_year int, race_round int, session_type string, "
                                  "driver_id string, constructor_id string, position int, q1 string, q2 string, "
                                  "q3 string")
    last = fx.driver_form_lagged(results).orderBy(F.col("seq").desc()).first()
    assert last.driver_form == 9
    assert fx.driver_form_latest(results).first().driver_form == 10
    prof = fx.quali_profile(fx.with_quali_fallback(fx.results_with_quali(results, quali))).first()
    assert prof.q_proxy == pytest.approx(7.5) and prof.q_stdev == pytest.approx(3.0277, abs=1e-4)


def test_left_joins_keep_row_count_and_repartition_changes_nothing(spark):
    results, quali = frames(spark)
    a = sorted(fx.feature_table(results, quali).collect())
    b = sorted(fx.feature_table(results.repartition(5), quali.repartition(3)).collect())
    assert a == b and len(a) == results.count()


def test_changing_a_future_result_leaves_earlier_features(spark):
    results, quali = frames(spark)
    changed = results.withColumn("points", F.when(F.col("seq") == 11, F.lit(1.0)).otherwise(F.col("points")))
    before = {r.seq: (r.driver_form, r.team_form) for r in fx.feature_table(results, quali).collect()}
    after = {r.seq: (r.driver_form, r.team_form) for r in fx.feature_table(changed, quali).collect()}
    assert all(before[s] == after[s] for s in range(1, 12))
