import pytest
from pyspark.sql import functions as F
from formcast.operators import scenarios as sc


def test_winners_and_shares_from_totals(spark):
    totals = [(0, "A", 10.0), (0, "B", 10.0), (0, "C", 1.0), (1, "A", 5.0), (1, "B", 9.0), (1, "C", 1.0),
              (2, "A", 7.0), (2, "B", 3.0), (2, "C", 1.0), (3, "A", 8.0), (3, "B", 2.0), (3, "C", 1.0)]
    pos = {"A": 0, "B": 1, "C": 2}
    df = spark.createDataFrame([("s1", 0, t, d, pos[d], v) for t, d, v in totals],
                               "series_id string, _block int, trial int, driver_id string, standing_pos int, "
                               "total double")
    shares = {r.driver_id: r.probability for r in sc.win_share(sc.scenario_winners(df), 4).collect()}
    assert shares == {"A": 75.0, "B": 25.0}


def _contest(spark, dnf_rate=0.0, q_stdev=0.0):
    entities = spark.createDataFrame(
        [("s1", "A", 0, 10.0, 5.0, 5.0, 1.0, q_stdev, dnf_rate, 0.0),
         ("s1", "B", 1, 10.0, 5.0, 5.0, 3.0, q_stdev, dnf_rate, 0.0),
         ("s1", "C", 2, 0.0, 1.0, 1.0, 10.0, q_stdev, dnf_rate, 0.0)],
        "series_id string, driver_id string, standing_pos int, base_points double, driver_form double, "
        "team_form double, q_proxy double, q_stdev double, dnf_rate double, sigma double")
    sessions = spark.createDataFrame([("s1", 5, "R", 0), ("s1", 5, "S", 1)],
                                     "series_id string, race_round int, session_type string, event_idx int")
    return entities, sessions


def test_certain_winner_without_noise(spark):
    entities, sessions = _contest(spark)
    shares = sc.win_probabilities(entities, sessions, 50).collect()
    assert [(r.driver_id, r.probability) for r in shares] == [("A", 100.0)]


def test_rate_one_always_masks_and_rate_zero_never(spark):
    for rate, expect in ((1.0, True), (0.0, False)):
        entities, sessions = _contest(spark, dnf_rate=rate, q_stdev=2.0)
        rows = sc.simulate(sc.expand_scenarios(entities, sessions, 20)).select("masked", "value").collect()
        assert all(r.masked == expect for r in rows)
        if expect:
            assert all(r.value == 0.0 for r in rows)


def test_draws_do_not_depend_on_partitioning(spark):
    entities, sessions = _contest(spark, dnf_rate=0.2, q_stdev=3.0)
    entities = entities.withColumn("sigma", F.lit(4.0))
    a = sc.simulate(sc.expand_scenarios(entities, sessions, 30, block_size=7, partitions=3)).drop("_block")
    b = sc.simulate(sc.expand_scenarios(entities.repartition(4), sessions, 30, block_size=11, partitions=5)).drop("_block")
    assert sorted(a.collect()) == sorted(b.collect())
    shares = sc.win_probabilities(entities, sessions, 300, exact=False)
    assert sum(r.probability for r in shares.collect()) == pytest.approx(100.0)


def test_all_draws_of_a_row_are_made_in_one_go(spark):
    rows = sc.simulate(sc.expand_scenarios(*_contest(spark), 20)).select("trial", "value")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "md5(" not in plan
