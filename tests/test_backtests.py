"""Season-by-season evaluation and final tables against plain versions, on rows made up for the tests."""

import random

import numpy as np
import pytest

from formcast.ml.seasons import evaluate_seasons, with_earlier_means
from formcast.operators import scenarios as sc

FRAME = ("race_year int, points double, driver_key string, constructor_key string, grid double, quali_position double, "
         "driver_form double, team_form double")


def made_up_frame(late=0.0):
    rng = random.Random(9)
    rows = []
    for year in (2019, 2020, 2022, 2023):
        for n in range(300):
            driver, grid = f"d{n % 12}" if year < 2023 else f"new{n % 5}", float(rng.randrange(1, 21))
            points = 20 - grid + n % 12 / 3 + rng.gauss(0, 2) + (late if year == 2023 else 0)
            rows.append((year, points, driver, rng.choice(["privateer", "x", "unknown"]), grid, grid, rng.random() * 9, rng.random()))
    return rows


def test_each_season_is_predicted_from_earlier_ones(spark):
    rows = made_up_frame()
    found = {r.race_year: r for r in evaluate_seasons(spark.createDataFrame(rows, FRAME).repartition(3)).collect()}
    assert set(found) == {2020, 2022, 2023}
    for year, row in found.items():
        train, test = [r[1] for r in rows if r[0] < year], [r[1] for r in rows if r[0] == year]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_mse == pytest.approx(np.mean((np.array(test) - np.mean(train)) ** 2))
        assert row.mse < 0.4 * row.baseline_mse and row.mae ** 2 <= row.mse
    changed = {r.race_year: r for r in evaluate_seasons(spark.createDataFrame(made_up_frame(late=50.0), FRAME)).collect()}
    assert all(tuple(changed[y])[1:] == pytest.approx(tuple(found[y])[1:]) for y in (2020, 2022)) and changed[2023].mse > found[2023].mse


def test_earlier_means_never_see_their_own_season(spark):
    rows = made_up_frame()
    for r in with_earlier_means(spark.createDataFrame(rows, FRAME), "driver_key", "mean", smoothing=10.0).select("race_year", "driver_key", "mean").distinct().collect():
        before = [p[1] for p in rows if p[0] < r.race_year]
        own = [p[1] for p in rows if p[0] < r.race_year and p[2] == r.driver_key]
        assert r["mean"] == pytest.approx((sum(own) + 10 * np.mean(before)) / (len(own) + 10) if before else 0.0)


def test_final_tables_agree_with_keyed_trials(spark):
    entities = spark.createDataFrame(
        [("s1", d, n, base, 5.0 - n, 5.0, 3.0 + 2 * n, 3.0, 0.1, 4.0) for n, (d, base) in enumerate([("A", 10.0), ("B", 12.0), (None, 3.0), ("D", None), ("E", 0.0)])],
        "series_id string, driver_id string, standing_pos int, base_points double, driver_form double, team_form double, q_proxy double, q_stdev double, dnf_rate double, sigma double")
    sessions = spark.createDataFrame([("s1", n, "R", n) for n in range(5)], "series_id string, race_round int, session_type string, event_idx int")
    found = {r.standing_pos: r for r in sc.sampled_final_tables(entities, sessions, 10_000).collect()}
    filled = entities.fillna({"base_points": 0.0, "driver_id": "C"})
    totals = {}
    for r in sc.scenario_totals(sc.simulate(sc.expand_scenarios(filled, sessions, 4_000))).collect():
        totals.setdefault(r.trial, {})[r.standing_pos] = r.total
    places = [{p: n for n, p in enumerate(sorted(t, key=lambda p: (-t[p], p)), 1)} for t in totals.values()]
    for pos, row in found.items():
        assert abs(row.expected_points - np.mean([t[pos] for t in totals.values()])) < 1
        assert abs(row.expected_position - np.mean([p[pos] for p in places])) < 0.15
        assert abs(row.podium_probability - 100 * np.mean([p[pos] <= 3 for p in places])) < 2.5
    assert sum(r.expected_position for r in found.values()) == pytest.approx(15) and sum(r.podium_probability for r in found.values()) == pytest.approx(300)
