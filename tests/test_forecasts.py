import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import needs_data
from formcast.operators import scenarios as sc
from formcast.plans import forecast_jobs
from formcast.session import checkpoint_root


def _contest(spark, dnf_rate=0.1, q_stdev=3.0, sigma=4.0, base=(10.0, 10.0, 0.0)):
    entities = spark.createDataFrame(
        [("s1", "A", 0, base[0], 5.0, 5.0, 4.0, q_stdev, dnf_rate, sigma),
         ("s1", "B", 1, base[1], 5.0, 5.0, 6.0, q_stdev, dnf_rate, sigma),
         ("s1", "C", 2, base[2], 6.0, 2.0, 8.0, q_stdev, dnf_rate, sigma)],
        "series_id string, driver_id string, standing_pos int, base_points double, driver_form double, "
        "team_form double, q_proxy double, q_stdev double, dnf_rate double, sigma double")
    sessions = spark.createDataFrame([("s1", r, "R", i) for i, r in enumerate((5, 6, 7, 8))],
                                     "series_id string, race_round int, session_type string, event_idx int")
    return entities, sessions


def test_sampled_shares_agree_with_keyed_simulation(spark):
    entities, sessions = _contest(spark)
    keyed = {r.driver_id: r.probability for r in sc.win_probabilities(entities, sessions, 40000).collect()}
    sampled = {r.driver_id: r.probability
               for r in sc.sampled_win_probabilities(entities, sessions, 50000, block_size=3000).collect()}
    assert sum(sampled.values()) == pytest.approx(100.0)
    for driver in set(keyed) | set(sampled):
        assert abs(keyed.get(driver, 0.0) - sampled.get(driver, 0.0)) < 1.0


def test_sampled_ties_go_to_the_earlier_standing(spark):
    entities, sessions = _contest(spark, dnf_rate=1.0, base=(10.0, 10.0, 10.0))
    rows = sc.sampled_win_probabilities(entities, sessions, 5000).collect()
    assert [(r.driver_id, r.wins, r.probability) for r in rows] == [("A", 5000, 100.0)]


def test_sampled_without_randomness_is_deterministic(spark):
    entities, sessions = _contest(spark, dnf_rate=0.0, q_stdev=0.0, sigma=0.0, base=(0.0, 3.0, 0.0))
    # Linear scorer at positions 4, 6, 8: A scores 9.625 per session, B 8.875, C 8.25;
    # over four sessions A ends on 38.5 and B (3 points ahead at the start) on 38.5,
    # so the tie goes to A, the earlier standing.
    rows = sc.sampled_win_probabilities(entities, sessions, 700, block_size=100).collect()
    assert [(r.driver_id, r.probability) for r in rows] == [("A", 100.0)]


def test_sampled_winner_without_an_id_keeps_its_share(spark):
    entities, sessions = _contest(spark)
    entities = entities.withColumn("driver_id", F.when(F.col("driver_id") != "B", F.col("driver_id")))
    rows = sc.sampled_win_probabilities(entities, sessions, 3000).collect()
    assert sum(r.wins for r in rows) == 3000
    assert {r.driver_id: r.standing_pos for r in rows}[None] == 1


def _many_contests(spark, contests):
    entities, sessions = _contest(spark)
    numbers = spark.range(contests).select(F.concat(F.lit("c"), "id").alias("series_id"), (F.col("id") % 7 / 7).alias("_more"))
    entities = entities.drop("series_id").crossJoin(numbers).withColumn("q_proxy", F.col("q_proxy") + F.col("_more")).drop("_more")
    return entities, sessions.drop("series_id").crossJoin(numbers.select("series_id"))


def test_sampled_shares_do_not_depend_on_partitioning(spark):
    entities, sessions = _many_contests(spark, 9)
    one, other = (sorted(map(str, sc.sampled_win_probabilities(entities.repartition(n), sessions, 500, block_size=200).collect())) for n in (1, 5))
    assert one == other


def test_sampled_forecasts_store_no_more_than_their_entrants(spark):
    entities, sessions = _many_contests(spark, 300)
    before = _stored_bytes(spark)
    assert sc.sampled_win_probabilities(entities, sessions, 50).agg(F.sum("wins")).first()[0] == 300 * 50
    assert _stored_bytes(spark) - before < 300 * 3 * 500


def _stored_bytes(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


@needs_data
def test_answer_requests_writes_one_document_per_request(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    answers, documents = forecast_jobs.answer_requests(spark, root, trials=2000, out=str(tmp_path / "answers"))
    requests = spark.read.parquet(os.path.join(root, "forecast_requests.parquet"))
    assert documents.count() == requests.count()
    assert documents.select("request_id").distinct().count() == requests.count()
    failed = {r.request_id for r in answers.filter("error").collect()}
    docs = {r.request_id: json.loads(r.document) for r in documents.collect()}
    assert all(docs[i]["error"] for i in failed)
    sums = answers.filter(~F.col("error")).groupBy("request_id").agg(F.sum("probability").alias("p")).collect()
    assert sums and all(r.p == pytest.approx(100.0) for r in sums)
    for r in sums:
        if not docs[r.request_id]["error"]:
            assert sum(docs[r.request_id]["probabilities"].values()) == pytest.approx(100.0, abs=0.5)
            assert docs[r.request_id]["simulationsRun"] == 2000


@needs_data
def test_championship_forecast_writes_series_documents(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "forecast")
    board = forecast_jobs.championship_forecast(spark, root, trials=2000, out=out)
    sums = board.groupBy("series_id").agg(F.sum("probability").alias("p")).collect()
    assert sums and all(r.p == pytest.approx(100.0) for r in sums)
    docs = {r.series_id: json.loads(r.document)
            for r in spark.read.schema("series_id string, document string").json(f"{out}/documents").collect()}
    for r in sums:
        assert docs[r.series_id]["error"] is False
        assert docs[r.series_id]["simulationsRun"] == 2000
