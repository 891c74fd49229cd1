"""Tables as folders of part files, damaged seasons, and loads before anything has landed."""

import os

from pyspark.sql import functions as F

from formcast.functions.text import location_slug
from formcast.plans import ingest_jobs
from formcast.plans.history import load_history
from formcast.plans.storage import new_work_dir
from formcast.sources.feeds import Feeds, read_session_feed


def test_load_before_anything_has_landed_is_empty(spark, data_dir):
    feeds = Feeds.read(spark, os.path.join(data_dir, "sf0.001")).landed_by("2017-01-01 00:00:00")
    counts = load_history(spark, feeds, new_work_dir(spark, "test-empty-load"), "2017-01-01 00:00:00")
    assert {r.row_count for r in counts.collect()} == {0}


def test_damaged_season_is_skipped_whole_and_named(spark, data_dir):
    rows = Feeds.read(spark, os.path.join(data_dir, "sf0.001")).session_results
    work = new_work_dir(spark, "test-damaged")
    for year in (2024, 2025):
        rows.where(F.col("race_year") == year).coalesce(1).write.parquet(f"{work}/{year}")
    part = next(f for f in os.listdir(f"{work}/2025") if f.startswith("part-"))
    with open(f"{work}/2025/{part}", "r+b") as file:  # made up damage: the file is cut in the middle
        file.truncate(os.path.getsize(file.name) // 2)
    os.remove(f"{work}/2025/.{part}.crc")
    skipped = []
    found, _ = read_session_feed(spark, f"{work}/{{year}}", 2023, 2025, skipped=skipped)
    assert skipped == [2023, 2025] and {r.race_year for r in found.select("race_year").distinct().collect()} == {2024}


def test_feed_job_names_damaged_seasons_and_keeps_bad_rows_apart(spark, data_dir, tmp_path):
    rows = Feeds.read(spark, os.path.join(data_dir, "sf0.001")).session_results
    root = f"{tmp_path}/landed"
    rows.repartition("race_year").write.partitionBy("race_year").parquet(f"{root}/session_results.parquet")
    season = f"{root}/session_results.parquet/race_year=2021"
    part = next(f for f in os.listdir(season) if f.startswith("part-"))
    with open(f"{season}/{part}", "r+b") as file:  # made up damage: the file is cut in the middle
        file.truncate(os.path.getsize(file.name) // 2)
    os.remove(f"{season}/.{part}.crc")
    found = ingest_jobs.read_session_feed(spark, root, 2019, 2022, out=f"{tmp_path}/parquet")
    assert found.count() == rows.where("race_year in (2019, 2020, 2022)").count()
    assert [r.race_year for r in spark.read.parquet(f"{tmp_path}/parquet/skipped_seasons").collect()] == [2021]

    good = rows.where("race_year = 2024").limit(5)
    good.coalesce(1).write.json(f"{root}/session_results.json")
    with open(f"{root}/session_results.json/part-bad.json", "w") as file:  # made up damage: half a row
        file.write('{"seq": 12, "series_id": "s')
    found = ingest_jobs.read_session_feed(spark, root, fmt="json", out=f"{tmp_path}/json")
    assert sorted(r.seq for r in found.collect()) == sorted(r.seq for r in good.collect())
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/json/corrupt_rows").collect()] == ['{"seq": 12, "series_id": "s']


def test_slug_lowers_each_character_by_itself(spark):
    row = spark.createDataFrame([("\u0391\u03a3 Spa-\u03a3", "S\u00e3o Paulo", None)], "a string, b string, c string").select(*(location_slug(F.col(c)) for c in "abc")).first()
    assert tuple(row) == ("\u03b1\u03c3_spa_\u03c3", "s\u00e3o_paulo", None)
