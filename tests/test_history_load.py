import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formcast.operators.ingest import NATURAL_KEY, History, history_violations
from formcast.plans.history import HISTORY_TABLES, incremental_load, load_history, read_history
from formcast.plans.storage import SEASON_PARTS, append_absent, new_work_dir, read_table, replace_seasons, with_series_part
from formcast.sources.feeds import Feeds


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_twice_adds_nothing(spark, data_dir):
    feeds = Feeds.read(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = new_work_dir(spark, "test-backfill")
    first = {r.table_name: r.row_count for r in load_history(spark, feeds, warehouse).collect()}
    results_before = _rows(read_history(spark, warehouse, "results"))
    second = {r.table_name: r.row_count for r in load_history(spark, feeds, warehouse).collect()}
    assert first == second and set(first) == set(HISTORY_TABLES)
    assert _rows(read_history(spark, warehouse, "results")) == results_before
    expected = History(feeds).results
    assert results_before == _rows(expected.select(*read_history(spark, warehouse, "results").columns))
    quarantine = read_history(spark, warehouse, "quarantine")
    assert quarantine.count() == History(feeds).rejected_sessions.count()


def test_restart_after_partial_load_completes_without_doubles(spark, data_dir):
    feeds = Feeds.read(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = new_work_dir(spark, "test-restart")
    h = History(feeds)
    # a stopped load: only part of the results table was written
    append_absent(spark, h.results.filter(F.col("race_year") < 2022), f"{warehouse}/results", NATURAL_KEY, by_season=True)
    load_history(spark, feeds, warehouse)
    got = read_history(spark, warehouse, "results")
    assert got.count() == got.select(*NATURAL_KEY).distinct().count() == h.results.count()


@pytest.mark.parametrize("cut", ["2017-01-01 00:00:00", "2023-06-01 00:00:00"])
def test_incremental_load_equals_full_load(spark, data_dir, cut):
    feeds = Feeds.read(spark, os.path.join(data_dir, "odd"))
    warehouse = new_work_dir(spark, "test-incremental")
    incremental_load(spark, feeds, warehouse, cut)
    full = History(feeds).materialize()
    tables = {name: full.table(name) for name in HISTORY_TABLES} | {"quarantine": full.rejected_sessions}
    violations = history_violations(full)
    for name, rows in {**tables, "constraint_violations": violations}.items():
        got = spark.read.parquet(f"{warehouse}/{name}") if name == "constraint_violations" else read_history(spark, warehouse, name)
        assert Counter(map(str, got.collect())) == Counter(map(str, rows.select(*got.columns).collect())), name


def test_later_rows_withdraw_a_loaded_session_and_can_bring_it_back(spark):
    path, schema = f"{new_work_dir(spark, 'test-seasons')}/table", "race_year int, series_id string, driver string, points double"

    def shown(rows, year=None):
        df = spark.createDataFrame(rows, schema)
        replace_seasons(spark, df, path, lambda y, part: year in (None, y))
        return set(map(tuple, read_table(spark, path, df.schema).collect()))

    first = {(2019, "s", "a", 1.0), (2019, "s", None, 2.0), (2020, "s", "b", 3.0), (2019, "t", "c", 4.0)}
    assert shown(list(first)) == first
    assert shown([(2019, "s", "a", 5.0)], year=2019) == {(2019, "s", "a", 5.0), (2020, "s", "b", 3.0)}
    assert shown([r for r in first if r[0] == 2019], year=2019) == first
    assert shown([], year=2020) == {r for r in first if r[0] == 2019}
    assert shown(list(first)) == first
    assert spark.read.parquet(path).count() == 4


def test_only_parts_in_scope_are_written(spark):
    path = f"{new_work_dir(spark, 'test-scope')}/table"
    rows = spark.createDataFrame([(y, f"s{n}", n) for y in (2019, 2020) for n in range(40)], "race_year int, series_id string, n int")
    replace_seasons(spark, rows, path)
    files = lambda: {r.file for r in spark.read.parquet(path).select(F.input_file_name().alias("file")).distinct().collect()}
    before = files()
    part = with_series_part(rows).where("series_id = 's7' and race_year = 2020").select(*SEASON_PARTS).first()
    replace_seasons(spark, with_series_part(rows).where((F.col("race_year") == part[0]) & (F.col("series_part") == part[1])).drop("series_part"), path, lambda *p: p == tuple(part))
    assert len(before - files()) == len(files() - before) >= 1 and len(before & files()) == len(before) - len(before - files())
    assert spark.read.parquet(path).count() == rows.count()
