import os

from conftest import needs_data
from formcast.plans import ingest_jobs


@needs_data
def test_insert_appends_only_absent_keys(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    first = ingest_jobs.insert_races(spark, root, warehouse=warehouse).count()
    again = ingest_jobs.insert_races(spark, root, warehouse=warehouse)
    assert again.count() == first > 0
    assert again.select("series_id", "race_year", "race_round").distinct().count() == first


@needs_data
def test_quarantine_table_is_written_once_per_session(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    first = ingest_jobs.quarantine_events(spark, root, warehouse=warehouse).count()
    assert ingest_jobs.quarantine_events(spark, root, warehouse=warehouse).count() == first
    assert os.path.isdir(os.path.join(warehouse, "quarantine"))


@needs_data
def test_insert_dimensions_rerun_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = str(tmp_path / "warehouse")
    first = {r.table_name: r.row_count for r in ingest_jobs.insert_dimensions(spark, root, warehouse=warehouse).collect()}
    again = {r.table_name: r.row_count for r in ingest_jobs.insert_dimensions(spark, root, warehouse=warehouse).collect()}
    assert first == again
    assert first["races"] == ingest_jobs.insert_races(spark, root).count()
    assert first["drivers"] == ingest_jobs.insert_drivers(spark, root).count() > 0
