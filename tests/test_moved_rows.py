"""Jobs move each row across the network as few times, and as lightly, as their result allows."""

import os
from formcast.plans import ingest_jobs


def test_facts_of_a_fresh_warehouse_are_whole_and_written_in_place(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    warehouse = ingest_jobs.store_facts(spark, root)
    loaded = ingest_jobs.history(spark, root)
    for name, stored in zip(ingest_jobs.FACTS, ingest_jobs.stored_facts(spark, root, warehouse=warehouse)):
        assert sorted(map(str, stored.collect())) == sorted(map(str, loaded.table(name).select(*stored.columns).collect()))
        assert not [f for f in os.listdir(f"{warehouse.removeprefix('file:')}/{name}") if f.startswith("race_year=")]


def test_known_facts_leave_lap_times_behind(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    results, qualifying = ingest_jobs.known_facts(spark, root)
    loaded = ingest_jobs.history(spark, root)
    assert not {"q1", "q2", "q3"} & set(qualifying.columns)
    assert sorted(map(str, results.collect())) == sorted(map(str, loaded.results.collect()))
    assert sorted(map(str, qualifying.collect())) == sorted(map(str, loaded.qualifying.select(*qualifying.columns).collect()))
