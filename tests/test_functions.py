import pytest
from pyspark.sql import functions as F

from formcast.functions.draws import bounded_round, box_muller, keyed_uniform, keyed_uniforms
from formcast.functions.text import format_lap_time, format_percent, location_slug


def test_keyed_uniform_vectors(spark):
    df = spark.createDataFrame([(0, 0, "A")], "trial int, event_idx int, driver_id string")
    row = df.select(
        keyed_uniform(42, "q1", "trial", "event_idx", "driver_id").alias("u1"),
        keyed_uniform(42, "q2", "trial", "event_idx", "driver_id").alias("u2"),
        keyed_uniform(42, "dnf", "trial", "event_idx", "driver_id").alias("u3"),
    ).withColumn("z", box_muller(F.col("u1"), F.col("u2"))).first()
    assert row.u1 == pytest.approx(0.6457419550373437, abs=1e-15)
    assert row.u2 == pytest.approx(0.9927899121643079, abs=1e-15)
    assert row.u3 == pytest.approx(0.6020972321659394, abs=1e-15)
    assert row.z == pytest.approx(0.9343000963059181, abs=1e-12)


def test_bounded_round_clips_and_rounds_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1.0,), (25.0,), (None,)], "m double")
    got = [r[0] for r in df.select(bounded_round(F.col("m"), 1.0, 20.0)).collect()]
    assert got == [2.0, 4.0, 1.0, 20.0, None]


def test_format_lap_time(spark):
    df = spark.createDataFrame([(89_708_000,), (90_000_000,), (None,), (3_723_000_001,)], "us long")
    got = [r[0] for r in df.select(format_lap_time(F.col("us"))).collect()]
    assert got == ["0:01:29.708000", "0:01:30", None, "1:02:03.000001"]


def test_location_slug_keeps_accents_and_punctuation(spark):
    # Place names are made up for the test.
    names = ["Spa-Francorchamps", "São Paulo", "Vel-Marrow Ford", "Sõa Piér", "ÉLAN  Park.", "x"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(location_slug(F.col("n"))).collect()]
    assert got == ["spa_francorchamps", "são_paulo", "vel_marrow_ford", "sõa_piér", "élan__park.", "x"]


def test_format_percent(spark):
    df = spark.createDataFrame([(12.5,), (100.0,), (0.004,), (None,)], "p double")
    got = [r[0] for r in df.select(format_percent(F.col("p"))).collect()]
    assert got == ["12.50%", "100.00%", "0.00%", None]


def test_uniforms_of_several_streams_are_the_keyed_ones(spark):
    # Ids are made up for the test; some are too long to be digested with the others.
    ids = ["A", None, "", "Sõa", "x" * 42, "x" * 43, "x" * 300]
    df = spark.createDataFrame([(n, d) for n, d in enumerate(ids)], "trial int, driver_id string").coalesce(1)
    drawn = keyed_uniforms(42, ("q1", "dnf", "n2"), "trial", "driver_id")
    rows = df.select(drawn.alias("drawn"), *(keyed_uniform(42, s, "trial", "driver_id").alias(s) for s in ("q1", "dnf", "n2"))).collect()
    assert [tuple(r.drawn) for r in rows] == [(r.q1, r.dnf, r.n2) for r in rows]
    assert df.where("trial < 0").select(drawn).collect() == []
