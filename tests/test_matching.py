"""Name keys and the proposal of stored ids, on drivers made up for the tests."""

import json

from formcast.operators.matching import match_drivers, plain_name
from formcast.plans.document_jobs import match_driver_ids


def test_names_differ_only_in_letters():
    assert plain_name(" Ján   ŇOVÁK ") == plain_name("jan novak") == "jan novak"
    assert plain_name("ΟΔΟΣ") == "οδοσ" and plain_name("İpek") == "ipek"
    assert plain_name("Jo-Ann") != plain_name("Jo Ann")


def test_no_stored_id_is_given_twice(spark):
    entries = spark.createDataFrame([
        ("known", "s1", "Ann", "Lee"), ("renée", "s1", "Renée", "Dupont "), ("twin1", "s1", "Max", "Two"), ("twin2", "s1", "MAX", "Two"),
        ("double", "s1", "Kim", "Ro"), ("far", "s2", "Renee", "Dupont"), ("part", "s1", None, "Dupont"), (None, "s1", "Renee", "Dupont"),
        ("moved", "s1", "Ola", "Berg"), ("moved", "s2", "Ola", "Berg")], "driver_ext_id string, series_id string, given_name string, family_name string")
    lookup = spark.createDataFrame([
        ("r_dupont", "s1", "RENEE", "Dupont"), ("r_dupont", "s1", "Renee ", "Dupont"), ("m_two", "s1", "Max", "Two"), ("k1", "s1", "Kim", "Ro"),
        ("k2", "s1", "Kim", "Ro"), ("taken", "s1", "Kim", "Ro"), ("o_berg", "s2", "Ola", "Berg"), ("none", "s1", None, "Dupont")],
        "DriverId string, series_id string, GivenName string, FamilyName string")
    crosswalk = spark.createDataFrame([("known", "a_lee"), ("other", "taken")], "external_id string, stored_id string")
    found = {r.external_id: (r.status, r.stored_id, r.candidates) for r in match_drivers(entries, lookup, crosswalk).collect()}
    assert found == {
        "known": ("mapped", "a_lee", 0), "renée": ("proposed", "r_dupont", 1), "twin1": ("ambiguous", None, 1), "twin2": ("ambiguous", None, 1),
        "double": ("ambiguous", None, 2), "far": ("unmatched", None, 0), "part": ("unmatched", None, 0), "moved": ("proposed", "o_berg", 1)}


def test_proposals_are_written_as_crosswalk_entries(spark, tmp_path):
    entry = {"points": 1, "Driver": {"driverId": "x1", "givenName": "Zoé", "familyName": "Fox"}, "Constructors": []}
    body = json.dumps({"MRData": {"StandingsTable": {"StandingsLists": [{"DriverStandings": [entry]}]}}})
    tables = {
        "standings_docs": spark.createDataFrame([(1, "s1", body)], "doc_id long, series_id string, body string").selectExpr(
            "doc_id", "series_id", "timestamp_ntz'2026-01-01' AS fetched_at", "body"),
        "driver_lookup": spark.createDataFrame([("z_fox", "s1", "Zoe", "Fox")], "DriverId string, series_id string, GivenName string, FamilyName string"),
        "driver_crosswalk": spark.createDataFrame([("a", "b")], "external_id string, stored_id string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in match_driver_ids(spark, str(tmp_path), f"{tmp_path}/out").collect()] == [("x1", "proposed", "z_fox", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/driver_crosswalk_addition").collect()] == [("x1", "z_fox")]
