"""Documents below are made up for the tests, including the deliberately broken ones."""

from formcast.operators import standings as sx
from formcast.plans.document_jobs import remaining_races_of, sessions_of_races
from formcast.sources import documents as docs

STANDINGS = ('{"MRData": {"StandingsTable": {"StandingsLists": [{"DriverStandings": ['
             '{"points": "69", "Driver": {"driverId": "ash", "givenName": "Alex", "familyName": "Ash"}, '
             '"Constructors": [{"constructorId": "ex", "name": "X"}, {"constructorId": "wy", "name": "Y"}]}, '
             '{"points": 43, "Driver": {"driverId": "birch", "givenName": "Bo", "familyName": "Birch"}, '
             '"Constructors": []}]}]}}}')
SCHEDULE = ('{"MRData": {"RaceTable": {"Races": ['
            '{"round": "4", "raceName": "Four", "date": "2024-04-07", "Circuit": {"circuitId": "c4", "circuitName": "C4"}},'
            '{"round": "5", "raceName": "Five", "date": "2024-04-21", "Sprint": {"date": "2024-04-20"}, '
            '"Circuit": {"circuitId": "c5", "circuitName": "C5"}}]}}}')


def _standings_docs(spark, bodies):
    rows = [(i + 1, "s1", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, series_id string, fetched_at timestamp_ntz, body string")


def test_bad_documents_give_no_rows(spark):
    bad = ["{}", '{"MRData": {"StandingsTable": {"StandingsLists": [{"DriverSt', "not json",
           '{"MRData": {"StandingsTable": {"StandingsLists": []}}}']
    assert docs.flatten_standings(_standings_docs(spark, bad)).count() == 0


def test_flatten_and_translate(spark):
    flat = docs.flatten_standings(_standings_docs(spark, [STANDINGS]))
    rows = flat.orderBy("pos").collect()
    assert [(r.pos, r.driver_ext_id, r.constructor_ext_id, r.points) for r in rows] == [
        (0, "ash", "ex", 69.0), (1, "birch", None, 43.0)]
    dcw = spark.createDataFrame([("ash", "A"), ("birch", "B")], "external_id string, stored_id string")
    tcw = spark.createDataFrame([("ex", "X"), ("wy", "Y")], "external_id string, stored_id string")
    out = sx.translate_ids(flat, dcw, tcw).orderBy("pos").collect()
    assert [(r.driver_id, r.constructor_id, r.points, r.rejected, r.reason) for r in out] == [
        ("A", "X", 69.0, False, None), (None, None, 43.0, True, "unmapped_team")]


def test_current_standings_picks_latest_valid_document(spark):
    import datetime as dt
    rows = [(1, "s1", dt.datetime(2024, 1, 1), STANDINGS), (2, "s1", dt.datetime(2024, 2, 1), "{}")]
    sd = spark.createDataFrame(rows, "doc_id long, series_id string, fetched_at timestamp_ntz, body string")
    flat = docs.flatten_standings(sd)
    dcw = spark.createDataFrame([("ash", "A"), ("birch", "B")], "external_id string, stored_id string")
    tcw = spark.createDataFrame([("ex", "X")], "external_id string, stored_id string")
    cur = sx.current_standings(sd, flat, dcw, tcw).collect()
    assert [(r.doc_id, r.driver_id, r.constructor_id, r.points, r.standing_pos) for r in cur] == [(1, "A", "X", 69.0, 0)]
    names = sx.display_names(sx.current_standings(sd, flat, dcw, tcw), flat, dcw).collect()
    assert [(r.external_id, r.display_name) for r in names] == [("ash", "Alex Ash")]


def test_remaining_races_and_sessions(spark):
    import datetime as dt
    sd = spark.createDataFrame([(1, "s1", 2024, dt.datetime(2024, 4, 1), SCHEDULE), (2, "s1", 2024,
                                dt.datetime(2024, 4, 2), '{"MRData": {"RaceTable": {"Races": [{"round": "4"')],
                               "doc_id long, series_id string, season int, fetched_at timestamp_ntz, body string")
    rem = remaining_races_of(sd, "2024-04-07")
    assert [(r.round, r.has_sprint) for r in rem.collect()] == [(5, True)]
    sessions = sessions_of_races(rem).orderBy("event_idx").collect()
    assert [(r.race_round, r.session_type, r.event_idx) for r in sessions] == [(5, "R", 0), (5, "S", 1)]


def test_parse_requests_and_dedupe(spark):
    bodies = [
        '{"currentStandings": [{"driver": {"driverId": "A"}, "constructor": {"constructorId": "X"}, "points": 10},'
        '{"driver": {"driverId": "B"}, "points": "9"}, {"driver": {"driverId": "A"}, "constructor": '
        '{"constructorId": "Z"}, "points": 12}], "remainingRaces": [{"round": "5", "Sprint": {"date": "2024-04-20"}},'
        '{"raceName": "no round"}]}',
        '{"currentStandings": []}', '{"currentStandings": [], "remainingRaces": [{"round": "1"}]}', '{"curr',
        '{"currentStandings": [{"driver": {"driverId": "A"}}], "remainingRaces": [{"raceName": "x"}]}',
    ]
    req = spark.createDataFrame([(i + 1, "s1", None, b) for i, b in enumerate(bodies)],
                                "request_id long, series_id string, submitted_at timestamp_ntz, body string")
    parsed = docs.parse_requests(req)
    msgs = {r.request_id: r.message for r in parsed.filter("error").collect()}
    assert msgs == {2: "missing_keys", 3: "empty_standings", 4: "invalid_json", 5: "no_remaining_races"}
    ok = parsed.filter("not error").orderBy("pos").collect()
    assert [(r.driver_id, r.constructor_id, r.points, r.n_sessions) for r in ok] == [
        ("A", "X", 10.0, 2), ("B", None, 9.0, 2), ("A", "Z", 12.0, 2)]
    dd = {r.driver_id: (r.points, r.constructor_id, r.standing_pos) for r in sx.dedupe_standings(parsed).collect()}
    assert dd == {"A": (12.0, "Z", 0), "B": (9.0, None, 1)}


def test_only_one_complete_json_value_counts(spark):
    good = '{"MRData": {"StandingsTable": {"StandingsLists": [{"DriverStandings": [{"points": "5"}]}]}}}'
    bodies = [good, f" {good}\n", good + " and more", good + "]", good + "}", good + good, f"{good},{good}", f'{good},"a":1', good.replace('"', "'"), good[:-1], "", None, "5"]
    rows = spark.createDataFrame([(n, "s1", body) for n, body in enumerate(bodies)], "doc_id long, series_id string, body string")
    assert sorted(r.doc_id for r in docs.flatten_standings(rows).collect()) == [0, 1]
    whole = rows.select("doc_id", docs.is_one_json_value(rows.body).alias("whole"))
    assert [r.doc_id for r in whole.collect() if r.whole] == [0, 1, 12]
