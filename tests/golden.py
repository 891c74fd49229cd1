"""A small hand-made history with known features (all values made up for the tests)."""

RESULT_COLUMNS = ("seq long, series_id string, race_year int, race_round int, session_type string, driver_id string, "
                  "constructor_id string, grid int, position int, points double, status string")
QUALI_COLUMNS = ("seq long, series_id string, race_year int, race_round int, session_type string, "
                 "driver_id string, constructor_id string, position int, q1 string, q2 string, q3 string")

RESULTS = [
    (1, 1, "R", "A", "X", 1, 1, 25.0, "Finished"),
    (2, 1, "R", "B", "X", 3, 2, 18.0, "Finished"),
    (3, 1, "R", "C", "Y", 2, 3, 15.0, "+1 Lap"),
    (4, 2, "R", "B", "X", 2, 1, 25.0, "Finished"),
    (5, 2, "R", "A", "X", 1, 2, 18.0, "Finished"),
    (6, 2, "R", "C", "Y", 3, 3, 0.0, "Retired"),
    (7, 2, "S", "A", "X", 2, 1, 8.0, "Finished"),
    (8, 2, "S", "C", "Y", 1, 2, 7.0, "Finished"),
    (9, 3, "R", "C", "X", 4, 1, 25.0, "Finished"),
    (10, 3, "R", "A", "X", 1, 2, 18.0, None),
    (11, 3, "R", "D", "Y", 5, 3, 15.0, "Finished"),
]
QUALI = [(1, "Q", "A", 1), (1, "Q", "B", 2), (1, "Q", "C", 3), (2, "Q", "A", 1), (2, "Q", "B", 2),
         (2, "SQ", "A", 3), (2, "Sprint Shootout", "C", 2), (3, "Q", "A", 1), (3, "Q", "C", 2), (3, "Q", "E", 9)]

# expected per seq: quali, dnf, driver form (entity, global), team form (entity, global)
EXPECTED = {
    1: (1, 0, 0, 0, 0, 0), 2: (2, 0, 0, 0, 0, 0), 3: (3, 1, 0, 0, 0, 0),
    4: (2, 0, 18, 18, 43, 43), 5: (1, 0, 25, 21.5, 43, 43), 6: (3, 1, 15, 19.3333, 15, 29),
    7: (3, 0, 21.5, 19, 43, 43), 8: (2, 0, 7.5, 15.2, 15, 29), 9: (2, 0, 7.3333, 13, 47, 36.3333),
    10: (1, 1, 17, 9.6, 47, 36.3333), 11: (5, 0, 0, 8.25, 11, 29),
}


def frames(spark):
    results = spark.createDataFrame(
        [(s, "s1", 2024, r, t, d, c, g, p, pts, st) for s, r, t, d, c, g, p, pts, st in RESULTS], RESULT_COLUMNS)
    quali = spark.createDataFrame(
        [(100 + i, "s1", 2024, r, t, d, "X", p, None, None, None) for i, (r, t, d, p) in enumerate(QUALI)],
        QUALI_COLUMNS)
    return results, quali
