"""What-if forecasts: exact keyed simulations per series, large-trial forecasts
from live standings or stored requests, leaderboards and response documents.

Contests are series (from loaded history or live standings) or stored
requests. Entities carry their profile and the contest's noise scale (sigma,
the sample deviation of the series' result points).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators import profiles as px
from formcast.operators import report as rx
from formcast.operators import scenarios as sc
from formcast.operators import standings as sx
from formcast.operators.schedule import DEFAULT_AS_OF, future_sessions
from formcast.plans.document_jobs import remaining_races_of, sessions_of_races
from formcast.plans.feature_jobs import FEATURE_SQL_CTES
from formcast.plans.ingest_jobs import known_facts, store_facts, stored_facts
from formcast.plans.storage import new_work_dir, stored
from formcast.session import year_of
from formcast.sources import documents as docs
from formcast.sources.feeds import read_table

SEED = 42
EXACT_TRIALS = 200
SCENARIO_KEY = ["series_id", "trial", "event_idx", "driver_id"]


def _with_position(shares: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each winner's standings position; a winner without a driver id keeps its share."""
    places = entities.select(F.col("series_id").alias("_series"), F.col("driver_id").alias("_driver"), "standing_pos")
    same = (F.col("series_id") == F.col("_series")) & F.col("driver_id").eqNullSafe(F.col("_driver"))
    return shares.join(places, same).drop("_series", "_driver")


class SeriesContests:
    """Series-level contests from loaded history: entities are the drivers of the
    season's standings (base = points, standing_pos = rank) with their profiles;
    sessions are the season's events in force dated after as_of."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None):
        results, qualifying = known_facts(spark, root, warehouse, as_of)
        season = year_of(as_of)
        self.stats = stats = px.HistoryStats(results, qualifying)
        self.standings = sx.season_standings(results).filter(F.col("race_year") == season)
        roster = self.standings.select(
            "series_id", "driver_id", F.col("points").alias("base_points"), F.col("rank").alias("standing_pos"),
        ).join(stats.latest_team, px.DRIVER, "left").withColumnRenamed("historical_team", "team_id")
        sigma = px.series_points_sd(results)
        self.entities = stored(px.fill_cold_start(stats.raw_profiles(roster)).join(sigma, "series_id", "left"), "entities")
        self.sessions = future_sessions(read_table(spark, root, "schedule_feed"), as_of, season)

    def scenarios(self, trials: int = EXACT_TRIALS) -> DataFrame:
        return sc.expand_scenarios(self.entities, self.sessions, trials)

    def probabilities(self, trials: int = EXACT_TRIALS, exact: bool = True, seed: int = SEED) -> DataFrame:
        """Exact keyed shares, or (exact=False) sampled ones for large trial counts."""
        if exact:
            return _with_position(sc.win_probabilities(self.entities, self.sessions, trials, seed), self.entities)
        return sc.sampled_win_probabilities(self.entities, self.sessions, trials, seed)


def _steps(spark, root, upto: str, trials: int = EXACT_TRIALS) -> DataFrame:
    streams = sc.STREAMS[:{"draw": 2, "score": 2, "noise": 4, "mask": 5}[upto]]
    rows = sc.draw_positions(sc.with_draws(SeriesContests(spark, root).scenarios(trials), SEED, streams), SEED)
    if upto == "draw":
        return rows
    rows = sc.score(rows)
    if upto == "score":
        return rows
    rows = sc.add_noise(rows, SEED)
    if upto == "noise":
        return rows
    return sc.bernoulli_mask(rows, SEED)


def expand_scenarios(spark: SparkSession, root: str, trials: int = EXACT_TRIALS) -> DataFrame:
    return SeriesContests(spark, root).scenarios(trials).select(
        "series_id", "trial", "event_idx", "driver_id", "race_round", "session_type", *sc.PROFILE_COLUMNS)


def sample_bounded_normal(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root, "draw").select(*SCENARIO_KEY, "z", "drawn_position")


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root, "score").select(*SCENARIO_KEY, "prediction")


def add_noise(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root, "noise").select(*SCENARIO_KEY, "z_noise", "noisy")


def bernoulli_mask(spark: SparkSession, root: str) -> DataFrame:
    return _steps(spark, root, "mask").select(*SCENARIO_KEY, "u", "masked", "value")


def scenario_totals(spark: SparkSession, root: str) -> DataFrame:
    return sc.scenario_totals(_steps(spark, root, "mask")).select(
        "series_id", "trial", "driver_id", "standing_pos", "total")


def scenario_winners(spark: SparkSession, root: str) -> DataFrame:
    return sc.scenario_winners(sc.scenario_totals(_steps(spark, root, "mask"))).select(
        "series_id", "trial", "driver_id", "total")


def win_share(spark: SparkSession, root: str) -> DataFrame:
    winners = sc.scenario_winners(sc.scenario_totals(_steps(spark, root, "mask")))
    return sc.win_share(winners, EXACT_TRIALS)


def scenario_win_probabilities(spark: SparkSession, root: str, trials: int = EXACT_TRIALS, as_of=DEFAULT_AS_OF,
                               seed: int = SEED) -> DataFrame:
    return SeriesContests(spark, root, as_of).probabilities(trials, seed=seed).select("series_id", "driver_id", "wins", "probability")


def format_percent(spark: SparkSession, root: str) -> DataFrame:
    from formcast.functions.text import format_percent as pct
    probs = SeriesContests(spark, root).probabilities()
    return probs.select("series_id", "driver_id", pct(F.col("probability")).alias("percent"))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return rx.leaderboard(SeriesContests(spark, root).probabilities()).select(
        "series_id", "driver_id", "probability", "standing_pos", "rank", "percent")


def top_entity(spark: SparkSession, root: str) -> DataFrame:
    contests = SeriesContests(spark, root)
    return rx.top_entity(contests.standings, contests.probabilities())


def series_forecast_all(spark: SparkSession, root: str, trials: int = 10_000, as_of=DEFAULT_AS_OF,
                        seed: int = SEED, warehouse: str | None = None) -> DataFrame:
    """Every series at once from history alone."""
    probs = SeriesContests(spark, root, as_of, warehouse).probabilities(trials, exact=False, seed=seed)
    return rx.leaderboard(probs).select("series_id", "driver_id", "probability", "rank")


class LiveContests:
    """Series contests from live documents: each series' current standings,
    profiles by the resolved team, and the sessions of its remaining races.

    History comes from the stored tables of ``warehouse``, which is loaded from the feeds when not given."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, series_id: str | None = None, warehouse: str | None = None):
        self.warehouse = warehouse or store_facts(spark, root, as_of)
        results, qualifying = stored_facts(spark, root, as_of, self.warehouse)
        if series_id is not None:
            results, qualifying = (table.filter(F.col("series_id") == series_id) for table in (results, qualifying))
        standings_docs = read_table(spark, root, "standings_docs")
        schedule_docs = read_table(spark, root, "schedule_docs")
        if series_id is not None:
            standings_docs = standings_docs.filter(F.col("series_id") == series_id)
            schedule_docs = schedule_docs.filter(F.col("series_id") == series_id)
        self.flat = docs.flatten_standings(standings_docs)
        crosswalk = read_table(spark, root, "driver_crosswalk")
        self.standings = sx.current_standings(standings_docs, self.flat, crosswalk,
                                              read_table(spark, root, "team_crosswalk"))
        self.names = sx.display_names(self.standings, self.flat, crosswalk)
        stats = px.HistoryStats(results, qualifying)
        roster = px.resolve_roster(self.standings, stats).withColumnRenamed("points", "base_points")
        sigma = px.series_points_sd(results)
        self.entities = stored(px.fill_cold_start(stats.raw_profiles(roster)).join(sigma, "series_id", "left"), "entities")
        self.races = remaining_races_of(schedule_docs, as_of)
        self.sessions = sessions_of_races(self.races).drop("season")

    def probabilities(self, trials: int, scorer=sc.linear_scorer, predictions: DataFrame | None = None,
                      seed: int = SEED) -> DataFrame:
        return sc.sampled_win_probabilities(self.entities, self.sessions, trials, seed, scorer=scorer,
                                            predictions=predictions)


def _named_board(live: LiveContests, shares: DataFrame) -> DataFrame:
    names = live.names.select("series_id", "driver_id", "display_name")
    return rx.leaderboard(shares).join(names, px.DRIVER, "left").select("series_id", "driver_id", "display_name", "probability", "rank")


def write_model_forecast(spark: SparkSession, live: LiveContests, model_dir: str, out: str, trials: int = 50_000, seed: int = SEED) -> DataFrame:
    """Forecast with the points model saved in ``model_dir``: every entity is scored at each drawn position by the loaded model.

    The board is written below ``out`` (Parquet) with one forecast document per series (JSON), and returned as read back.
    """
    from formcast.ml.model import PointsModel, position_predictions
    predictions = position_predictions(PointsModel.load(model_dir), live.entities)
    _named_board(live, live.probabilities(trials, predictions=predictions, seed=seed)).write.parquet(f"{out}/forecast")
    board = spark.read.parquet(f"{out}/forecast")
    answers = board.select("series_id", "driver_id", "probability", F.lit(None).cast("string").alias("message"))
    names = live.names.select("series_id", "driver_id", "display_name")
    contests = live.entities.select("series_id").distinct()
    rx.response_documents(contests, answers, live.races, names, live.entities, trials, contest="series_id").write.json(f"{out}/documents")
    return board


def championship_forecast(spark: SparkSession, root: str, series_id: str | None = None, trials: int = 50_000,
                          scorer=sc.linear_scorer, model_dir: str | None = None, out: str | None = None,
                          as_of=DEFAULT_AS_OF, seed: int = SEED, warehouse: str | None = None) -> DataFrame:
    """Win chances from the latest live standings and schedule documents, per series
    (one series when ``series_id`` is given), with display names and ranks.

    The forecast documents written below ``out`` come from the saved points model in ``model_dir``; without one, a model is trained and saved
    there first. Returned are the chances under ``scorer``, a fixed formula that shows how much of the forecast is the model's.
    """
    out = (out or new_work_dir(spark, "championship-forecast")).rstrip("/")
    live = LiveContests(spark, root, as_of, series_id, warehouse)
    if model_dir is None:
        from formcast.plans.model_jobs import train_points_model
        train_points_model(spark, root, out, warehouse or live.warehouse)
        model_dir = f"{out}/model"
    write_model_forecast(spark, live, model_dir, out, trials, seed)
    return _named_board(live, live.probabilities(trials, scorer, seed=seed))


def publish_live_forecasts(spark: SparkSession, root: str, trials: int = 50_000, model_dir: str | None = None, out: str | None = None,
                           as_of=DEFAULT_AS_OF, seed: int = SEED, warehouse: str | None = None) -> DataFrame:
    """Publish a document for every series with live standings or a schedule: its forecast, or why there is none.

    The saved points model in ``model_dir`` scores the drivers; without one, a model is trained on the stored history and saved first.
    Series, error, message, remaining_races and document are written below ``out`` (JSON), and returned as read back.
    """
    from formcast.ml.model import PointsModel, position_predictions
    out = (out or new_work_dir(spark, "live-forecasts")).rstrip("/")
    live = LiveContests(spark, root, as_of, warehouse=warehouse)
    if model_dir is None:
        from formcast.plans.model_jobs import train_points_model
        train_points_model(spark, root, out, live.warehouse)
        model_dir = f"{out}/model"
    shares = live.probabilities(trials, predictions=position_predictions(PointsModel.load(model_dir), live.entities), seed=seed)
    series = read_table(spark, root, "standings_docs").select("series_id").union(read_table(spark, root, "schedule_docs").select("series_id")).distinct()
    documents = rx.published_forecasts(series, shares, live.names, live.races, trials)
    documents.write.json(f"{out}/published")
    return spark.read.schema(documents.schema).json(f"{out}/published")


def final_standings_forecast(spark: SparkSession, root: str, trials: int = 10_000, as_of=DEFAULT_AS_OF, seed: int = SEED,
                             warehouse: str | None = None) -> DataFrame:
    """The final championship table to expect of every series with sessions to come: one row for each driver of its current standings."""
    live = LiveContests(spark, root, as_of, warehouse=warehouse)
    table = sc.sampled_final_tables(live.entities, live.sessions, trials, seed)
    rank = Window.partitionBy("series_id").orderBy(F.col("expected_points").desc(), "standing_pos")
    points = F.coalesce("base_points", F.lit(0.0))
    return table.select(
        "series_id", "driver_id", points.alias("current_points"), F.greatest("expected_points", points).alias("expected_points"),
        "expected_position", "podium_probability", F.row_number().over(rank).cast("int").alias("predicted_rank"))


class RequestContests:
    """Contests from stored what-if requests: the request's deduplicated standings,
    profiles over the whole history of its series, and its own remaining sessions."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None):
        results, qualifying = known_facts(spark, root, warehouse, as_of)
        requests = read_table(spark, root, "forecast_requests")
        self.parsed = docs.parse_requests(requests)
        standings = sx.dedupe_standings(self.parsed).join(
            requests.select("request_id", "series_id"), "request_id")
        stats = px.HistoryStats(results, qualifying)
        roster = px.resolve_roster(standings, stats).withColumnRenamed("points", "base_points")
        sigma = px.series_points_sd(results)
        self.entities = stored(px.fill_cold_start(stats.raw_profiles(roster)).join(sigma, "series_id", "left"), "entities")
        valid = self.parsed.filter(~F.col("error")).select("request_id").distinct()
        races = docs.request_races(requests).join(valid, "request_id", "left_semi")
        self.races = races
        self.sessions = sessions_of_races(races, group=("request_id",))
        self.errors = self.parsed.filter(F.col("error")).select("request_id", "message")

    def probabilities(self, trials: int) -> DataFrame:
        return sc.sampled_win_probabilities(self.entities.drop("series_id"), self.sessions, trials, SEED,
                                            contest="request_id")


def live_display_names(spark: SparkSession, root: str) -> DataFrame:
    """series_id, driver_id, display_name of every series' current standings drivers."""
    standings_docs = read_table(spark, root, "standings_docs")
    flat = docs.flatten_standings(standings_docs)
    crosswalk = read_table(spark, root, "driver_crosswalk")
    current = sx.current_standings(standings_docs, flat, crosswalk, read_table(spark, root, "team_crosswalk"))
    return sx.display_names(current, flat, crosswalk).select("series_id", "driver_id", "display_name")


def answer_requests(spark: SparkSession, root: str, trials: int = 50_000, out: str | None = None,
                    as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Simulate every valid stored request once and answer every request.

    The answers (one row per valid request and winning driver, one per failed
    request) are written below ``out`` as Parquet; the response documents, one
    per request, are built from the written answers and written as JSON.
    Returns (answers, documents) as read back, so the simulation runs once.
    """
    out = (out or new_work_dir(spark, "forecast-requests")).rstrip("/")
    req = RequestContests(spark, root, as_of, warehouse)
    ok = req.probabilities(trials).select(
        "request_id", F.lit(False).alias("error"), F.lit(None).cast("string").alias("message"), "driver_id",
        "probability", F.lit(trials).cast("int").alias("trials"))
    bad = req.errors.select(
        "request_id", F.lit(True).alias("error"), "message", F.lit(None).cast("string").alias("driver_id"),
        F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("trials"))
    ok.unionByName(bad).write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    requests = read_table(spark, root, "forecast_requests")
    names = live_display_names(spark, root)
    rx.response_documents(requests, answers, req.races, names, req.entities, trials).write.json(
        f"{out}/documents")
    return answers, spark.read.schema("request_id bigint, document string").json(f"{out}/documents")


def batch_forecast_requests(spark: SparkSession, root: str, trials: int = 50_000, out: str | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Answer every stored request (win probabilities or an error), writing one
    response document per request; returns the answer rows."""
    return answer_requests(spark, root, trials, out, warehouse=warehouse)[0]


# Reference SQL (DuckDB) for the exact what-if, seed 42, 200 trials, as_of
# 2026-07-01. Uniforms: the first 13 hex digits of MD5('42|stream|trial|event_idx|driver_id').

def _uniform_sql(stream: str) -> str:
    return (f"((('0x' || substr(md5(concat_ws('|', '42', '{stream}', trial, event_idx, driver_id)), 1, 13))"
            f"::BIGINT + 0.5) / 4503599627370496.0)")


def _normal_sql(s1: str, s2: str) -> str:
    return f"(sqrt(-2 * ln({_uniform_sql(s1)})) * cos(2 * pi() * {_uniform_sql(s2)}))"


SCENARIO_SQL_CTES = FEATURE_SQL_CTES + """,
standings_2026 AS (
  SELECT series_id, driver_id, points,
         CAST(row_number() OVER (PARTITION BY series_id ORDER BY points DESC, driver_id NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT series_id, driver_id, sum(points) AS points FROM results WHERE race_year = 2026 GROUP BY ALL)),
last_team AS (
  SELECT series_id, driver_id,
         arg_max(constructor_id, struct_pack(race_year, race_round, session_type, seq)) AS team_id
  FROM results WHERE constructor_id IS NOT NULL GROUP BY ALL),
entities AS (
  SELECT s.series_id, s.driver_id, s.rank AS standing_pos, s.points AS base_points,
         coalesce(dl.driver_form, 0) AS driver_form, coalesce(tl.team_form, 0) AS team_form,
         coalesce(q.q_proxy, 10.0) AS q_proxy, coalesce(q.q_stdev, 3.0) AS q_stdev,
         coalesce(d.dnf_rate, 0.05) AS dnf_rate, sd.sigma
  FROM standings_2026 s
  LEFT JOIN last_team lt USING (series_id, driver_id)
  LEFT JOIN (SELECT series_id, driver_id, avg(points) AS driver_form FROM recent WHERE back <= 5 GROUP BY ALL) dl
    USING (series_id, driver_id)
  LEFT JOIN (SELECT series_id, constructor_id AS team_id, avg(team_points) AS team_form FROM team_recent
             WHERE back <= 5 GROUP BY ALL) tl ON tl.series_id = s.series_id AND tl.team_id = lt.team_id
  LEFT JOIN (SELECT series_id, driver_id, avg(quali_position_filled) AS q_proxy,
                    stddev_samp(quali_position_filled) AS q_stdev FROM recent WHERE back <= 10 GROUP BY ALL) q
    USING (series_id, driver_id)
  LEFT JOIN (SELECT series_id, driver_id, avg(1 - finished) AS dnf_rate FROM filled GROUP BY ALL) d
    USING (series_id, driver_id)
  LEFT JOIN (SELECT series_id, stddev_samp(points) AS sigma FROM results GROUP BY ALL) sd USING (series_id)),
future AS (
  SELECT f.series_id, f.race_round, t.session_type,
         CAST(row_number() OVER (PARTITION BY f.series_id ORDER BY f.race_round, t.session_type) - 1 AS INTEGER)
           AS event_idx
  FROM in_force f JOIN sprint s USING (series_id, race_year, race_round)
  CROSS JOIN (VALUES ('R'), ('S')) t(session_type)
  WHERE f.race_year = 2026 AND f.EventDate > TIMESTAMP '2026-07-01 00:00:00' AND f.RoundNumber <> 0
    AND (t.session_type = 'R' OR s.is_sprint)),
scenarios AS (
  SELECT e.series_id, CAST(t.trial AS INTEGER) AS trial, f.event_idx, e.driver_id, f.race_round, f.session_type,
         e.standing_pos, e.base_points, e.driver_form, e.team_form, e.q_proxy, e.q_stdev, e.dnf_rate, e.sigma
  FROM entities e JOIN future f USING (series_id) CROSS JOIN range(200) t(trial)),
drawn AS (
  SELECT *, round_even(least(greatest(q_proxy + q_stdev * z, 1), 20), 0) AS drawn_position
  FROM (SELECT *, """ + _normal_sql("q1", "q2") + """ AS z FROM scenarios)),
scored AS (
  SELECT *, 8 - 0.25 * drawn_position - 0.125 * drawn_position + 0.5 * driver_form + 0.125 * team_form
           AS prediction
  FROM drawn),
noised AS (
  SELECT *, CASE WHEN prediction IS NULL OR sigma IS NULL THEN NULL
                 ELSE greatest(0, prediction + sigma * z_noise) END AS noisy
  FROM (SELECT *, """ + _normal_sql("n1", "n2") + """ AS z_noise FROM scored)),
masked AS (
  SELECT *, u < dnf_rate AS masked, CASE WHEN u < dnf_rate THEN 0.0 ELSE noisy END AS value
  FROM (SELECT *, """ + _uniform_sql("dnf") + """ AS u FROM noised)),
totals AS (
  SELECT series_id, trial, driver_id, standing_pos, round(base_points + coalesce(sum(value), 0), 6) AS total
  FROM masked GROUP BY series_id, trial, driver_id, standing_pos, base_points),
winners AS (
  SELECT series_id, trial, w.driver_id, w.total FROM (
    SELECT series_id, trial, arg_max(struct_pack(driver_id, total), struct_pack(t := total, p := -standing_pos)) AS w
    FROM totals GROUP BY ALL)),
shares AS (
  SELECT series_id, driver_id, count(*) AS wins, count(*) * 100.0 / 200 AS probability FROM winners GROUP BY ALL),
ranked AS (
  SELECT s.*, e.standing_pos FROM shares s JOIN entities e USING (series_id, driver_id))
"""

EXPAND_SCENARIOS_SQL = SCENARIO_SQL_CTES + """
SELECT series_id, trial, event_idx, driver_id, race_round, session_type, standing_pos, base_points, driver_form,
       team_form, q_proxy, q_stdev, dnf_rate
FROM scenarios
"""

SAMPLE_BOUNDED_NORMAL_SQL = SCENARIO_SQL_CTES + """
SELECT series_id, trial, event_idx, driver_id, z, drawn_position FROM drawn
"""

BATCH_SCORE_SQL = SCENARIO_SQL_CTES + "SELECT series_id, trial, event_idx, driver_id, prediction FROM scored"

ADD_NOISE_SQL = SCENARIO_SQL_CTES + "SELECT series_id, trial, event_idx, driver_id, z_noise, noisy FROM noised"

BERNOULLI_MASK_SQL = SCENARIO_SQL_CTES + """
SELECT series_id, trial, event_idx, driver_id, u, masked, value FROM masked
"""

SCENARIO_TOTALS_SQL = SCENARIO_SQL_CTES + "SELECT * FROM totals"

SCENARIO_WINNERS_SQL = SCENARIO_SQL_CTES + "SELECT * FROM winners"

WIN_SHARE_SQL = SCENARIO_SQL_CTES + "SELECT * FROM shares"

SCENARIO_WIN_PROBABILITIES_SQL = WIN_SHARE_SQL

FORMAT_PERCENT_SQL = SCENARIO_SQL_CTES + """
SELECT series_id, driver_id, printf('%.2f%%', probability) AS percent FROM shares
"""

LEADERBOARD_SQL = SCENARIO_SQL_CTES + """
SELECT series_id, driver_id, probability, standing_pos,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY probability DESC, standing_pos) AS INTEGER) AS rank,
       printf('%.2f%%', probability) AS percent
FROM ranked WHERE probability > 0
"""

TOP_ENTITY_SQL = SCENARIO_SQL_CTES + """
SELECT s.series_id, coalesce(b.w.driver_id, '') AS winner_id, b.w.probability AS probability
FROM (SELECT DISTINCT series_id FROM standings_2026) s
LEFT JOIN (SELECT series_id, arg_max(struct_pack(driver_id, probability), struct_pack(p := probability, s := -standing_pos))
                    AS w
           FROM ranked WHERE probability > 0 GROUP BY ALL) b USING (series_id)
"""
