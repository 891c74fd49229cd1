"""What-if simulation of a championship as DataFrame steps.

A scenario row is (contest, trial, event_idx, driver_id): one driver in one
remaining session of one simulated season. Every draw is keyed on
(seed, stream, trial, event_idx, driver_id), so results never depend on
partitioning and an SQL engine can reproduce them.

Layout for scale: the small (contest x session x entity) table is exploded
into trial blocks, hash-partitioned once on (contest, block), and only then
exploded into trials. All later aggregates (per trial and driver, then per
trial) group by keys that contain (contest, block), so the expanded rows are
never shuffled; only the per-driver win counts cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.draws import bounded_round, box_muller, fast_uniform, keyed_uniforms
from formcast.functions.season_trials import COLUMNS, ENTRANT, places, played, wins
from formcast.plans.storage import stored

PROFILE_COLUMNS = ["standing_pos", "base_points", "driver_form", "team_form", "q_proxy", "q_stdev", "dnf_rate"]
BLOCK = "_block"
#: What a keyed draw depends on besides its seed and stream.
DRAW_KEY = ["trial", "event_idx", "driver_id"]
#: Streams of the exact what-if: two for each normal draw of a position and of noise, and one for retirements.
STREAMS = ("q1", "q2", "n1", "n2", "dnf")


def linear_scorer(grid: Column, quali_position: Column, driver_form: Column, team_form: Column) -> Column:
    """Fixed points scorer on unscaled inputs, used to check the simulation exactly."""
    return (F.lit(8.0) - F.lit(0.25) * grid - F.lit(0.125) * quali_position
            + F.lit(0.5) * driver_form + F.lit(0.125) * team_form)


def expand_scenarios(entities: DataFrame, sessions: DataFrame, trials: int, contest: str = "series_id",
                     block_size: int = 500, partitions: int | None = None) -> DataFrame:
    """Every entity of a contest for every remaining session and every trial.

    entities: contest, driver_id and the profile columns; sessions: contest,
    race_round, session_type, event_idx. Output adds trial and the hidden
    partitioning column _block (trial // block_size).
    """
    spark = SparkSession.getActiveSession()
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, math.ceil(trials / block_size))
    pairs = entities.join(sessions, contest)
    blocks = pairs.withColumn(BLOCK, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    spread = blocks.repartition(partitions, contest, BLOCK)
    first = (F.col(BLOCK) * F.lit(block_size)).cast("int")
    last = F.least(first + F.lit(block_size - 1), F.lit(trials - 1)).cast("int")
    return spread.withColumn("trial", F.explode(F.sequence(first, last)))


def with_draws(scenarios: DataFrame, seed: int = 42, streams: Sequence[str] = STREAMS) -> DataFrame:
    """Add the exact draws of several steps at once, in a hidden column that these steps then read instead of drawing for themselves."""
    return scenarios.withColumn(f"_draws_{seed}", keyed_uniforms(seed, streams, *DRAW_KEY))


def _drawn(scenarios: DataFrame, seed: int, streams: Sequence[str], exact: bool) -> tuple[DataFrame, list[Column]]:
    """The scenarios with what their draws need, and a uniform draw from each stream."""
    if not exact:
        return scenarios, [fast_uniform(seed, stream, *DRAW_KEY) for stream in streams]
    draws = f"_draws_{seed}"
    fields = scenarios.schema[draws].dataType.names if draws in scenarios.columns else []
    if not set(streams) <= set(fields):
        scenarios = with_draws(scenarios, seed, streams)
    return scenarios, [F.col(draws)[stream] for stream in streams]


def draw_positions(scenarios: DataFrame, seed: int = 42, exact: bool = True) -> DataFrame:
    """z from streams q1/q2; drawn_position = q_proxy + q_stdev * z clipped to [1, 20], half-even rounded."""
    scenarios, uniforms = _drawn(scenarios, seed, ("q1", "q2"), exact)
    return scenarios.withColumn("z", box_muller(*uniforms)).withColumn(
        "drawn_position", bounded_round(F.col("q_proxy") + F.col("q_stdev") * F.col("z"), 1.0, 20.0)
    )


def score(scenarios: DataFrame, scorer=linear_scorer) -> DataFrame:
    """prediction with the drawn position as both grid and qualifying position."""
    d = F.col("drawn_position")
    return scenarios.withColumn("prediction", scorer(d, d, F.col("driver_form"), F.col("team_form")))


def add_noise(scenarios: DataFrame, seed: int = 42, exact: bool = True, sigma: str = "sigma") -> DataFrame:
    """noisy = max(0, prediction + sigma * z_noise); null prediction or sigma gives null."""
    scenarios, uniforms = _drawn(scenarios, seed, ("n1", "n2"), exact)
    value = F.col("prediction") + F.col(sigma) * F.col("z_noise")
    return scenarios.withColumn("z_noise", box_muller(*uniforms)).withColumn(
        "noisy", F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), value))
    )


def bernoulli_mask(scenarios: DataFrame, seed: int = 42, exact: bool = True) -> DataFrame:
    """value = 0 when a keyed uniform falls strictly below the driver's DNF rate, else noisy."""
    scenarios, (u,) = _drawn(scenarios, seed, ("dnf",), exact)
    return (
        scenarios.withColumn("u", u)
        .withColumn("masked", F.col("u") < F.col("dnf_rate"))
        .withColumn("value", F.when(F.col("masked"), F.lit(0.0)).otherwise(F.col("noisy")))
    )


def score_from_table(scenarios: DataFrame, predictions: DataFrame, contest: str = "series_id") -> DataFrame:
    """prediction looked up from a table of (contest, driver_id, drawn_position, prediction).

    Drawn positions are whole numbers 1 to 20, so a fitted model only has to
    score each entity at 20 positions; the table is entity-sized and the
    optimizer broadcasts it when its measured size allows.
    """
    return scenarios.join(predictions, [contest, "driver_id", "drawn_position"], "left")


def simulate(scenarios: DataFrame, seed: int = 42, exact: bool = True, scorer=linear_scorer,
             predictions: DataFrame | None = None, contest: str = "series_id") -> DataFrame:
    """All per-row steps: draw, score, perturb, mask."""
    drawn = draw_positions(with_draws(scenarios, seed) if exact else scenarios, seed, exact)
    scored = score(drawn, scorer) if predictions is None else score_from_table(drawn, predictions, contest)
    return bernoulli_mask(add_noise(scored, seed, exact), seed, exact)


def scenario_totals(rows: DataFrame, contest: str = "series_id") -> DataFrame:
    """Per trial and entity: base points plus every session's value, rounded to 6 decimals."""
    group = [contest, BLOCK, "trial", "driver_id", "standing_pos", "base_points"]
    return rows.groupBy(*group).agg(F.sum("value").alias("_sum")).withColumn(
        "total", F.round(F.col("base_points") + F.coalesce(F.col("_sum"), F.lit(0.0)), 6)
    ).drop("_sum")


def scenario_winners(totals: DataFrame, contest: str = "series_id") -> DataFrame:
    """Per trial the entity with the greatest total, ties to the smaller standing_pos."""
    best = F.max_by(F.struct("driver_id", "total"), F.struct(F.col("total"), -F.col("standing_pos")))
    return totals.groupBy(contest, BLOCK, "trial").agg(best.alias("w")).select(
        contest, BLOCK, "trial", "w.driver_id", "w.total")


def win_share(winners: DataFrame, trials: int, contest: str = "series_id") -> DataFrame:
    """Wins and percentage of trials won per entity; entities that never won are absent."""
    return winners.groupBy(contest, "driver_id").agg(F.count(F.lit(1)).alias("wins")).withColumn(
        "probability", F.col("wins") * F.lit(100.0) / F.lit(float(trials))
    )


def win_probabilities(entities: DataFrame, sessions: DataFrame, trials: int, seed: int = 42, exact: bool = True,
                      contest: str = "series_id", scorer=linear_scorer, block_size: int | None = None,
                      predictions: DataFrame | None = None) -> DataFrame:
    """The whole what-if: expand, simulate, total, pick winners, share of wins.

    entities must carry a sigma column (the contest's noise scale). With
    ``predictions`` the points come from that table instead of ``scorer``.
    """
    block_size = block_size or (500 if exact else 2000)
    rows = simulate(expand_scenarios(entities, sessions, trials, contest, block_size), seed, exact, scorer,
                    predictions, contest)
    return win_share(scenario_winners(scenario_totals(rows, contest), contest), trials, contest)


POSITIONS = 20


def points_by_position(entities: DataFrame, predictions: DataFrame, contest: str = "series_id") -> DataFrame:
    """Add _points, each entity's points at drawn positions 1..20 in a table of model predictions."""
    table = predictions.groupBy(contest, "driver_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("drawn_position").cast("int").alias("p"),
                                             F.col("prediction").alias("v")))).alias("_pv"))
    return entities.join(table, [contest, "driver_id"], "left").withColumn(
        "_points", F.transform(F.col("_pv"), lambda e: e["v"])).drop("_pv")


def _scored(entrants: Column, scorer) -> Column:
    """Entrants as :data:`ENTRANT` has them, with the points that ``scorer`` gives at drawn positions 1..20.

    Drawn positions are whole numbers, so an entrant has only 20 possible scores, computed once instead of once per simulated row.
    """
    def points(e: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(POSITIONS)),
                           lambda p: scorer(p.cast("double"), p.cast("double"), e["driver_form"], e["team_form"]))

    return F.transform(entrants, lambda e: F.struct(*((points(e) if name == "_points" else e[name]).alias(name) for name in ENTRANT)))


#: Simulated seasons, counted over all contests, that one task handles on average.
SEASONS_PER_TASK = 2_000_000


def sampled_seasons(entrants: DataFrame, trials: int, summary, seed: int = 42, contest: str = "series_id", block_size: int = 50_000,
                    scorer=linear_scorer) -> DataFrame:
    """What ``summary`` finds in the simulated seasons of each contest: contest, standing_pos, trials and its columns, summed over blocks of trials.

    entrants: contest, standing_pos, base_points, the profile columns, sigma and n_sessions, and _points unless ``scorer`` gives them. All sessions to come are drawn at once, from the
    distribution of their sum. Only entrants and what is found cross the network, never a trial, and the draws of a contest are its own.
    """
    blocks = math.ceil(trials / block_size)
    # Scores take far more room than what they follow from, so they are worked out where the seasons are simulated.
    scored = "_points" in entrants.columns
    carried = ENTRANT if scored else [*(name for name in ENTRANT if name != "_points"), "driver_form", "team_form"]
    rows = entrants.withColumn("base_points", F.coalesce("base_points", F.lit(0.0))).select(contest, F.struct(*carried).alias("_entrant"))
    contests = rows.groupBy(contest).agg(F.sort_array(F.collect_list("_entrant")).alias("_entrants"))
    contests = stored(contests, "contests")
    count = contests.count() * blocks
    tasks = max(1, min(count, max(entrants.sparkSession.sparkContext.defaultParallelism, math.ceil(count * min(trials, block_size) / SEASONS_PER_TASK))))
    blocked = contests.withColumn(BLOCK, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks)
    left = F.least(F.lit(block_size), F.lit(trials) - F.col(BLOCK) * F.lit(block_size)).cast("long")
    key = F.array(F.xxhash64(contest).bitwiseAND(F.lit((1 << 63) - 1)), F.col(BLOCK).cast("long"))
    ready = F.col("_entrants") if scored else _scored(F.col("_entrants"), scorer)
    found = blocked.select(contest, ready.alias("_entrants"), left.alias("trials"), key.alias("_key")).mapInArrow(
        played(summary, contest, seed), f"`{contest}` {entrants.schema[contest].dataType.simpleString()}, standing_pos int, trials bigint, {COLUMNS[summary]}")
    values = [c for c in found.columns if c not in (contest, "standing_pos")]
    return found.groupBy(contest, "standing_pos").agg(*(F.sum(c).alias(c) for c in values))


def _entrants(entities: DataFrame, sessions: DataFrame | None, contest: str, predictions: DataFrame | None) -> DataFrame:
    if predictions is not None:
        entities = points_by_position(entities, predictions, contest)
    if sessions is None:
        return entities
    return entities.join(sessions.groupBy(contest).agg(F.count(F.lit(1)).cast("int").alias("n_sessions")), contest)


def sampled_win_probabilities(entities: DataFrame, sessions: DataFrame | None, trials: int, seed: int = 42,
                              contest: str = "series_id", scorer=linear_scorer,
                              predictions: DataFrame | None = None, block_size: int = 50_000) -> DataFrame:
    """Win shares for large trial counts: contest, driver_id, standing_pos, wins, probability.

    The model is that of :func:`win_probabilities`, with one draw for each season of an entrant in place of keyed draws for each session. Only
    win counts are shuffled. Entities are told apart by standing_pos, which is unique in a contest, so a missing driver id keeps its
    share. Points that are unknown count as none. Without ``sessions``, entities carry the number of theirs as n_sessions.
    """
    found = sampled_seasons(_entrants(entities, sessions, contest, predictions), trials, wins, seed, contest, block_size, scorer)
    return found.where("wins > 0").join(entities.select(contest, "standing_pos", "driver_id"), [contest, "standing_pos"]).select(
        contest, "driver_id", "standing_pos", "wins", (F.col("wins") * F.lit(100.0) / F.lit(float(trials))).alias("probability"))


def sampled_final_tables(entities: DataFrame, sessions: DataFrame, trials: int, seed: int = 42, contest: str = "series_id",
                         scorer=linear_scorer, predictions: DataFrame | None = None) -> DataFrame:
    """What every entrant's season comes to on average: expected_points, expected_position and podium_probability in percent.

    Each trial places all entrants by total, ties to the earlier standing. One row for each entity, also one that never wins.
    """
    found = sampled_seasons(_entrants(entities, sessions, contest, predictions), trials, places, seed, contest, scorer=scorer)
    table = found.select(
        contest, "standing_pos", (F.col("points") / F.col("trials")).alias("expected_points"), (F.col("places") / F.col("trials")).alias("expected_position"),
        (F.col("podiums") / F.col("trials") * 100).alias("podium_probability"))
    return table.join(entities.select(contest, "standing_pos", "driver_id", "base_points"), [contest, "standing_pos"])
