"""Fantasy rows that miss their match by exact kick-off, linked to the player's nearest match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import iso_to_timestamp, suffix_id
from matchday.operators.nearest import link_nearest, pairs_within
from matchday.plans.matches import current_fixtures
from matchday.session import freeze

#: Seconds between the two kick-offs of a match that has been moved.
MOST = 3 * 24 * 3600


def fantasy_match_recovery(
    fantasy_gameweeks: DataFrame, player_match_stats: DataFrame, fixtures: DataFrame, id_map: DataFrame, most: int = MOST
) -> DataFrame:
    """One row per fantasy row without an appearance of its player at its kick-off, with the nearest
    appearance within ``most`` seconds that no other row holds. Rows closer to theirs choose first.
    Rows that repeat another under a new id count once."""
    kick = current_fixtures(fixtures, "event_timestamp").select("fixture_id", F.col("event_timestamp").alias("at")).where("at is not null")
    ids = id_map.where("fantasy_id is not null").select(F.col("player_original_id").alias("player_id"), "fantasy_id")
    appearances = player_match_stats.select("fixture_id", "player_id").distinct().join(kick, "fixture_id").join(ids, "player_id")
    appearances = freeze(appearances, "recovery")
    content = [F.col(c) for c in fantasy_gameweeks.columns if c != "id"]
    seconds = F.timestamp_diff("SECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), iso_to_timestamp("kickoff_time"))
    once = fantasy_gameweeks.select("id", F.xxhash64(*content).alias("a"), F.hash(*content).alias("b"), suffix_id("name").alias("fantasy_id"), seconds.alias("kickoff"))
    once = once.where("fantasy_id is not null and kickoff is not null").groupBy("a", "b", "fantasy_id", "kickoff").agg(F.min("id").alias("id"))
    exact = [F.col("fantasy_id"), F.col("kickoff").alias("at")]
    taken = once.select(*exact).distinct()
    seen = appearances.select("fantasy_id", F.col("at").alias("kickoff")).distinct()
    missed = freeze(once.select("id", "fantasy_id", "kickoff").join(seen, ["fantasy_id", "kickoff"], "left_anti"), "recovery")
    free = appearances.join(taken, ["fantasy_id", "at"], "left_anti")
    links = link_nearest(pairs_within(missed, free, "fantasy_id", "kickoff", "at", most), ["id"], ["fixture_id", "player_id"])
    return missed.join(links, "id", "left").select("id", "fantasy_id", "fixture_id", "player_id", "gap")
