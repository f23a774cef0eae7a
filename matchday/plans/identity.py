"""Cross-provider identity resolution: name-key candidates, debug views of the join
keys, coverage of the id map, match rate of the fantasy join and identity clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import (
    epoch_to_timestamp,
    fantasy_name_key,
    initial_surname_key,
    iso_to_timestamp,
    lenient_bigint,
    lenient_decimal,
    lenient_int,
    lineup_name_key,
    ratings_name_key,
    suffix_id,
)
from matchday.operators.graph import connected_components
from matchday.plans.dimensions import team_leagues
from matchday.plans.matches import CURRENT_FIXTURES_SQL, current_fixtures
from matchday.plans.players import CURRENT_STATS_SQL, current_player_match_stats

# --- Name-key candidates ---------------------------------------------------------


def lineup_identities(lineup_players: DataFrame) -> DataFrame:
    return lineup_players.select(
        F.col("player_id").alias("lineup_player_id"), F.col("player").alias("lineup_name"),
        lineup_name_key("player").alias("lineup_key"),
    ).distinct()


def ratings_identities(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.col("Player_id").alias("fifa_id"), F.col("Name").alias("fifa_name"), ratings_name_key("Name").alias("fifa_key")
    ).distinct()


def fantasy_identities(fantasy_gameweeks: DataFrame) -> DataFrame:
    return fantasy_gameweeks.select(
        suffix_id("name").alias("fantasy_id"), F.col("name").alias("fantasy_name"),
        fantasy_name_key("name").alias("fantasy_key"),
    ).distinct()


def crosswalk_candidates(lineup_players: DataFrame, ratings: DataFrame, fantasy_gameweeks: DataFrame) -> DataFrame:
    """Every lineup identity with every ratings and fantasy identity sharing its
    normalised name key; unmatched lineup players keep nulls and ambiguous keys keep
    every combination. Each side is deduplicated before the joins, so the output is
    exactly the combinations of distinct identities, however many gameweeks repeat a
    name."""
    lineup = lineup_identities(lineup_players)
    rated = ratings_identities(ratings)
    fantasy = fantasy_identities(fantasy_gameweeks)
    return (
        lineup.join(rated, lineup.lineup_key == rated.fifa_key, "left")
        .join(fantasy, F.col("lineup_key") == fantasy.fantasy_key, "left")
        .select("lineup_player_id", "lineup_name", "lineup_key", "fifa_id", "fifa_name", "fifa_key",
                "fantasy_id", "fantasy_name", "fantasy_key")
    )


# --- Debug views of the join keys -------------------------------------------------


def fantasy_match_keys(fantasy_gameweeks: DataFrame) -> DataFrame:
    """Per fantasy row: parsed fantasy id, name, kick-off instant (UTC wall clock) and
    points."""
    return fantasy_gameweeks.select(
        "id", suffix_id("name").alias("fantasy_id"), "name", iso_to_timestamp("kickoff_time").alias("kickoff"),
        lenient_int("total_points").alias("total_points"),
    )


FANTASY_MATCH_KEYS_SQL = """
SELECT id, TRY_CAST(nullif(regexp_extract(name, '_([0-9]+)$', 1), '') AS BIGINT) AS fantasy_id, name,
       TRY_CAST(trim(replace(replace(kickoff_time, 'T', ' '), 'Z', '')) AS TIMESTAMP) AS kickoff,
       TRY_CAST(trunc(TRY_CAST(total_points AS DECIMAL(38,6))) AS INTEGER) AS total_points
FROM fantasy_gameweeks
"""


def appearance_match_keys(player_match_stats: DataFrame, fixtures: DataFrame, squads: DataFrame) -> DataFrame:
    """Per current appearance (and squad row of the player): initial-plus-surname key
    and the unshifted UTC kick-off."""
    stats = current_player_match_stats(player_match_stats.select("fixture_id", "player_id", "updateAt"))
    kick = current_fixtures(fixtures, "event_timestamp").select("fixture_id", "event_timestamp")
    names = squads.select("player_id", "firstname", "lastname")
    rows = stats.join(kick, "fixture_id", "left").join(names, "player_id", "left")
    return rows.select(
        initial_surname_key("firstname", "lastname").alias("name_key"),
        epoch_to_timestamp("event_timestamp").alias("kickoff"), "player_id", "fixture_id",
    )


APPEARANCE_MATCH_KEYS_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {CURRENT_STATS_SQL}
SELECT trim(lower(left(q.firstname, 1) || q.lastname)) AS name_key,
       make_timestamp(f.event_timestamp * 1000000) AS kickoff, s.player_id, s.fixture_id
FROM current_stats s LEFT JOIN current_fixtures f USING (fixture_id) LEFT JOIN squad_players q USING (player_id)
"""

# --- Typed fantasy export --------------------------------------------------------

FANTASY_DECIMALS = ["creativity", "influence", "threat", "ict_index"]
FANTASY_BIGINTS = ["transfers_in", "transfers_out", "transfers_balance"]
FANTASY_INTS = (
    "assists attempted_passes big_chances_created big_chances_missed bonus bps clean_sheets "
    "clearances_blocks_interceptions completed_passes dribbles ea_index element errors_leading_to_goal "
    "errors_leading_to_goal_attempt fixture fouls goals_conceded goals_scored key_passes loaned_in loaned_out "
    "minutes offside open_play_crosses opponent_team own_goals penalties_conceded penalties_missed "
    "penalties_saved recoveries red_cards round saves tackled tackles target_missed team_a_score team_h_score "
    "total_points value winning_goals yellow_cards"
).split()


@dataclass
class TypedFantasy:
    rows: DataFrame
    unparsed: DataFrame  # id, column_name, text


def stage_fantasy_gameweeks(fantasy_gameweeks: DataFrame) -> TypedFantasy:
    """The all-text fantasy export typed: fantasy id and kick-off instant derived,
    home flag as boolean, ratings as decimals and counts as integers (decimal text
    truncated toward zero). Rows whose numeric text did not parse are reported as
    (id, column, text)."""
    g = fantasy_gameweeks
    was_home = F.when(F.col("was_home") == "True", True).when(F.col("was_home") == "False", False)
    typed = g.select(
        "id", "name", suffix_id("name").alias("fantasy_id"), iso_to_timestamp("kickoff_time").alias("kickoff"),
        was_home.alias("was_home"), "selected",
        *[lenient_int(c).alias(c) for c in FANTASY_INTS],
        *[lenient_bigint(c).alias(c) for c in FANTASY_BIGINTS],
        *[lenient_decimal(c).alias(c) for c in FANTASY_DECIMALS],
    )
    numeric = FANTASY_INTS + FANTASY_BIGINTS + FANTASY_DECIMALS
    checks = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & (F.trim(F.col(c)) != "") & F.col(c).try_cast("decimal(38,6)").isNull(),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")),
            )
            for c in numeric
        ]
    )
    unparsed = g.select("id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("u")).select(
        "id", "u.column_name", "u.text"
    )
    return TypedFantasy(typed, unparsed)


def _stage_fantasy_sql() -> str:
    ints = ", ".join(f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,6))) AS INTEGER) AS {c}" for c in FANTASY_INTS)
    bigs = ", ".join(f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,6))) AS BIGINT) AS {c}" for c in FANTASY_BIGINTS)
    decs = ", ".join(f"TRY_CAST({c} AS DECIMAL(18,6)) AS {c}" for c in FANTASY_DECIMALS)
    return f"""
SELECT id, name, TRY_CAST(nullif(regexp_extract(name, '_([0-9]+)$', 1), '') AS BIGINT) AS fantasy_id,
       TRY_CAST(trim(replace(replace(kickoff_time, 'T', ' '), 'Z', '')) AS TIMESTAMP) AS kickoff,
       CASE was_home WHEN 'True' THEN true WHEN 'False' THEN false END AS was_home, selected,
       {ints}, {bigs}, {decs}
FROM fantasy_gameweeks
"""


STAGE_FANTASY_GAMEWEEKS_SQL = _stage_fantasy_sql()

# --- Coverage and match rate -----------------------------------------------------


def crosswalk_coverage(squads: DataFrame, id_map: DataFrame, ratings: DataFrame, team_profiles: DataFrame) -> DataFrame:
    """Per league (null is a group): squad players, those the id map links, those
    linked to a known ratings id, those linked to a fantasy id, and the unmapped."""
    players = squads.select("player_id", "team_id").join(team_leagues(team_profiles), "team_id", "left")
    pairs = players.select("league_id", "player_id").distinct()
    known = ratings.select(F.col("Player_id").alias("fifa_id")).distinct().withColumn("known", F.lit(True))
    links = id_map.select(F.col("player_original_id").alias("player_id"), "fifa_id", "fantasy_id").join(
        known, "fifa_id", "left"
    ).select("player_id", F.lit(True).alias("mapped"), F.coalesce("known", F.lit(False)).alias("with_fifa"),
             F.col("fantasy_id").isNotNull().alias("with_fantasy"))
    rows = pairs.join(links, "player_id", "left")
    agg = rows.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("mapped")).alias("mapped"),
        F.count_if(F.col("with_fifa")).alias("with_fifa"),
        F.count_if(F.col("with_fantasy")).alias("with_fantasy"),
    )
    return agg.withColumn("unmapped", F.col("players") - F.col("mapped"))


def crosswalk_coverage_sql() -> str:
    from matchday.sources.api_documents import STAGE_TEAM_PROFILES_SQL

    return f"""
WITH profiles AS ({STAGE_TEAM_PROFILES_SQL}),
leagues AS (SELECT team_id, min(league_id) AS league_id FROM profiles GROUP BY team_id),
pairs AS (SELECT DISTINCT l.league_id, s.player_id FROM squad_players s LEFT JOIN leagues l USING (team_id)),
rows AS (
  SELECT p.league_id, p.player_id, m.player_original_id IS NOT NULL AS mapped,
         m.fifa_id IS NOT NULL AND m.fifa_id IN (SELECT Player_id FROM game_ratings) AS with_fifa,
         m.fantasy_id IS NOT NULL AS with_fantasy
  FROM pairs p LEFT JOIN player_id_map m ON p.player_id = m.player_original_id
)
SELECT league_id, count(*)::BIGINT AS players, count(*) FILTER (WHERE mapped)::BIGINT AS mapped,
       count(*) FILTER (WHERE with_fifa)::BIGINT AS with_fifa,
       count(*) FILTER (WHERE with_fantasy)::BIGINT AS with_fantasy,
       (count(*) - count(*) FILTER (WHERE mapped))::BIGINT AS unmapped
FROM rows GROUP BY league_id
"""


CROSSWALK_COVERAGE_SQL = crosswalk_coverage_sql()


def fantasy_join_match_rate(fantasy_gameweeks: DataFrame, id_map: DataFrame, player_match_stats: DataFrame,
                            fixtures: DataFrame) -> DataFrame:
    """How fantasy rows attach to real appearances through the id map and the exact
    kick-off: rows and share per reason (no_id, not_in_map, no_appearance, matched).
    Both lookups are distinct key sets, so the joins never multiply fantasy rows."""
    f = fantasy_gameweeks.select(suffix_id("name").alias("fantasy_id"), iso_to_timestamp("kickoff_time").alias("kickoff"))
    mapped = id_map.where(F.col("fantasy_id").isNotNull()).select("fantasy_id", "player_original_id")
    in_map = mapped.select("fantasy_id").distinct().withColumn("in_map", F.lit(True))
    appear = current_player_match_stats(player_match_stats.select("fixture_id", "player_id", "updateAt")).join(
        current_fixtures(fixtures, "event_timestamp").select("fixture_id", "event_timestamp"), "fixture_id"
    )
    seen = mapped.join(appear, mapped.player_original_id == appear.player_id).select(
        "fantasy_id", epoch_to_timestamp("event_timestamp").alias("kickoff")
    ).distinct().withColumn("seen", F.lit(True))
    rows = f.join(in_map, "fantasy_id", "left").join(seen, ["fantasy_id", "kickoff"], "left")
    reason = (
        F.when(F.col("fantasy_id").isNull(), "no_id")
        .when(F.col("in_map").isNull(), "not_in_map")
        .when(F.col("seen").isNull(), "no_appearance")
        .otherwise("matched")
    )
    agg = rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("share", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).cast("double"))


FANTASY_JOIN_MATCH_RATE_SQL = f"""
WITH {CURRENT_FIXTURES_SQL}, {CURRENT_STATS_SQL},
f AS (SELECT TRY_CAST(nullif(regexp_extract(name, '_([0-9]+)$', 1), '') AS BIGINT) AS fantasy_id,
             TRY_CAST(trim(replace(replace(kickoff_time, 'T', ' '), 'Z', '')) AS TIMESTAMP) AS kickoff
      FROM fantasy_gameweeks),
seen AS (
  SELECT DISTINCT m.fantasy_id, make_timestamp(c.event_timestamp * 1000000) AS kickoff
  FROM player_id_map m JOIN current_stats s ON s.player_id = m.player_original_id
  JOIN current_fixtures c ON c.fixture_id = s.fixture_id WHERE m.fantasy_id IS NOT NULL
),
r AS (
  SELECT CASE WHEN f.fantasy_id IS NULL THEN 'no_id'
              WHEN f.fantasy_id NOT IN (SELECT fantasy_id FROM player_id_map WHERE fantasy_id IS NOT NULL)
                THEN 'not_in_map'
              WHEN NOT EXISTS (SELECT 1 FROM seen WHERE seen.fantasy_id = f.fantasy_id AND seen.kickoff = f.kickoff)
                THEN 'no_appearance'
              ELSE 'matched' END AS reason
  FROM f
)
SELECT reason, count(*)::BIGINT AS rows, (count(*) / sum(count(*)) OVER ())::DOUBLE AS share FROM r GROUP BY reason
"""

# --- Identity clusters -----------------------------------------------------------


def player_identity_clusters(id_map: DataFrame, lineup_players: DataFrame, ratings: DataFrame,
                             fantasy_gameweeks: DataFrame) -> DataFrame:
    """Connected components over provider identities: id-map rows link their ids, and
    a name-key candidate links a lineup player to a ratings or fantasy identity when
    its key has exactly one candidate on that side. Each node reports the smallest node
    of its component and the component's size."""

    def node(provider: str, col) -> F.Column:
        return F.concat(F.lit(provider + ":"), col.cast("string"))

    nodes = (
        lineup_players.select(node("match", F.col("player_id")).alias("node")).where(F.col("node").isNotNull())
        .unionByName(id_map.select(node("match", F.col("player_original_id")).alias("node")))
        .unionByName(ratings.select(node("fifa", F.col("Player_id")).alias("node")))
        .unionByName(id_map.select(node("fifa", F.col("fifa_id")).alias("node")))
        .unionByName(fantasy_gameweeks.select(node("fantasy", suffix_id("name")).alias("node")))
        .unionByName(id_map.select(node("fantasy", F.col("fantasy_id")).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    m = id_map.select(
        node("match", F.col("player_original_id")).alias("a"), node("fifa", F.col("fifa_id")).alias("b"),
        node("fantasy", F.col("fantasy_id")).alias("c"),
    )
    map_edges = (
        m.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(m.select(F.col("a").alias("src"), F.col("c").alias("dst")))
        .unionByName(m.select(F.col("b").alias("src"), F.col("c").alias("dst")))
    )
    lineup = lineup_identities(lineup_players).where(F.col("lineup_player_id").isNotNull())
    rated = ratings_identities(ratings).where(F.col("fifa_id").isNotNull())
    fantasy = fantasy_identities(fantasy_gameweeks).where(F.col("fantasy_id").isNotNull())

    def unique_candidates(side: DataFrame, id_col: str, key_col: str, provider: str) -> DataFrame:
        per_key = side.groupBy(key_col).agg(
            F.count_distinct(id_col).alias("n"), F.min(id_col).alias("only")
        ).where(F.col("n") == 1)
        return lineup.join(per_key, lineup.lineup_key == per_key[key_col]).select(
            node("match", F.col("lineup_player_id")).alias("src"), node(provider, F.col("only")).alias("dst")
        )

    edges = (
        map_edges.unionByName(unique_candidates(rated, "fifa_id", "fifa_key", "fifa"))
        .unionByName(unique_candidates(fantasy, "fantasy_id", "fantasy_key", "fantasy"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "node",
        F.substring_index("node", ":", 1).alias("provider"),
        F.substring_index("node", ":", -1).cast("bigint").alias("provider_id"),
        F.col("component").alias("cluster"),
        "cluster_size",
    )
