"""Squad history from repeated fetches of every team's squad."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dim_squads_history(squad_responses: DataFrame) -> DataFrame:
    """One row per stay of a player in a team's squad: a run of the team's valid documents,
    in fetch order, that all list the player.

    ``valid_to`` is the fetch time of the team's next valid document after the run, null while
    the stay lasts. Failed or cut-off responses neither end nor extend a stay. Windows run
    over a team's fetches and over a player's listings at a team, which are as few as there
    were fetches."""
    parsed = squad_responses.select(
        "team_id", "fetched_at", "response_id", "http_status",
        F.try_variant_get(F.try_parse_json("body"), "$.api.players", "array<variant>").alias("players"))
    valid = parsed.groupBy("team_id", "fetched_at").agg(
        F.max_by("players", F.when((F.col("http_status") == 200) & F.col("players").isNotNull(), F.col("response_id")))
        .alias("players")).where(F.col("players").isNotNull())
    fetches = Window.partitionBy("team_id").orderBy("fetched_at")
    numbered = valid.select("team_id", "fetched_at", "players", F.row_number().over(fetches).alias("seq"),
                            F.lead("fetched_at").over(fetches).alias("next_at"))
    listed = numbered.select("team_id", "fetched_at", "seq", "next_at", F.explode("players").alias("player")).select(
        "team_id", "fetched_at", "seq", "next_at",
        F.try_variant_get("player", "$.player_id", "bigint").alias("player_id"),
        F.try_variant_get("player", "$.number", "int").alias("number"),
    ).where(F.col("player_id").isNotNull()).groupBy("team_id", "player_id", "seq", "fetched_at", "next_at").agg(
        F.max("number").alias("number"))
    run = F.col("seq") - F.row_number().over(Window.partitionBy("team_id", "player_id").orderBy("seq"))
    return listed.withColumn("run", run).groupBy("team_id", "player_id", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "seq").alias("valid_to"),
        F.max_by("number", "seq").alias("player_squad_number"),
    ).select("team_id", "player_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
             "player_squad_number")


DIM_SQUADS_HISTORY_SQL = """
WITH valid AS (
  SELECT team_id, fetched_at, body FROM squad_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.api.players') = 'ARRAY' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY team_id, fetched_at ORDER BY response_id DESC) = 1
),
fetches AS (
  SELECT *, row_number() OVER w AS seq, lead(fetched_at) OVER w AS next_at FROM valid
  WINDOW w AS (PARTITION BY team_id ORDER BY fetched_at)
),
items AS (SELECT team_id, fetched_at, seq, next_at, unnest(json_extract(body, '$.api.players[*]')) AS p FROM fetches),
listed AS (
  SELECT team_id, (p ->> 'player_id')::BIGINT AS player_id, seq, fetched_at, next_at, max((p ->> 'number')::INT) AS number
  FROM items WHERE (p ->> 'player_id') IS NOT NULL GROUP BY ALL
),
runs AS (SELECT *, seq - row_number() OVER (PARTITION BY team_id, player_id ORDER BY seq) AS run FROM listed)
SELECT team_id, player_id, min(fetched_at) AS valid_from, arg_max_null(next_at, seq) AS valid_to,
       arg_max_null(next_at, seq) IS NULL AS is_current, arg_max_null(number, seq)::INT AS player_squad_number
FROM runs GROUP BY team_id, player_id, run
"""
