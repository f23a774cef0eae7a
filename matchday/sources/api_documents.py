"""Staging of the provider's API documents.

Every document is ``{"api": {"results": n, "<entity>": payload}}``. A body is parsed
once into a VARIANT; validity (HTTP 200, parsable, payload present), the choice of the
latest valid document per key and the typed extraction all work on that value. Bad
documents are never dropped silently: they come back as a quarantine table with a
reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators.relational import latest_per_key
from matchday.schemas import MATCH_STATISTICS, TEXT_STATISTICS, statistic_stem

# Payload key under "api" for each endpoint.
PAYLOAD_KEY = {
    "teams": "teams",
    "standings": "standings",
    "rounds": "fixtures",
    "statistics": "statistics",
    "lineups": "lineUps",
}

# Documents are chosen per league for league-level endpoints, per match otherwise.
DOCUMENT_KEY = {
    "teams": "league_id",
    "standings": "league_id",
    "rounds": "league_id",
    "statistics": "fixture_id",
    "lineups": "fixture_id",
}

QUARANTINE_COLUMNS = ["response_id", "endpoint", "league_id", "fixture_id", "reason", "missing_pct"]

TEAM_TYPE = (
    "array<struct<team_id:bigint,name:string,code:string,logo:string,country:string,is_national:boolean,"
    "founded:int,venue_name:string,venue_surface:string,venue_address:string,venue_city:string,"
    "venue_capacity:bigint>>"
)
_RECORD = "struct<matchsPlayed:int,win:int,draw:int,lose:int,goalsFor:int,goalsAgainst:int>"
STANDING_TYPE = (
    "array<struct<rank:int,team_id:bigint,teamName:string,logo:string,group:string,forme:string,"
    f"status:string,description:string,all:{_RECORD},home:{_RECORD},away:{_RECORD},goalsDiff:int,"
    "points:int,lastUpdate:string>>"
)
_LINEUP_PLAYER = "struct<team_id:bigint,player_id:bigint,player:string,number:int,pos:string>"
LINEUP_TYPE = (
    "map<string,struct<coach:string,coach_id:bigint,formation:string,"
    f"startXI:array<{_LINEUP_PLAYER}>,substitutes:array<{_LINEUP_PLAYER}>>>"
)
RECORD_FIELDS = ["matchsPlayed", "win", "draw", "lose", "goalsFor", "goalsAgainst"]


def _payload(doc: str, endpoint: str) -> Column:
    return F.expr(f"variant_get({doc}, '$.api.{PAYLOAD_KEY[endpoint]}')")


@dataclass
class Documents:
    """The latest valid document per key of one endpoint, and what was quarantined."""

    docs: DataFrame  # response_id, league_id, fixture_id, fetched_at, doc (variant)
    quarantine: DataFrame  # QUARANTINE_COLUMNS


CLASSIFIED_COLUMNS = ["response_id", "endpoint", "league_id", "fixture_id", "fetched_at", "http_status", "doc",
                      "reason"]


def _reason(payload: Column) -> Column:
    return (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("doc").isNull(), F.lit("unparsable"))
        .when(payload.isNull() | F.is_variant_null(payload), F.lit("no_payload"))
    )


def is_classified(df: DataFrame) -> bool:
    return "doc" in df.columns and "reason" in df.columns


def classify(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one endpoint with their parsed body and a rejection reason
    (null for a valid document). The body is parsed once: the reason is computed in a
    projection over the parsed value, which Catalyst keeps separate because it refers
    to that value several times. Already classified responses pass through."""
    if is_classified(responses):
        return responses.where(F.col("endpoint") == F.lit(endpoint)).select(*CLASSIFIED_COLUMNS)
    rows = responses.where(F.col("endpoint") == F.lit(endpoint)).select(
        "response_id", "endpoint", "league_id", "fixture_id", "fetched_at", "http_status",
        F.try_parse_json("body").alias("doc"),
    )
    return rows.withColumn("reason", _reason(_payload("doc", endpoint)))


def classify_all(responses: DataFrame, *also: str) -> DataFrame:
    """Every response parsed once, with the rejection reason for its endpoint's
    payload (null when valid) and the columns named in ``also``. Freezing this table lets all
    staging tables and the quarantine be built without parsing any body again."""
    rows = responses.select(
        "response_id", "endpoint", "league_id", "fixture_id", "fetched_at", "http_status",
        F.try_parse_json("body").alias("doc"), *also,
    )
    payload = None
    for endpoint in PAYLOAD_KEY:
        branch = F.when(F.col("endpoint") == F.lit(endpoint), _payload("doc", endpoint))
        payload = branch if payload is None else payload.when(F.col("endpoint") == F.lit(endpoint),
                                                                 _payload("doc", endpoint))
    return rows.withColumn("reason", _reason(payload))


def latest_documents(responses: DataFrame, endpoint: str) -> Documents:
    """Per key (league or match), the valid document with the latest fetch; ties go to
    the highest response id.

    Validity leads the ordering of one ``max_by`` aggregate, and rows are filtered
    only after it, so the filter cannot be pushed under the parse and repeat it."""
    classified = classify(responses, endpoint)
    key = DOCUMENT_KEY[endpoint]
    ranked = classified.select(
        "response_id", "league_id", "fixture_id", "fetched_at", "doc", F.col("reason").isNull().alias("valid")
    )
    best = latest_per_key(ranked, [key], ["valid", "fetched_at", "response_id"])
    docs = best.where(F.col("valid")).drop("valid")
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "response_id", "endpoint", "league_id", "fixture_id", "reason", F.lit(None).cast("double").alias("missing_pct")
    )
    return Documents(docs, quarantine)


def stage_team_profiles(responses: DataFrame) -> Documents:
    """One typed row per team listed in each league's latest valid teams document."""
    d = latest_documents(responses, "teams")
    rows = d.docs.select(
        "league_id", F.inline(F.try_variant_get(F.col("doc"), "$.api.teams", TEAM_TYPE))
    ).select(
        "league_id", "team_id", "name", "code", "logo", "country", "is_national", "founded",
        "venue_name", "venue_surface", "venue_address", "venue_city", "venue_capacity",
    )
    return Documents(rows, d.quarantine)


def stage_standings(responses: DataFrame) -> Documents:
    """One typed row per team of the first list of each league's latest standings."""
    d = latest_documents(responses, "standings")
    items = d.docs.select("league_id", F.inline(F.try_variant_get(F.col("doc"), "$.api.standings[0]", STANDING_TYPE)))
    records = [
        F.col(side)[f].alias(f"{side}_{f}") for side in ("all", "home", "away") for f in RECORD_FIELDS
    ]
    rows = items.select(
        "league_id", "rank", "team_id", "teamName", "logo", F.col("group").alias("group_name"), "forme",
        "status", "description", *records, "goalsDiff", "points", "lastUpdate",
    )
    return Documents(rows, d.quarantine)


def stage_rounds(responses: DataFrame) -> Documents:
    """One row per round label of each league's latest round list, with its 1-based
    position."""
    d = latest_documents(responses, "rounds")
    rows = d.docs.select(
        "league_id", F.posexplode(F.try_variant_get(F.col("doc"), "$.api.fixtures", "array<string>"))
    ).select("league_id", F.col("col").alias("round"), (F.col("pos") + 1).cast("int").alias("round_position"))
    return Documents(rows, d.quarantine)


def statistics_columns() -> list[str]:
    return [f"{statistic_stem(s)}_{side}" for s in MATCH_STATISTICS for side in ("home", "away")]


def stage_match_statistics(responses: DataFrame, max_missing_pct: float = 50.0) -> Documents:
    """One wide row of 16 home/away pairs per match, from its latest valid statistics
    document; documents whose missing share is above the limit are quarantined.

    The missing share is round(null cells / 33, 3) x 100, the 32 statistic cells and
    the match id counting as cells.
    """
    d = latest_documents(responses, "statistics")
    # The statistics object is read as one struct (one extraction per document); its
    # fields are then flattened to STEM_home / STEM_away columns.
    fields = ",".join(
        f"`{stat}`:struct<home:{'string' if stat in TEXT_STATISTICS else 'int'},"
        f"away:{'string' if stat in TEXT_STATISTICS else 'int'}>"
        for stat in MATCH_STATISTICS
    )
    parsed = d.docs.select(
        "response_id", "league_id", "fixture_id",
        F.try_variant_get(F.col("doc"), "$.api.statistics", f"struct<{fields}>").alias("s"),
    )
    cells = {
        f"{statistic_stem(stat)}_{side}": F.col("s")[stat][side] for stat in MATCH_STATISTICS for side in ("home", "away")
    }
    n_cells = len(cells) + 1
    # One array expression rather than a chain of additions keeps the plan small.
    nulls = F.size(F.filter(F.array(F.col("fixture_id").isNull(), *[c.isNull() for c in cells.values()]), lambda x: x))
    missing_pct = (F.round(nulls.cast("decimal(10,0)") / F.lit(n_cells), 3) * F.lit(100)).cast("double")
    # The row is flattened through a generator together with its missing share, and
    # the gate filters the generated rows: Catalyst cannot push such a filter below
    # the generator, so the typed statistics are extracted once per document (and
    # constraint inference stays linear in the number of statistics).
    flat = F.array(F.struct(
        F.col("fixture_id").alias("fixture_id"), *[v.alias(k) for k, v in cells.items()],
        missing_pct.alias("missing_pct"),
    ))
    gated = parsed.select("response_id", "league_id", F.inline(flat))
    passing = gated.where(F.col("missing_pct") <= F.lit(max_missing_pct)).select("fixture_id", *cells)
    failing = gated.where(F.col("missing_pct") > F.lit(max_missing_pct)).select(
        "response_id", F.lit("statistics").alias("endpoint"), "league_id", "fixture_id",
        F.lit("completeness").alias("reason"), "missing_pct",
    )
    return Documents(passing, d.quarantine.unionByName(failing))


def _lineup_entries(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    d = latest_documents(responses, "lineups")
    teams = d.docs.select(
        "fixture_id", F.explode(F.try_variant_get(F.col("doc"), "$.api.lineUps", LINEUP_TYPE)).alias("team_key", "team")
    )
    return teams, d.quarantine


def stage_lineup_teams(responses: DataFrame) -> Documents:
    """One row per team key of each match's latest lineups document."""
    teams, quarantine = _lineup_entries(responses)
    rows = teams.select(
        "fixture_id", F.col("team_key").alias("team_name"), F.col("team.formation").alias("formation"),
        F.col("team.coach_id").alias("coach_id"), F.col("team.coach").alias("coach"),
    )
    return Documents(rows, quarantine)


def lineup_formations(responses: DataFrame) -> DataFrame:
    """``fixture_id``, ``team_id`` and ``formation`` of each match's latest lineups document. Names
    of teams are spelled in many ways there, so the team is the one that its players carry."""
    teams, _ = _lineup_entries(responses)
    listed = F.concat(*[F.coalesce(F.col(f"team.{x}.team_id"), F.array().cast("array<bigint>")) for x in ("startXI", "substitutes")])
    return teams.select("fixture_id", F.col("team.formation").alias("formation"), F.explode(F.array_distinct(listed)).alias("team_id"))


def stage_lineup_players(responses: DataFrame) -> Documents:
    """One row per listed player (starters and substitutes) of each match's latest
    lineups document, tagged 'StartingXI' or 'Sub'."""
    teams, quarantine = _lineup_entries(responses)

    def tag(field: str, label: str) -> Column:
        return F.transform(
            F.coalesce(F.col(f"team.{field}"), F.array().cast(f"array<{_LINEUP_PLAYER}>")),
            lambda p: F.struct(p["team_id"].alias("team_id"), p["player_id"].alias("player_id"),
                               p["player"].alias("player"), p["number"].alias("number"),
                               p["pos"].alias("pos"), F.lit(label).alias("lineup_type")),
        )

    rows = teams.select(
        "fixture_id", "team_key", F.inline(F.concat(tag("startXI", "StartingXI"), tag("substitutes", "Sub")))
    ).select("fixture_id", "team_key", "team_id", "player_id", "player", "number", "pos", "lineup_type")
    return Documents(rows, quarantine)


def api_fetch_health(responses: DataFrame) -> DataFrame:
    """Ingestion health per endpoint and league: fetches, failures, unparsable bodies,
    refetched keys and keys left without a valid document.

    A key is the match for match-level endpoints and the league itself for
    league-level ones. Two aggregations: per key, then per (endpoint, league).
    """
    parsed = responses.select(
        "endpoint", "league_id", "fixture_id", "http_status",
        (F.col("http_status") == 200).alias("ok"),
        ((F.col("http_status") == 200) & F.try_parse_json("body").isNull()).alias("bad_body"),
    )
    per_key = parsed.groupBy("endpoint", "league_id", "fixture_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("bad_body")).alias("unparsable"),
        F.count_if(F.col("ok") & ~F.col("bad_body")).alias("valid"),
    )
    return per_key.groupBy("endpoint", "league_id").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("ok").alias("ok"),
        F.sum("failed").alias("failed"),
        F.sum("unparsable").alias("unparsable"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("fetches") >= 2).alias("refetched_keys"),
        F.count_if(F.col("valid") == 0).alias("keys_without_valid"),
    )


# DuckDB reference SQL: the latest valid document per key, then its payload rows.
def latest_documents_sql(endpoint: str) -> str:
    key = DOCUMENT_KEY[endpoint]
    path = f"$.api.{PAYLOAD_KEY[endpoint]}"
    return f"""
docs AS (
  SELECT * FROM api_responses
  WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body)
    AND coalesce(json_type(json_extract(body, '{path}')), 'NULL') <> 'NULL'
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1
)"""


STAGE_TEAM_PROFILES_SQL = f"""
WITH {latest_documents_sql('teams')},
items AS (
  SELECT league_id, unnest(json_transform(json_extract(body, '$.api.teams'),
    '[{{"team_id":"BIGINT","name":"VARCHAR","code":"VARCHAR","logo":"VARCHAR","country":"VARCHAR",
       "is_national":"BOOLEAN","founded":"INTEGER","venue_name":"VARCHAR","venue_surface":"VARCHAR",
       "venue_address":"VARCHAR","venue_city":"VARCHAR","venue_capacity":"BIGINT"}}]')) AS t
  FROM docs
)
SELECT league_id, t.team_id, t.name, t.code, t.logo, t.country, t.is_national, t.founded, t.venue_name,
       t.venue_surface, t.venue_address, t.venue_city, t.venue_capacity
FROM items
"""

_REC = '{"matchsPlayed":"INTEGER","win":"INTEGER","draw":"INTEGER","lose":"INTEGER","goalsFor":"INTEGER","goalsAgainst":"INTEGER"}'
_REC_SQL = ", ".join(f't."{side}".{f} AS {side}_{f}' for side in ("all", "home", "away") for f in RECORD_FIELDS)
STAGE_STANDINGS_SQL = f"""
WITH {latest_documents_sql('standings')},
items AS (
  SELECT league_id, unnest(json_transform(json_extract(body, '$.api.standings[0]'),
    '[{{"rank":"INTEGER","team_id":"BIGINT","teamName":"VARCHAR","logo":"VARCHAR","group":"VARCHAR",
       "forme":"VARCHAR","status":"VARCHAR","description":"VARCHAR","all":{_REC},"home":{_REC},"away":{_REC},
       "goalsDiff":"INTEGER","points":"INTEGER","lastUpdate":"VARCHAR"}}]')) AS t
  FROM docs
)
SELECT league_id, t.rank, t.team_id, t.teamName, t.logo, t."group" AS group_name, t.forme, t.status, t.description,
       {_REC_SQL}, t.goalsDiff, t.points, t.lastUpdate
FROM items
"""

STAGE_ROUNDS_SQL = f"""
WITH {latest_documents_sql('rounds')},
lists AS (SELECT league_id, json_transform(json_extract(body, '$.api.fixtures'), '["VARCHAR"]') AS l FROM docs)
SELECT league_id, l[i] AS round, i::INT AS round_position
FROM lists, range(1, len(l) + 1) AS r(i)
"""


def _stats_sql() -> str:
    cells = []
    for stat in MATCH_STATISTICS:
        kind = "VARCHAR" if stat in TEXT_STATISTICS else "INTEGER"
        for side in ("home", "away"):
            cells.append(
                f"TRY_CAST(json_extract_string(body, '$.api.statistics.\"{stat}\".{side}') AS {kind}) "
                f"AS {statistic_stem(stat)}_{side}"
            )
    return ",\n       ".join(cells)


STAGE_MATCH_STATISTICS_SQL = f"""
WITH {latest_documents_sql('statistics')},
wide AS (SELECT fixture_id, {_stats_sql()} FROM docs)
SELECT * FROM wide
WHERE round(((CASE WHEN fixture_id IS NULL THEN 1 ELSE 0 END) +
  {' + '.join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in statistics_columns())})::DECIMAL(10,0) / 33, 3)
  * 100 <= 50
"""

_PLAYER = '{"team_id":"BIGINT","player_id":"BIGINT","player":"VARCHAR","number":"INTEGER","pos":"VARCHAR"}'
LINEUP_TEAMS_SQL_CTE = f"""
{latest_documents_sql('lineups')},
teams AS (
  SELECT d.fixture_id, struct_pack(key := e.key, value := json_transform(e.value,
    '{{"coach":"VARCHAR","coach_id":"BIGINT","formation":"VARCHAR","startXI":[{_PLAYER}],
      "substitutes":[{_PLAYER}]}}')) AS e
  FROM docs d, json_each(json_extract(d.body, '$.api.lineUps')) AS e
)"""

STAGE_LINEUP_TEAMS_SQL = f"""
WITH {LINEUP_TEAMS_SQL_CTE}
SELECT fixture_id, e.key AS team_name, e.value.formation, e.value.coach_id, e.value.coach FROM teams
"""

STAGE_LINEUP_PLAYERS_SQL = f"""
WITH {LINEUP_TEAMS_SQL_CTE},
players AS (
  SELECT fixture_id, e.key AS team_key, unnest(e.value.startXI) AS p, 'StartingXI' AS lineup_type FROM teams
  UNION ALL
  SELECT fixture_id, e.key, unnest(e.value.substitutes), 'Sub' FROM teams
)
SELECT fixture_id, team_key, p.team_id, p.player_id, p.player, p.number, p.pos, lineup_type FROM players
"""

API_FETCH_HEALTH_SQL = """
WITH per_key AS (
  SELECT endpoint, league_id, fixture_id, count(*) AS fetches,
         count(*) FILTER (WHERE http_status = 200) AS ok,
         count(*) FILTER (WHERE http_status <> 200) AS failed,
         count(*) FILTER (WHERE http_status = 200 AND NOT json_valid(body)) AS unparsable,
         count(*) FILTER (WHERE http_status = 200 AND json_valid(body)) AS valid
  FROM api_responses GROUP BY endpoint, league_id, fixture_id
)
SELECT endpoint, league_id, sum(fetches)::BIGINT AS fetches, sum(ok)::BIGINT AS ok, sum(failed)::BIGINT AS failed,
       sum(unparsable)::BIGINT AS unparsable, count(*)::BIGINT AS keys,
       count(*) FILTER (WHERE fetches >= 2)::BIGINT AS refetched_keys,
       count(*) FILTER (WHERE valid = 0)::BIGINT AS keys_without_valid
FROM per_key GROUP BY endpoint, league_id
"""
