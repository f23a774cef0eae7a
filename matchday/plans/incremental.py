"""The daily run: from new feed files to what they touch, and from there to the parts of the
warehouse to replace.

Matches, events and API documents are kept in parts by match, player statistics by player, each
reduced to what the tables are built from. A run lists the feeds' files and reads those that are
new or changed. Their rows name the parts to fold them into, and the tables' parts to build again:

- a table by match: the parts of all matches with new rows, and every part when documents about
  teams have come, if the table shows them;
- a table by player: the parts of players with new statistics or in a match that has moved, and
  every part when squads, the id map or the fantasy export have changed;
- a small table: whole, when any of its feeds has changed.

Players' rows look up kick-offs among all matches, and small tables read a few columns of them: a
match is one row. Everything else outside the touched parts stays unread. Rows keep the load time
of the run that last built them. State and tables are published as one version, so a stopped run
leaves the last one whole and is simply run again: folding a file in twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.quality import Check, ChecksFailed, judge, measure, measures_of
from matchday.operators.relational import fill_null_text, latest_per_key
from matchday.plans.facts import MATCH_COLUMNS
from matchday.plans.warehouse import SIZES, TABLE_JOBS
from matchday.schemas import Season
from matchday.session import frozen_scope, remove_path
from matchday.sources import versions
from matchday.sources.feeds import Feeds, feed_path, read_files
from matchday.sources.versions import NO_ID, Table, Version, part_of

#: Matches or players in a part.
SPAN = 10_000
#: Tasks that may share the rows of a part of a feed.
SLICES = 8

INCREMENTAL_FEEDS = {"fixtures": "fixture_id", "match_events": "fixture_id", "api_responses": "fixture_id", "player_match_stats": "player_id"}
REFERENCE_FEEDS = ["squad_players", "player_season_stats", "game_ratings", "fantasy_gameweeks", "fantasy_season", "player_id_map"]
#: API documents about a league and its teams, rather than a match.
LEAGUE_DOCUMENTS = "league_documents"

#: Tables kept in parts by match, with their generated key.
BY_MATCH = {
    "dimFixtures": None, "dimGameweekLineupDesc": "fixture_lineup_desc_id", "dimGameweekLineupPlayers": "fixture_lineup_id",
    "factGameweekMetricsTeams": "fixture_gameweek_team_stat_id", "factFixtureEvents": "event_id",
}
BY_PLAYER = {"factGameweekMetricsPlayers": "fixture_gameweek_player_stat_id"}
#: What a change of these means to a table that is kept in parts: all of them are built again.
SHOWN_EVERYWHERE = {
    "dimGameweekLineupDesc": {LEAGUE_DOCUMENTS}, "factGameweekMetricsPlayers": {"squad_players", "player_id_map", "fantasy_gameweeks"},
}
#: Small tables, with the feeds they are built from.
WHOLE = {
    "dimLeague": {"fixtures"},
    "dimTeams": {LEAGUE_DOCUMENTS, "fixtures"},
    "dimPlayers": {"squad_players", "player_id_map", "game_ratings"},
    "dimStandings": {LEAGUE_DOCUMENTS},
    "dimRounds": {"fixtures"},
    "dimSquads": {"squad_players", LEAGUE_DOCUMENTS},
    "factSeasonMetricsTeams": {LEAGUE_DOCUMENTS},
    "factSeasonMetricsPlayers": {"squad_players", "player_season_stats", "player_id_map", "game_ratings", "fantasy_season", "fixtures"},
}


def compacted(feed: str, rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """What the tables need of a feed: the latest version per key of feeds that are fetched again,
    the latest valid document per endpoint and key, and distinct events. Every table is built
    through exactly these reductions, so tables built from their results are the same.

    ``within`` names columns that follow from the key and by which the rows are dealt already."""
    if feed == "fixtures":
        return latest_per_key(rows, [*within, "fixture_id"], ["fetched_at"])
    if feed == "player_match_stats":
        return latest_per_key(rows.select(*MATCH_COLUMNS, *within), [*within, "fixture_id", "player_id"], ["updateAt"])
    if feed == "api_responses":
        from matchday.sources.api_documents import classify_all

        valid = classify_all(rows, "body", *within).where(F.col("reason").isNull()).select(*rows.columns)
        return latest_per_key(valid, [*within, "endpoint", "league_id", "fixture_id"], ["fetched_at", "response_id"])
    return rows.distinct()


class _State(Feeds):
    """The feeds as a run sees them: reduced, and only of the wanted parts."""

    def __init__(self, feeds: Feeds, state: dict[str, Table], span: int, matches: set[int] | None = None, players: set[int] | None = None):
        super().__init__(feeds.spark, feeds.folder)
        self.feeds, self.state, self.span, self.matches, self.players = feeds, state, span, matches, players

    def table(self, name: str) -> DataFrame:
        if name in self.state:
            parts = self.players if name == "player_match_stats" else self.matches
            if name == "api_responses" and parts is not None:
                parts = parts | {NO_ID}
            return versions.read_table(self.spark, self.state[name], parts)
        rows = self.feeds.table(name)
        if name == "squad_players" and self.players is not None:
            rows = rows.where(part_of("player_id", self.span).isin(sorted(self.players)))
        return rows


def _parts(rows: DataFrame, column: str, span: int) -> set[int]:
    return {r[0] for r in rows.select(part_of(column, span)).distinct().collect()}


def _folded(spark: SparkSession, name: str, rows: DataFrame, column: str, old: Table | None, path: str, span: int) -> tuple[Table, set[int]]:
    """A feed's state with new rows folded into the parts they belong to, and these parts."""
    touched = _parts(rows, column, span)
    known = rows if old is None else rows.unionByName(versions.read_table(spark, old, touched), allowMissingColumns=True)
    part = part_of(column, span)
    # Rows are dealt once, for reducing them and for writing each part from few tasks. Documents
    # about a league have no match; they are dealt by league.
    apart = F.coalesce("fixture_id", "league_id") if name == "api_responses" else F.col(column)
    dealt = known.withColumn("_part", part).withColumn("_slice", F.pmod(F.xxhash64(apart), F.lit(SLICES)))
    reduced = compacted(name, dealt.repartition("_part", "_slice"), ["_part", "_slice"])
    new = versions.write_parts(reduced.drop("_part", "_slice"), path, part, dealt=True)
    return versions.replaced(old, new, touched), touched


def _moved_players(spark: SparkSession, old: Version, state: dict[str, Table], matches: set[int], span: int) -> set[int]:
    """The parts of players who appear in a match that is new or has another kick-off."""
    now = versions.read_table(spark, state["fixtures"], matches).select("fixture_id", "event_timestamp")
    if "fixtures" in old.tables:
        before = versions.read_table(spark, old.tables["fixtures"], matches).select("fixture_id", "event_timestamp")
        now = now.join(before.withColumnRenamed("event_timestamp", "_before"), "fixture_id", "left").where(~F.col("event_timestamp").eqNullSafe(F.col("_before")))
    if "match_players" not in state:
        return set()
    return _parts(versions.read_table(spark, state["match_players"], matches).join(now, "fixture_id", "left_semi"), "player_id", span)


def incremental_run(spark: SparkSession, feeds: Feeds, root: str, season: Season = Season(), span: int = SPAN, checks: Sequence[Check] = ()) -> DataFrame:
    """Brings the warehouse below ``root`` up to date with the feeds' files. The new version is
    published if it passes the checks; else :class:`ChecksFailed` tells all that failed, and
    readers keep the last one.

    Returns one row per table (table_name, row_count, key_count) and one per feed that arrives in
    files (``feed:<name>``, rows taken, null)."""
    from matchday.jobs import build_tables

    old, folder = versions.last_version(spark, root), versions.new_folder(root)
    files = {feed: versions.files_below(spark, feed_path(spark, feeds.folder, feed)) for feed in [*INCREMENTAL_FEEDS, *REFERENCE_FEEDS]}
    changed = {feed for feed in REFERENCE_FEEDS if files[feed] != old.files.get(feed)}
    state = {name: old.tables[name] for name in (*INCREMENTAL_FEEDS, "match_players") if name in old.tables}
    touched: dict[str, set[int]] = {}
    taken = []
    for feed, column in INCREMENTAL_FEEDS.items():
        new = [path for path, seen in files[feed].items() if old.files.get(feed, {}).get(path) != seen]
        rows = read_files(spark, feed, new)
        taken.append((f"feed:{feed}", rows.count(), None))
        if not new and feed in state:
            continue
        changed.add(feed)
        state[feed], touched[feed] = _folded(spark, feed, rows, column, state.get(feed), f"{folder}/state/{feed}", span)
        if feed == "player_match_stats":
            pairs = rows.select("fixture_id", "player_id")
            state["match_players"], _ = _folded(spark, "match_players", pairs, "fixture_id", state.get("match_players"), f"{folder}/state/match_players", span)
    if NO_ID in touched.get("api_responses", ()):
        changed.add(LEAGUE_DOCUMENTS)
    matches = set().union(*(touched.get(x, ()) for x in ("fixtures", "match_events", "api_responses")))
    players = touched.get("player_match_stats", set()) | _moved_players(spark, old, state, touched.get("fixtures", set()), span)

    def to_replace(name: str) -> set[int] | None:
        """The parts of a table that have to be built again; None stands for all."""
        if name not in old.tables or (WHOLE.get(name, set()) | SHOWN_EVERYWHERE.get(name, set())) & changed:
            return None
        return set() if name in WHOLE else players if name in BY_PLAYER else matches

    def build(name: str) -> tuple[str, Table]:
        parts = to_replace(name)
        if parts == set():
            return name, old.tables[name]
        seen = _State(feeds, state, span, parts if name in BY_MATCH else None, parts if name in BY_PLAYER else None)
        with frozen_scope(spark):
            rows = fill_null_text(build_tables(seen, season)[name](), season.null_token)
            if name in WHOLE:
                return name, versions.write_whole(rows, f"{folder}/{name}")
            column, key = ("player_id", BY_PLAYER[name]) if name in BY_PLAYER else ("fixture_id", BY_MATCH[name])
            new = versions.write_parts(rows, f"{folder}/{name}", part_of(column, span), key)
            return name, versions.replaced(old.tables.get(name), new, parts)

    # The tables don't depend on each other; their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = dict(pool.map(build, TABLE_JOBS))
    check_version(spark, tables, checks, folder)
    versions.publish(spark, root, replace(old, tables=state | tables, files=files))
    return spark.createDataFrame([*((job, tables[name].rows, tables[name].keys) for name, job in TABLE_JOBS.items()), *taken], SIZES)


def check_version(spark: SparkSession, tables: dict[str, Table], checks: Sequence[Check], folder: str) -> None:
    """Judges tables that no reader sees yet. If any check fails, what the run wrote into its folder
    is removed and :class:`ChecksFailed` tells all that failed."""
    if not checks:
        return
    found = {job: versions.read_table(spark, tables[name]) for name, job in TABLE_JOBS.items()}
    report = judge(checks, measure(found, measures_of(checks)))
    if not all(r["passed"] for r in report):
        remove_path(spark, folder)
        raise ChecksFailed(report)


def publish_warehouse(spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], root: str, checks: Sequence[Check], season: Season = Season()) -> Version:
    """Builds all fourteen tables anew and publishes them together if they pass the checks."""
    folder = versions.new_folder(root)

    def build(name: str) -> tuple[str, Table]:
        with frozen_scope(spark):
            return name, versions.write_whole(fill_null_text(builders[name](), season.null_token), f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = dict(pool.map(build, TABLE_JOBS))
    check_version(spark, tables, checks, folder)
    return versions.publish(spark, root, Version(versions.last_version(spark, root).number, tables))


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The fourteen tables of the last published version below ``root``."""
    found = versions.last_version(spark, root).tables
    return {name: versions.read_table(spark, found[name]) for name in TABLE_JOBS if name in found}
