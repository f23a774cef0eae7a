"""Jobs bound to a folder of feed tables: each takes ``(spark, feeds_dir)`` and
returns a DataFrame. Jobs that produce a warehouse or staging table also write it
(replacing earlier contents) under the session's warehouse folder and return the
written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import discovery, profiling, quality
from matchday.operators.relational import truncate_text
from matchday.plans import (
    activity, dimensions, facts, forecast, form, history, identity, incremental, marts, players, reconciliation, recovery, results, scouting,
    squads, warehouse,
)
from matchday.schemas import FEEDS, Season, columns, is_numeric_type, schema
from matchday.session import freeze, frozen_scope, table_path
from matchday.sources import api_documents as api
from matchday.sources import versions
from matchday.sources.csv_folder import read_csv_folder, write_csv_per_value
from matchday.sources.feeds import Feeds, feed_path
from matchday.sources.landing import read_positional_json, write_positional_json
from matchday.sources.tables import load_table, write_table
from matchday.streaming import jobs as streams


def team_points_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.team_points_table(Feeds(spark, feeds_dir).fixtures)


def league_table_from_results(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.league_table_from_results(Feeds(spark, feeds_dir).fixtures)


def team_form_last5(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.team_form_last5(Feeds(spark, feeds_dir).fixtures)


def head_to_head(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.head_to_head(Feeds(spark, feeds_dir).fixtures)


def home_advantage_by_league(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.home_advantage_by_league(Feeds(spark, feeds_dir).fixtures)


def team_fixtures_preview(spark: SparkSession, feeds_dir: str, team_id: int = 2000000033, n: int = 10) -> DataFrame:
    return results.team_fixtures_preview(Feeds(spark, feeds_dir).fixtures, team_id, n)


def points_progression(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.points_progression(Feeds(spark, feeds_dir).fixtures)


def league_positions_by_round(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return form.league_positions_by_round(Feeds(spark, feeds_dir).fixtures)


def momentum_effect(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return form.momentum_effect(Feeds(spark, feeds_dir).fixtures)


def player_form_vs_rating(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return form.player_form_vs_rating(f.player_match_stats, f.fixtures, f.player_id_map, f.game_ratings)


def player_goal_difference_on_pitch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return form.player_goal_difference_on_pitch(api.stage_lineup_players(f.api_responses).docs, f.match_events, f.fixtures)


def fixture_fetch_latency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.fixture_fetch_latency(Feeds(spark, feeds_dir).fixtures)


def team_elo_ratings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return results.team_elo_ratings(Feeds(spark, feeds_dir).fixtures)


def top_scorers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.top_scorers(f.match_events, f.fixtures)


def player_contributions_per90(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.player_contributions_per90(f.player_match_stats, f.fixtures)


def goal_timing_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.goal_timing_distribution(f.match_events, f.fixtures)


def referee_card_rates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.referee_card_rates(f.fixtures, f.match_events)


def player_rolling_form(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.player_rolling_form(f.player_match_stats, f.fixtures)


def goalkeeper_clean_sheets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.goalkeeper_clean_sheets(f.player_match_stats, f.fixtures)


def player_appearance_streaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.player_appearance_streaks(f.player_match_stats, f.fixtures)


def current_player_match_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    current = players.current_player_match_stats(Feeds(spark, feeds_dir).player_match_stats)
    return load_table(spark, current, "current_player_match_stats", area="staging")


# Staging: parse the API documents, write the staging tables and their quarantine.


STAGING_ENDPOINTS = {
    "staging_teams": "teams", "staging_standings": "standings", "staging_rounds": "rounds",
    "staging_fixture_stats": "statistics", "staging_lineups_descriptive": "lineups",
    "staging_lineups_players": "lineups",
}


def _stage(spark: SparkSession, feeds_dir: str, builder, table: str) -> DataFrame:
    """Parse the endpoint's documents once (frozen), then write the staging table
    and its quarantine from that parse; the frozen parse is removed afterwards."""
    responses = Feeds(spark, feeds_dir).api_responses
    with frozen_scope(spark):
        classified = freeze(api.classify(responses, STAGING_ENDPOINTS[table]), "staging")
        staged = builder(classified)
        load_table(spark, staged.quarantine, f"{table}_quarantine", area="staging")
        return load_table(spark, staged.docs, table, area="staging")


def stage_team_profiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_team_profiles, "staging_teams")


def stage_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_standings, "staging_standings")


def stage_rounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_rounds, "staging_rounds")


def stage_match_statistics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_match_statistics, "staging_fixture_stats")


def stage_lineup_teams(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_lineup_teams, "staging_lineups_descriptive")


def stage_lineup_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stage(spark, feeds_dir, api.stage_lineup_players, "staging_lineups_players")


def api_fetch_health(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return api.api_fetch_health(Feeds(spark, feeds_dir).api_responses)


def team_style_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return players.team_style_profile(api.stage_match_statistics(f.api_responses).docs, f.fixtures)


# Warehouse tables: each job builds one table, writes it and returns what was written.


STAGING_BUILDERS = {
    "staging_teams": api.stage_team_profiles,
    "staging_standings": api.stage_standings,
    "staging_rounds": api.stage_rounds,
    "staging_fixture_stats": api.stage_match_statistics,
    "staging_lineups_descriptive": api.stage_lineup_teams,
    "staging_lineups_players": api.stage_lineup_players,
}


def parse_staging(responses: DataFrame) -> dict[str, DataFrame]:
    """The staging tables parsed from the API documents (lazy)."""
    return {name: build(responses).docs for name, build in STAGING_BUILDERS.items()}


def build_tables(feeds: Feeds, season: Season = Season(), staged: dict[str, DataFrame] | None = None) -> dict:
    """Lazy builders of the fourteen warehouse tables over one set of feeds. Staging
    tables parsed from the API documents may be passed in (already written), so that
    documents are parsed once per run rather than once per table."""
    st = staged if staged is not None else parse_staging(feeds.api_responses)
    return {
        "dimLeague": lambda: dimensions.dim_league(feeds.fixtures, season),
        "dimTeams": lambda: dimensions.dim_teams(st["staging_teams"], feeds.fixtures, season),
        "dimPlayers": lambda: dimensions.dim_players(feeds.squad_players, feeds.player_id_map, feeds.game_ratings,
                                                     season),
        "dimStandings": lambda: dimensions.dim_standings(st["staging_standings"], season),
        "dimFixtures": lambda: dimensions.dim_fixtures(feeds.fixtures, season),
        "dimRounds": lambda: dimensions.dim_rounds(feeds.fixtures, season),
        "dimSquads": lambda: dimensions.dim_squads(feeds.squad_players, st["staging_teams"], season),
        "dimGameweekLineupDesc": lambda: dimensions.dim_lineup_desc(
            feeds.fixtures, st["staging_teams"], st["staging_lineups_descriptive"], season),
        "dimGameweekLineupPlayers": lambda: dimensions.dim_lineup_players(st["staging_lineups_players"], season),
        "factSeasonMetricsTeams": lambda: facts.fact_season_teams(st["staging_standings"], season),
        "factSeasonMetricsPlayers": lambda: facts.fact_season_players(
            feeds.squad_players, feeds.player_season_stats, feeds.player_id_map, feeds.game_ratings,
            feeds.fantasy_season, feeds.fixtures, season),
        "factGameweekMetricsTeams": lambda: facts.fact_match_teams(st["staging_fixture_stats"], feeds.fixtures, season),
        "factGameweekMetricsPlayers": lambda: facts.fact_match_players(
            feeds.squad_players, feeds.player_match_stats, feeds.fixtures, feeds.player_id_map,
            feeds.fantasy_gameweeks, season),
        "factFixtureEvents": lambda: facts.fact_match_events(feeds.match_events, feeds.fixtures, season),
    }


def _table_job(spark: SparkSession, feeds_dir: str, table: str, season: Season) -> DataFrame:
    with frozen_scope(spark):
        built = build_tables(Feeds(spark, feeds_dir), season)[table]()
        return load_table(spark, built, table)


def dim_league(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimLeague", season)


def dim_teams(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimTeams", season)


def dim_players(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimPlayers", season)


def dim_standings(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimStandings", season)


def dim_fixtures(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimFixtures", season)


def dim_rounds(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimRounds", season)


def dim_squads(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimSquads", season)


def dim_squads_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    responses = spark.read.parquet(feed_path(spark, feeds_dir, "squad_responses"))
    return load_table(spark, squads.dim_squads_history(responses), "dimSquadsHistory")


def dim_lineup_desc(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimGameweekLineupDesc", season)


def dim_lineup_players(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "dimGameweekLineupPlayers", season)


def fact_season_teams(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "factSeasonMetricsTeams", season)


def fact_season_players(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "factSeasonMetricsPlayers", season)


def fact_match_teams(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "factGameweekMetricsTeams", season)


def fact_match_players(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "factGameweekMetricsPlayers", season)


def fact_match_events(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    return _table_job(spark, feeds_dir, "factFixtureEvents", season)


# Identity resolution.


def crosswalk_candidates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Candidate matches, also exported as CSV with a header for review."""
    f = Feeds(spark, feeds_dir)
    cands = identity.crosswalk_candidates(api.stage_lineup_players(f.api_responses).docs, f.game_ratings,
                                          f.fantasy_gameweeks)
    written = load_table(spark, cands, "crosswalk_candidates", area="identity")
    # Outer spaces of a name matter to its key.
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    written.write.mode("overwrite").options(header=True, **exact).csv(table_path(spark, "exports", "crosswalk_candidates"))
    return written


def fantasy_match_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return identity.fantasy_match_keys(Feeds(spark, feeds_dir).fantasy_gameweeks)


def appearance_match_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return identity.appearance_match_keys(f.player_match_stats, f.fixtures, f.squad_players)


def stage_fantasy_gameweeks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The typed export; rows whose numeric text did not parse are written apart."""
    typed = identity.stage_fantasy_gameweeks(Feeds(spark, feeds_dir).fantasy_gameweeks)
    load_table(spark, typed.unparsed, "fantasy_gameweeks_unparsed", area="staging")
    return typed.rows


def crosswalk_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return identity.crosswalk_coverage(f.squad_players, f.player_id_map, f.game_ratings,
                                       api.stage_team_profiles(f.api_responses).docs)


def fantasy_join_match_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return identity.fantasy_join_match_rate(f.fantasy_gameweeks, f.player_id_map, f.player_match_stats, f.fixtures)


def fantasy_match_recovery(spark: SparkSession, feeds_dir: str, most: int = recovery.MOST) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return recovery.fantasy_match_recovery(f.fantasy_gameweeks, f.player_match_stats, f.fixtures, f.player_id_map, most)


def formation_matchups(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return scouting.formation_matchups(api.lineup_formations(f.api_responses), f.fixtures)


def similar_players(spark: SparkSession, feeds_dir: str, count: int = 5) -> DataFrame:
    return scouting.similar_players(Feeds(spark, feeds_dir).game_ratings, count)


def player_identity_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return identity.player_identity_clusters(f.player_id_map, api.stage_lineup_players(f.api_responses).docs,
                                             f.game_ratings, f.fantasy_gameweeks)


# Activity-log star schema.


def _activity_tables(f: Feeds) -> dict:
    plays = activity.fact_plays(f.play_log, f.song_catalog)
    return {
        "songplays": lambda: plays,
        "users": lambda: activity.dim_users(f.play_log),
        "songs": lambda: activity.dim_songs(f.song_catalog),
        "artists": lambda: activity.dim_artists(f.song_catalog),
        "time": lambda: activity.dim_time(plays),
    }


def _activity_job(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    return load_table(spark, _activity_tables(Feeds(spark, feeds_dir))[table](), table, area="activity")


def fact_plays(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _activity_job(spark, feeds_dir, "songplays")


def dim_users(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _activity_job(spark, feeds_dir, "users")


def dim_songs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _activity_job(spark, feeds_dir, "songs")


def dim_artists(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _activity_job(spark, feeds_dir, "artists")


def dim_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _activity_job(spark, feeds_dir, "time")


ACTIVITY_IDS = {"songplays": "playid", "users": "userid", "songs": "song_id", "artists": "artist_id",
                "time": "start_time"}


def refresh_activity_star(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the five activity tables, check each is non-empty with no null ids, and
    report their sizes."""
    paths = warehouse.write_tables(spark, _activity_tables(Feeds(spark, feeds_dir)), table_path(spark, "activity"), None)
    tables = {n: spark.read.parquet(p) for n, p in paths.items()}
    checks = []
    for name, key in ACTIVITY_IDS.items():
        checks.append(quality.Check(f"{name}_not_empty", name, key, "row_count", 0))
        checks.append(quality.Check(f"{name}_id_not_null", name, key, "null_count", 0))
    report = {r["label"]: r["actual"] for r in quality.judge(checks, quality.measure(tables, quality.measures_of(checks)))}
    problems = [n for n in ACTIVITY_IDS if report[f"{n}_not_empty"] == 0 or report[f"{n}_id_not_null"] != 0]
    if problems:
        raise quality.ChecksFailed([{"label": p, "passed": False} for p in problems])
    rows = [(n, int(report[f"{n}_not_empty"])) for n in ACTIVITY_IDS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def dim_users_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The user-level history, kept up to date. Hits may arrive late or share an instant with
    earlier ones, so each run derives the periods from the whole log and writes them as one
    new snapshot of the users_history_state table; a stopped run leaves the last one."""
    tag = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    state = table_path(spark, "activity", f"users_history_state-{tag}")
    log = Feeds(spark, feeds_dir).play_log.where(F.col("userid").isNotNull())
    return warehouse.write_snapshot(spark, state, activity.dim_users_history(log))


# Profiling and data quality (stated for the player match statistics feed).


def profile_columns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.profile_columns(Feeds(spark, feeds_dir).player_match_stats)


def profile_numeric(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.profile_numeric(Feeds(spark, feeds_dir).player_match_stats)


def profile_numeric_approx(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.profile_numeric(Feeds(spark, feeds_dir).player_match_stats, approximate=True)


def missing_by_column(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.missing_by_column(Feeds(spark, feeds_dir).player_match_stats)


def duplicate_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.duplicate_count(Feeds(spark, feeds_dir).player_match_stats)


def missing_overall(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.missing_overall(Feeds(spark, feeds_dir).player_match_stats)


def missing_patterns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return profiling.missing_patterns(Feeds(spark, feeds_dir).player_match_stats)


def completeness_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-match gate over player statistics; accepted and quarantined rows are
    written apart and the per-batch decision is returned."""
    gate = quality.completeness_gate(Feeds(spark, feeds_dir).player_match_stats, "fixture_id", 50.0)
    load_table(spark, gate.accepted, "player_match_stats_accepted", area="staging")
    load_table(spark, gate.quarantined, "player_match_stats_quarantined", area="staging")
    return gate.summary


def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_not_null(Feeds(spark, feeds_dir).fixtures)


def check_primary_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_primary_key(Feeds(spark, feeds_dir).fixtures, ["fixture_id"])


def check_foreign_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return quality.check_foreign_key(f.player_match_stats, "player_id", f.squad_players, "player_id")


KEYLESS_FEEDS = ("fixtures", "match_events", "player_match_stats", "squad_players", "player_season_stats")
#: Feeds without a declared schema in this library are read as they are.
ALL_FEEDS = (*FEEDS, "squad_responses", "fantasy_history")


def discover_keys(spark: SparkSession, feeds_dir: str, tables: tuple[str, ...] = KEYLESS_FEEDS, most: int = 3) -> DataFrame:
    """Every smallest set of columns that identifies a row, per table."""
    rows = [(name, ",".join(key), len(key)) for name in tables for key in discovery.discover_keys(_any_feed(spark, feeds_dir, name), most)]
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int")


def discover_references(spark: SparkSession, feeds_dir: str, tables: tuple[str, ...] = ALL_FEEDS) -> DataFrame:
    """Which columns of the feeds refer to which feed's first column, and how completely."""
    return discovery.discover_references({name: _any_feed(spark, feeds_dir, name) for name in tables})


def _any_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return Feeds(spark, feeds_dir).table(name) if name in FEEDS else spark.read.parquet(feed_path(spark, feeds_dir, name))


def table_key_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return quality.table_key_counts({name: f.table(name) for name in FEEDS})


def approx_distinct_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return reconciliation.approx_distinct_players(f.player_match_stats, f.fixtures)


# Reference SQL of the profiling and quality jobs above, generated from the declared
# schemas of the tables they are bound to.
_STATS = columns("player_match_stats")
_STATS_COLUMNS = [c for c, _ in _STATS]
_STATS_NUMERIC = [c for c, t in _STATS if is_numeric_type(t)]
PROFILE_COLUMNS_SQL = profiling.profile_columns_sql("player_match_stats", _STATS)
PROFILE_NUMERIC_SQL = profiling.profile_numeric_sql("player_match_stats", _STATS_NUMERIC)
MISSING_BY_COLUMN_SQL = profiling.missing_by_column_sql("player_match_stats", _STATS_COLUMNS)
DUPLICATE_COUNT_SQL = profiling.duplicate_count_sql("player_match_stats")
MISSING_OVERALL_SQL = profiling.missing_overall_sql("player_match_stats", _STATS_COLUMNS)
MISSING_PATTERNS_SQL = profiling.missing_patterns_sql("player_match_stats", _STATS_COLUMNS)
COMPLETENESS_GATE_SQL = quality.completeness_gate_sql("player_match_stats", "fixture_id", _STATS_COLUMNS, 50.0)
CHECK_NOT_NULL_SQL = quality.check_not_null_sql("fixtures", [c for c, _ in columns("fixtures")])
CHECK_PRIMARY_KEY_SQL = quality.check_primary_key_sql("fixtures", "fixture_id")
CHECK_FOREIGN_KEY_SQL = quality.check_foreign_key_sql("player_match_stats", "player_id", "squad_players", "player_id")
TABLE_KEY_COUNTS_SQL = quality.table_key_counts_sql({name: columns(name)[0][0] for name in FEEDS})


# Reconciliation.


def player_statistics_history(spark: SparkSession, feeds_dir: str, period: str = "month") -> DataFrame:
    """How many players each league's statistics cover in every period, and how each measure is
    spread, from daily sketches. A run reads only statistics files that are new since the last one."""
    root = table_path(spark, "sketches", hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12])
    return history.statistics_by_period(history.extend_sketches(spark, Feeds(spark, feeds_dir), root), period)


def standings_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return reconciliation.standings_reconciliation(api.stage_standings(f.api_responses).docs, f.fixtures)


def season_stats_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return reconciliation.season_stats_reconciliation(f.player_season_stats, f.player_match_stats, f.fixtures)


def lineup_appearance_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return reconciliation.lineup_appearance_consistency(
        api.stage_lineup_players(f.api_responses).docs, api.stage_lineup_teams(f.api_responses).docs,
        f.player_match_stats)


# Warehouse runs.


def stage_all(spark: SparkSession, responses: DataFrame) -> dict[str, DataFrame]:
    """Parse every response once (frozen as a table with its rejection reason),
    write the staging tables and one quarantine table (bad documents with their
    reason, and statistics documents that fail the completeness gate), and return the
    written staging tables. The frozen parse is removed once they are written."""
    with frozen_scope(spark):
        classified = freeze(api.classify_all(responses), "staging")
        parsed = {name: build(classified) for name, build in STAGING_BUILDERS.items()}
        builders = {name: (lambda d=d: d.docs) for name, d in parsed.items()}
        paths = warehouse.write_tables(spark, builders, table_path(spark, "staging"), None)
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "response_id", "endpoint", "league_id", "fixture_id", "reason",
            F.lit(None).cast("double").alias("missing_pct"),
        )
        gate = parsed["staging_fixture_stats"].quarantine.where(F.col("reason") == "completeness")
        write_table(rejected.unionByName(gate), table_path(spark, "staging", "quarantine"))
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _refresh(spark: SparkSession, feeds_dir: str, season: Season, checks: list[quality.Check] | None = None):
    f = Feeds(spark, feeds_dir)
    staged = stage_all(spark, f.api_responses)
    listed = f.squad_players.agg(F.count_distinct("player_id")).first()[0]
    return warehouse.refresh_warehouse(spark, build_tables(f, season, staged), table_path(spark, "warehouse"), listed,
                                       season, checks)


def refresh_warehouse(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    """Stage every feed (quarantine written apart), build and write the fourteen
    tables with one load time, run the quality checks on what was written and report
    the sizes of the written tables."""
    return _refresh(spark, feeds_dir, season)[0]


def warehouse_quality_report(
    spark: SparkSession, feeds_dir: str, season: Season = Season(), checks: list[quality.Check] | None = None
) -> DataFrame:
    """Refresh the warehouse from these feeds, run the given checks (or the default ones) on
    the written tables, report every check, then raise if any failed."""
    report = _refresh(spark, feeds_dir, season, checks)[1]
    if not all(r["passed"] for r in report):
        raise quality.ChecksFailed(report)
    return spark.createDataFrame(report, quality.REPORT)


def publish_league_marts(
    spark: SparkSession, feeds_dir: str, season: Season = Season(), leagues: list[int | None] | None = None
) -> DataFrame:
    """Refresh the warehouse, then publish it split by league (all of them, or those given)."""
    refresh_warehouse(spark, feeds_dir, season)
    paths = {name: table_path(spark, "warehouse", name) for name in warehouse.TABLES}
    return marts.publish_league_marts(spark, warehouse.written_tables(spark, paths), table_path(spark, "marts"), leagues)


def upsert_fixtures_latest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Apply the fixtures feed as monthly batches of fetches, newest month first and
    one month twice, as order and replays do not change the target. Each feed folder has
    one target, so a stopped run goes on from the months already merged."""
    f = Feeds(spark, feeds_dir).fixtures
    target = table_path(spark, "upserts", "fixtures_latest-" + hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12])
    months = [r[0] for r in f.select(F.date_format("fetched_at", "yyyy-MM").alias("m")).distinct().orderBy(F.desc("m")).collect()]
    order = months + months[:1]
    out = None
    for m in order:
        out = warehouse.upsert(spark, target, f.where(F.date_format("fetched_at", "yyyy-MM") == m), ["fixture_id"],
                               ["fetched_at"])
    return out


def incremental_daily_refresh(spark: SparkSession, feeds_dir: str, season: Season = Season()) -> DataFrame:
    """One daily run: read the feed files that are new or changed since the last run, replace the
    parts of the fourteen tables that they touch and publish these together. Returns the sizes of
    the tables and the rows taken from each feed."""
    return incremental.incremental_run(spark, Feeds(spark, feeds_dir), incremental_root(spark, feeds_dir), season)


def incremental_root(spark: SparkSession, folder: str) -> str:
    """Where the daily runs over a feed folder keep its warehouse."""
    return table_path(spark, "incremental", hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])


def publish_warehouse(
    spark: SparkSession, feeds: Feeds, root: str, checks: list[quality.Check], season: Season = Season()
) -> versions.Version:
    """Build the fourteen tables from these feeds and publish them below ``root`` as one version,
    unless a check fails; readers (:func:`matchday.plans.incremental.warehouse_tables`) always
    find the last one published."""
    return incremental.publish_warehouse(spark, build_tables(feeds, season, stage_all(spark, feeds.api_responses)), root, checks, season)


# Landing files, text limits and CSV folders.


def landing_json_round_trip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write match events as positional JSON landing files (a folder per fetch date,
    files grouped by match), then read them back by position with the declared
    schema."""
    events = Feeds(spark, feeds_dir).match_events
    path = table_path(spark, "landing", "match_events")
    write_positional_json(events, path, {"fetch_date": F.to_date("fetched_at")}, {"request_key": F.col("fixture_id")})
    return read_positional_json(spark, path, schema("match_events"))


def truncate_long_text(spark: SparkSession, feeds_dir: str, width: int = 256) -> DataFrame:
    cut, report = truncate_text(Feeds(spark, feeds_dir).match_events, width)
    load_table(spark, report, "match_events_cut_report", area="staging")
    return cut


def gameweek_csv_folder_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export the fantasy gameweek feed as one CSV file per round, then read the whole
    folder back with the declared schema and the source file of every row."""
    folder = table_path(spark, "landing", "fantasy_gameweeks_csv")
    folder = write_csv_per_value(Feeds(spark, feeds_dir).fantasy_gameweeks, folder, "round", prefix="gw")
    df = read_csv_folder(spark, folder, schema("fantasy_gameweeks"))
    return df.select("source_file", "id", "name", "round", "kickoff_time", "minutes", "total_points", "element")


# Streams over the feed files of a folder.


def _stream_source(spark: SparkSession, feeds_dir: str, name: str) -> dict:
    """Where a feed's files land: its own folder, or the single file in ``feeds_dir``
    selected by name."""
    path = feed_path(spark, feeds_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return {"source": path, "pattern": None}
    return {"source": feeds_dir, "pattern": path.rsplit("/", 1)[-1]}


def stream_fixtures_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    src = _stream_source(spark, feeds_dir, "fixtures")
    return streams.stream_fixtures_upsert(spark, src["source"], pattern=src["pattern"])


def stream_match_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    src = _stream_source(spark, feeds_dir, "match_events")
    return streams.stream_match_events(spark, src["source"], Feeds(spark, feeds_dir).fixtures, pattern=src["pattern"])


def stream_live_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    src = _stream_source(spark, feeds_dir, "match_events")
    return streams.stream_live_scores(spark, src["source"], Feeds(spark, feeds_dir).fixtures, pattern=src["pattern"])


def stream_play_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    src = _stream_source(spark, feeds_dir, "play_log")
    return streams.stream_play_sessions(spark, src["source"], pattern=src["pattern"])


def stream_event_counts_watermarked(spark: SparkSession, feeds_dir: str) -> DataFrame:
    src = _stream_source(spark, feeds_dir, "match_events")
    return streams.stream_event_counts_watermarked(spark, src["source"], Feeds(spark, feeds_dir).fixtures,
                                                   pattern=src["pattern"])


# Forecasting.


def fantasy_points_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each fantasy player's forecast points for the next match; the held-out error
    of the model and of the five-gameweek-average baseline is written apart."""
    f = Feeds(spark, feeds_dir)
    result = forecast.fantasy_points_forecast(f.fantasy_gameweeks, f.player_id_map, f.player_match_stats, f.fixtures)
    load_table(spark, result.holdout, "fantasy_forecast_holdout", area="models")
    return load_table(spark, result.forecasts, "fantasy_forecast", area="models")
