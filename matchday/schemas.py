"""Declared schemas of the feed tables and of the parsed API payloads.

Schemas are written as Spark DDL so that reads, positional loads and conformance all
share one source of truth.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import StructType, _parse_datatype_string

FEEDS: dict[str, str] = {
    "fixtures": (
        "fixture_id bigint, league_id bigint, league_name string, league_country string, league_logo string, "
        "league_flag string, event_date string, event_timestamp bigint, firstHalfStart bigint, "
        "secondHalfStart bigint, round string, status string, statusShort string, elapsed int, venue string, "
        "referee string, homeTeam_team_id bigint, homeTeam_team_name string, homeTeam_logo string, "
        "awayTeam_team_id bigint, awayTeam_team_name string, awayTeam_logo string, goalsHomeTeam int, "
        "goalsAwayTeam int, score_halftime string, score_fulltime string, score_extratime string, "
        "score_penalty string, fetched_at timestamp"
    ),
    "match_events": (
        "fixture_id bigint, team_id bigint, teamName string, player_id bigint, player string, assist_id bigint, "
        "assist string, type string, detail string, elapsed int, elapsed_plus int, comments string, "
        "fetched_at timestamp"
    ),
    "player_match_stats": (
        "fixture_id bigint, player_id bigint, team_id bigint, event_id bigint, updateAt bigint, "
        "player_name string, team_name string, number int, position string, rating string, "
        "minutes_played int, captain boolean, substitute boolean, offsides int, shots_total int, shots_on int, "
        "goals_total int, goals_conceded int, goals_assists int, passes_total int, passes_key int, "
        "passes_accuracy int, tackles_total int, tackles_blocks int, tackles_interceptions int, "
        "duels_total int, duels_won int, dribbles_attempts int, dribbles_success int, dribbles_past int, "
        "fous_drawn int, fouls_committed int, cards_yellow int, cards_red int, penalty_won int, "
        "penalty_committed int, penalty_success int, penalty_missed int, penalty_saved int"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, league_id bigint, fixture_id bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "squad_players": (
        "player_id bigint, team_id bigint, player_name string, firstname string, lastname string, "
        "number string, age int, birth_date string, birth_place string, birth_country string, "
        "nationality string, position string, height string, weight string"
    ),
    "player_season_stats": (
        "player_id bigint, team_id bigint, team_name string, league string, season string, "
        "player_name string, firstname string, lastname string, age int, birth_date string, "
        "birth_place string, birth_country string, nationality string, height string, weight string, "
        "position string, number string, injured string, rating decimal(18,6), captain int, "
        "games_appearances int, games_lineups int, games_minutes_played int, substitutes_in int, "
        "substitutes_out int, substitutes_bench int, shots_total int, shots_on int, goals_total int, "
        "goals_conceded int, goals_assists int, passes_total int, passes_key int, passes_accuracy int, "
        "tackles_total int, tackles_blocks int, tackles_interceptions int, duels_total int, duels_won int, "
        "dribbles_attempts int, dribbles_success int, fouls_drawn int, fouls_committed int, "
        "cards_yellow int, cards_yellowred int, cards_red int, penalty_won int, penalty_committed int, "
        "penalty_success int, penalty_missed int, penalty_saved int"
    ),
    "fantasy_season": (
        "player_id bigint, first_name string, second_name string, goals_scored decimal(18,6), "
        "assists decimal(18,6), total_points decimal(18,6), minutes bigint, goals_conceded decimal(18,6), "
        "creativity decimal(18,6), influence decimal(18,6), threat decimal(18,6), bonus decimal(18,6), "
        "bps decimal(18,6), ict_index decimal(18,6), clean_sheets decimal(18,6), red_cards decimal(18,6), "
        "yellow_cards decimal(18,6), selected_by_percent decimal(18,6), now_cost decimal(18,6)"
    ),
    "player_id_map": "player_original_id bigint, fifa_id bigint, fantasy_id bigint",
    "song_catalog": (
        "song_id string, title string, artist_id string, artist_name string, artist_location string, "
        "year int, duration decimal(18,6), artist_latitude double, artist_longitude double"
    ),
    "play_log": (
        "ts bigint, userid bigint, sessionid bigint, page string, level string, firstname string, "
        "lastname string, gender string, location string, useragent string, song string, artist string, "
        "length decimal(18,6)"
    ),
}

# Ratings export: 26 position ratings ('base+bonus' text) and 34 skill ratings.
RATING_POSITIONS = (
    "LS ST RS LW LF CF RF RW LAM CAM RAM LM LCM CM RCM RM LWB LDM CDM RDM RWB LB LCB CB RCB RB"
).split()
RATING_SKILLS = (
    "Crossing Finishing HeadingAccuracy ShortPassing Volleys Dribbling Curve FKAccuracy LongPassing "
    "BallControl Acceleration SprintSpeed Agility Reactions Balance ShotPower Jumping Stamina Strength "
    "LongShots Aggression Interceptions Positioning Vision Penalties Composure Marking StandingTackle "
    "SlidingTackle GKDiving GKHandling GKKicking GKPositioning GKReflexes"
).split()
_RATING_HEAD = (
    "Player_id bigint, row_number bigint, Name string, Age int, Photo string, Nationality string, "
    "Flag string, Overall int, Potential int, Club string, Club_logo string, Value string, Wage string, "
    "Special string, Preferred_Foot string, Internation_Reputation string, Weak_Foot string, "
    "Skill_Moves string, Work_Rate string, Body_Type string, Real_Face string, Position string, "
    "Jersey_Number string, Joined_Club string, Loaned_From_Club string, Contract_Valid_Until string, "
    "Height string, Weight string"
)
FEEDS["game_ratings"] = ", ".join(
    [_RATING_HEAD, *[f"{c} string" for c in RATING_POSITIONS + RATING_SKILLS], "Release_Clause string"]
)

# Fantasy gameweek export: everything is text except the row id and `selected`.
FANTASY_TEXT_COLUMNS = (
    "assists attempted_passes big_chances_created big_chances_missed bonus bps clean_sheets "
    "clearances_blocks_interceptions completed_passes creativity dribbles ea_index element "
    "errors_leading_to_goal errors_leading_to_goal_attempt fixture fouls goals_conceded goals_scored "
    "ict_index influence key_passes kickoff_time kickoff_time_formatted loaned_in loaned_out minutes "
    "offside open_play_crosses opponent_team own_goals penalties_conceded penalties_missed "
    "penalties_saved recoveries red_cards round saves"
).split()
FANTASY_TEXT_COLUMNS_2 = (
    "tackled tackles target_missed team_a_score team_h_score threat total_points transfers_balance "
    "transfers_in transfers_out value was_home winning_goals yellow_cards"
).split()
FEEDS["fantasy_gameweeks"] = ", ".join(
    ["id bigint", "name string", *[f"{c} string" for c in FANTASY_TEXT_COLUMNS], "selected bigint",
     *[f"{c} string" for c in FANTASY_TEXT_COLUMNS_2]]
)

# The 16 match statistics of a statistics document, in document order, and the
# column stem each one fills (spaces become underscores, 'Passes %' is spelled out).
MATCH_STATISTICS = [
    "Shots on goal", "Shots off goal", "Total Shots", "Blocked Shots", "Shots insidebox",
    "Shots outsidebox", "Fouls", "Corner Kicks", "Offsides", "Ball Possession", "Yellow Cards",
    "Red Cards", "Goalkeeper Saves", "Total Passes", "Passes accurate", "Passes %",
]
TEXT_STATISTICS = {"Ball Possession", "Passes %"}


def statistic_stem(name: str) -> str:
    return "Passes_Percent" if name == "Passes %" else name.replace(" ", "_")


def columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a feed in declared order, without a Spark session; the
    type is Spark's SQL type name as written in the declaration."""
    parts = re.split(r",\s*(?![^()]*\))", FEEDS[name])
    return [tuple(p.strip().split(" ", 1)) for p in parts]


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def is_numeric_type(type_name: str) -> bool:
    return type_name in NUMERIC_TYPES or type_name.startswith("decimal")


def schema(name: str) -> StructType:
    """The declared StructType of a feed table."""
    parsed = _parse_datatype_string(FEEDS[name])
    assert isinstance(parsed, StructType)
    return parsed


def ddl_to_schema(ddl: str) -> StructType:
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


@dataclass(frozen=True)
class Season:
    """Run parameters that the jobs would otherwise hard-code."""

    label: str = "2023-24"
    gameweek: int = 38
    competition: str = "Premier League"
    # The load time stamped on every written row; fixed by default so that reruns
    # give identical tables. A scheduled refresh passes the run time.
    load_time: str = "2024-06-01 00:00:00"
    null_token: str | None = "NULL"
