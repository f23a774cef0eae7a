"""Season statistics delivered as JSON files, one per requested team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchday.operators.relational import conform, flatten_structs, tag_request_key
from matchday.schemas import schema
from matchday.sources.tables import load_table, read_named_json

#: The provider keeps the measures of one kind in an object of this name.
GROUPS = ("games", "substitutes", "shots", "goals", "passes", "tackles", "duels", "dribbles", "fouls", "cards", "penalty")


def nested(flat: StructType, groups: tuple[str, ...] = GROUPS) -> StructType:
    """The schema with ``<group>_<field>`` columns moved into a struct named ``<group>``."""
    fields: dict[str, StructType] = {}
    out = []
    for f in flat.fields:
        group, _, rest = f.name.partition("_")
        if group not in groups:
            out.append(f)
            continue
        if group not in fields:
            fields[group] = StructType()
            out.append(StructField(group, fields[group]))
        fields[group].add(rest, f.dataType)
    return StructType(out)


def stage_player_season_files(spark: SparkSession, path_template: str, **params) -> DataFrame:
    """Load every ``<team id>.json`` (an object a line) of the folder into the staging table of
    season statistics, replacing it.

    Fields go to columns by name in any order, ``team_id`` is the team that was asked for, not
    the one in the object, and the table always has exactly the declared columns and types."""
    declared = schema("player_season_stats")
    raw = read_named_json(spark, path_template, nested(declared), **params)
    requested = F.regexp_extract(F.col("_metadata.file_name"), r"(-?[0-9]+)\.json$", 1).try_cast("bigint")
    rows = flatten_structs(raw.withColumn("_requested", requested))
    return load_table(spark, conform(tag_request_key(rows, "team_id", F.col("_requested")), declared),
                      "staging_player_season_stats", area="staging")
