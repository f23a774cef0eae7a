"""Column expressions: time conversion, lenient casts, match rules and name keys."""

from matchday.functions.columns import (
    EPOCH_NTZ,
    base_rating,
    date_parts,
    epoch_ms_to_timestamp,
    epoch_to_date,
    epoch_to_timestamp,
    event_clock,
    hash_key,
    iso_to_timestamp,
    lenient_bigint,
    lenient_decimal,
    lenient_int,
    local_clock,
    match_outcome,
    null_if_sentinel,
    suffix_id,
    year_to_date,
)
from matchday.functions.names import (
    fantasy_name_key,
    initial_surname_key,
    lineup_name_key,
    ratings_name_key,
)

__all__ = [
    "EPOCH_NTZ", "base_rating", "date_parts", "epoch_ms_to_timestamp",
    "epoch_to_date", "epoch_to_timestamp", "event_clock", "hash_key", "iso_to_timestamp",
    "lenient_bigint", "lenient_decimal", "lenient_int", "local_clock", "match_outcome",
    "null_if_sentinel", "suffix_id", "year_to_date",
    "fantasy_name_key", "initial_surname_key", "lineup_name_key", "ratings_name_key",
]
