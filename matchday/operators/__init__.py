"""Relational building blocks shared by the jobs."""

from matchday.operators.relational import (
    conform,
    distinct_rows,
    fill_null_text,
    flatten_structs,
    latest_per_key,
    literal_table,
    sql_transform,
    tag_request_key,
    tagged_union,
    truncate_text,
)
from matchday.operators.keys import with_surrogate_key

__all__ = [
    "conform", "distinct_rows", "fill_null_text", "flatten_structs", "latest_per_key", "literal_table",
    "sql_transform", "tag_request_key", "tagged_union", "truncate_text",
    "with_surrogate_key",
]
