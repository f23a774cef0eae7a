"""Normalised player-name keys used to propose matches between providers.

No accent folding is done: names are compared as the providers spell them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _letters_without_dots(name: Column) -> Column:
    return F.translate(F.lower(name), ". ", "")


def _initial_and_surname(words: Column) -> Column:
    surname = F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), "_")
    return F.lower(F.concat(F.left(words[0], F.lit(1)), surname))


def _person_key(name: Column, full_name: Column) -> Column:
    abbreviated = F.contains(name, F.lit("."))
    words = F.split(F.trim(name), " ")
    return (
        F.when(abbreviated, _letters_without_dots(name))
        .when(F.contains(full_name, F.lit(" ")), _initial_and_surname(words))
        .otherwise(F.lower(F.trim(name)))
    )


def lineup_name_key(c) -> Column:
    """Key of a lineup name: with a dot, drop dots and spaces ('A. Reyes' -> 'areyes');
    else with a space, initial plus the remaining words joined by '_'
    ('Ana De Luz' -> 'ade_luz'); else the lower-cased name. The space test is on the
    name as written, so a trailing space counts."""
    name = _col(c)
    return _person_key(name, name)


def ratings_name_key(c) -> Column:
    """As :func:`lineup_name_key`, but the space test is on the trimmed name, so
    'Nilo ' gives 'nilo'."""
    name = _col(c)
    return _person_key(name, F.trim(name))


def fantasy_name_key(c) -> Column:
    """Key of a fantasy name 'First_Last_<id>': first character plus the second
    underscore segment, lower-cased, inner spaces kept ('Ana_De Luz_7' -> 'ade luz').
    A name of one segment counts as its own second one."""
    segments = F.split(_col(c), "_")
    last = F.coalesce(F.get(segments, F.lit(1)), segments[0])
    return F.trim(F.lower(F.concat(F.left(segments[0], F.lit(1)), last)))


def initial_surname_key(first, last) -> Column:
    """First initial plus surname, lower-cased and trimmed; inner spaces stay; null
    if either part is null."""
    return F.trim(F.lower(F.concat(F.substring(_col(first), 1, 1), _col(last))))
