"""matchday: a PySpark engine that turns raw football-season feeds into a checked
dimensional model (teams, players, matches, lineups, events) plus season analytics,
cross-provider identity resolution, profiling and data-quality checks.

Every job is a function from DataFrames to a DataFrame; reading and writing stay at
the edges (``matchday.sources``) and ``matchday.jobs`` binds jobs to a folder of
feed tables.
"""

__version__ = "0.1.0"
