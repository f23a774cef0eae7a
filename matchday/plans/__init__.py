"""Jobs: pure functions from feed DataFrames to result DataFrames.

``matchday.jobs`` binds each of them to a folder of feed tables.
"""
