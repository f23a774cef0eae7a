"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (any DataFrame with an id and a
text column); :mod:`matchday.llm.queries` binds them to a folder of tables.
"""
