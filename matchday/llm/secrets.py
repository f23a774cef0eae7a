"""Secret scanning with Spark SQL expressions: known shapes of credentials, and strings that
look random.

Known shapes are found by patterns. Java regular expressions give matches but no positions, so
the text is also split by the pattern, and positions are sums of the lengths in between. Any
other long string of letters, digits and ``+/_=-`` is a candidate: a window slides over it
and its Shannon entropy is kept up to date from the count of the character that enters and
the one that leaves. It is reported if the entropy of some window reaches the limit of its
character class. Parts that the allow-list names are cut out first.

Spans count code points, ends exclusive. Defined cases: a null or empty text has no spans;
matches of one kind don't overlap, spans of different kinds may; the text is read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and the least length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Shorter matches fail in any case, and are in nearly every word.
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class and the entropy in bits at which a window of it looks random.
CLASSES = ((r"^[0-9]+$", 9.0), (r"^[0-9a-fA-F-]+$", 3.4), (r"^([a-z]+|[A-Z]+)$", 3.75), (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.9), (r"^(?=.*[a-z])(?=.*[A-Z]).*[A-Z].*[A-Z].*[A-Z]", 4.1))
#: Parts that are random by design but no secrets: UUIDs, and runs of the alphabet.
ALLOWED = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|abcdefghij|0123456789|example|placeholder"

_SPAN = "array<struct<start: int, rank: int, stop: int, kind: string>>"


def _placed(text: Column, pattern: str) -> Column:
    """Start and text of every match."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    step = lambda s, x: F.struct(
        (s["at"] + F.length(x["between"]) + F.length(x["found"])).alias("at"),
        F.concat(s["done"], F.array(F.struct((s["at"] + F.length(x["between"])).alias("start"), x["found"].alias("found")))).alias("done"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, found: string>>").alias("done"))
    # A one-row transform names the two arrays, so that each pattern runs once over the text.
    each = F.transform(F.array(found), lambda both: F.aggregate(
        F.zip_with(both["found"], F.slice(both["between"], 1, F.size(both["found"])), lambda f, b: F.struct(f.alias("found"), b.alias("between"))),
        start, step, lambda s: s["done"],
    ))
    return F.when(text.rlike(pattern), each[0]).otherwise(F.array().cast("array<struct<start: int, found: string>>"))


def _at_least(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda x: F.length(F.regexp_extract(x["found"], pattern, group)) >= least


def _spans(matches: Column, kind: str, rank: int) -> Column:
    return F.transform(matches, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), (x["start"] + F.length(x["found"])).alias("stop"), F.lit(kind).alias("kind")
    )).cast(_SPAN)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any ``window`` (below 128) neighbouring
    characters of an ASCII string.

    The counts of the characters in the window are carried along as a string: its character at
    a code's place has the count as its own code. Each step changes two of them."""
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda counts, code: F.ascii(F.substring(counts, code + 1, F.lit(1)))
    set_to = lambda counts, code, n: F.overlay(counts, F.char(n), code + 1, F.lit(1))

    def slide(state: Column, step: Column) -> Column:
        def leave(state: Column) -> Column:
            n = count(state["counts"], step["last"])
            return F.struct(set_to(state["counts"], step["last"], n - 1).alias("counts"), (state["total"] + weight(n - 1) - weight(n)).alias("total"), state["top"].alias("top"))

        def enter(state: Column) -> Column:
            n = count(state["counts"], step["next"])
            total = state["total"] + weight(n + 1) - weight(n)
            bits = F.when(step["full"], F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
            return F.struct(set_to(state["counts"], step["next"], n + 1).alias("counts"), total.alias("total"), F.greatest(state["top"], bits).alias("top"))

        # One-element arrays name a state, so that it is worked out once.
        left = F.when(step["last"].isNull(), state).otherwise(leave(state))
        return F.transform(F.array(left), enter)[0]

    codes = F.transform(F.split(string, ""), lambda x: F.ascii(x))
    steps = F.transform(F.array(codes), lambda own: F.zip_with(
        own, F.slice(F.concat(F.array_repeat(F.lit(None).cast("int"), window), own), F.lit(1), F.size(own)),
        lambda entering, leaving: F.struct(entering.alias("next"), leaving.alias("last")),
    ))[0]
    steps = F.transform(steps, lambda x, k: F.struct(x["next"].alias("next"), x["last"].alias("last"), (k >= window - 1).alias("full")))
    start = F.struct(F.lit("\0" * 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("top"))
    return F.aggregate(steps, start, slide, lambda s: s["top"])


def _random(string: Column) -> Column:
    """Whether any part of a candidate that the allow-list leaves looks random."""

    def looks_random(part: Column) -> Column:
        limit = F.when(F.length(part) < WINDOW, F.lit(99.0))
        for pattern, bits in CLASSES:
            limit = limit.when(part.rlike(pattern), F.lit(bits))
        limit = limit.otherwise(F.lit(99.0))
        return F.when(limit < 9, window_entropy(part) >= limit).otherwise(False)

    return F.exists(F.split(string, ALLOWED, -1), looks_random)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``base`` (spans of known shapes) and ``spans`` (these and
    strings that look random), both as ``start``, ``rank``, ``stop``, ``kind`` in order."""
    texts = documents.select(documents[id_column].alias("doc_id"), F.coalesce(documents[text_column], F.lit("")).alias("text"))
    base = []
    for rank, (kind, pattern, group, least) in enumerate(KNOWN):
        base.append(_spans(F.filter(_placed(F.col("text"), pattern), _at_least(pattern, group, least)), kind, rank))
    random = _spans(F.filter(_placed(F.col("text"), CANDIDATE), lambda x: _random(x["found"])), "entropy", len(KNOWN))
    found = texts.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), random.alias("random"))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", "random")).alias("spans"))


def joined(spans: Column) -> Column:
    """``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
