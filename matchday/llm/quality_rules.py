"""Quality rules as a short-circuit cascade of Spark SQL expressions.

A document is kept if it passes the base rules and then every rule of the cascade. As a
document that fails one rule needs no other, rules run in the order of rejections per cost,
both measured on a sample before the main pass. The order changes the time, not the verdict.

Everything is built-in column functions. Defined cases: a null or empty text has no words and
fails the base rules; words are separated by spaces and \\t \\n \\v \\f \\r; a very long text is
read whole.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import freeze

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: A text fails if the SQL expression holds. ``n_words``, ``word_chars``, ``n_symbols`` and
#: ``n_dup_lines`` are known by then.
RULES = {
    "word_length": "word_chars not between 2 * n_words and 15 * n_words",
    "symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * size(split(text, '\\n'))",
    "few_letters": r"length(regexp_replace(text, r'[^\p{L}]+', '')) < 0.5 * word_chars",
    "few_distinct_words": "size(array_distinct(words)) < 0.03 * least(n_words, 2000)",
    "cut_lines": r"size(filter(split(text, '\n'), x -> x rlike r'(\.\.\.|…)\s*$')) > 0.5 * size(split(text, '\n'))",
}
SAMPLE = 1000


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``text`` (null: empty) and its ``words``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    kept = documents.drop(*({"words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"} - {text_column}))
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = kept.withColumn("text", text).withColumn("words", F.filter(F.split("text", f"[{SPACES}]+"), lambda x: x != ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    counted = split.withColumns({
        "n_words": F.size("words").cast("bigint"),
        "word_chars": F.length(F.translate("text", SPACES, "")).cast("bigint"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint"),
        "_lines": lines,
        # Bits that hold any place in the text.
        "_bits": F.length(F.bin(F.size("words"))),
    }).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")).drop("_lines")
    # Hash and place of each window of three words are one number, so that sorting makes equal
    # windows neighbours; the places of those with an equal neighbour are then in order again.
    windows = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> shiftleft(xxhash64(w, words[i + 1], words[i + 2]), _bits) | i)"
    twins = """filter(_windows, (x, i) -> shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_windows, i - 1), _bits)
        or shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_windows, i + 1), _bits))"""
    places = f"sort_array(transform({twins}, x -> x & (shiftleft(1L, _bits) - 1)))"
    covered = "aggregate(_places, named_struct('n', 0L, 'end', 0L), (s, x) -> named_struct('n', s.n + 3 - greatest(s.end - x, 0L), 'end', x + 3), s -> s.n)"
    counted = (
        counted.withColumn("_windows", F.expr(f"sort_array({windows})")).withColumn("_places", F.expr(places))
        .withColumn("n_repeat_words", F.expr(covered))
    )
    # As output of a generator, the counts aren't worked out again by a later filter on them.
    names = ["words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(*[x for x in split.columns if x != "words"], F.stack(F.lit(1), *names).alias(*names))


def cascade_order(documents: DataFrame, rules: Mapping[str, str], sample: int = SAMPLE) -> list[str]:
    """Rule names by rejections per second on those of ``sample`` documents that pass the base
    rules, best first."""
    some = freeze(documents.limit(sample), "quality").where("not base_failed")
    rate = {}
    for name, fails in rules.items():
        began = time.perf_counter()
        rejected = some.agg(F.count_if(F.expr(fails))).first()[0]
        rate[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda x: (-rate[x], x))


def judge(documents: DataFrame, text_column: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """The documents with their counts, ``base_failed`` (under 50 words, or over half of them in
    repeated windows of three words) and ``kept``."""
    counted = measured(documents, text_column)
    counted = counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    verdict = F.when(F.col("base_failed"), False)
    for name in cascade_order(counted, rules) if rules else ():
        verdict = verdict.when(F.expr(rules[name]), False)
    return counted.withColumn("kept", verdict.otherwise(True)).drop("words")
