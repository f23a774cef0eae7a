"""Keys, latest rows, profiles and quality checks on small tables built here
(including odd rows: nulls, repeats, empty input)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from matchday.operators import latest_per_key, with_surrogate_key
from matchday.operators import profiling, quality
from matchday.operators.relational import fill_null_text, left_join_sparse, truncate_text


def test_surrogate_key_is_dense_and_ordered_whatever_the_partitioning(spark):
    rows = [(i % 7 if i % 11 else None, f"v{i % 5}") for i in range(500)]
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "k int, v string").repartition(parts)
        keyed = with_surrogate_key(df, "id", ["k"]).collect()
        ids = sorted(r["id"] for r in keyed)
        assert ids == list(range(1, 501))
        ordered = sorted(keyed, key=lambda r: r["id"])
        keys = [(-1 if r["k"] is None else r["k"], r["v"]) for r in ordered]
        assert keys == sorted(keys)


def test_surrogate_key_on_empty_table(spark):
    df = spark.createDataFrame([], "k int, v string")
    assert with_surrogate_key(df, "id", ["k"]).count() == 0


def test_latest_per_key_keeps_one_latest_row(spark):
    rows = [(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, "only"), (None, 1, "nullkey")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted((r.k or 0, r.t, r.v) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == [(0, 1, "nullkey"), (1, 20, "new"), (2, 5, "only")]


def test_fill_null_text_only_touches_strings(spark):
    df = spark.createDataFrame([(None, None, None)], "s string, i int, b boolean")
    assert tuple(fill_null_text(df).first()) == ("NULL", None, None)
    assert tuple(fill_null_text(df, None).first()) == (None, None, None)


def test_rows_that_lack_the_key_of_a_join_are_spread_over_its_tasks(spark):
    left = spark.range(1000).select("id", F.when(F.col("id") < 10, F.col("id").cast("int")).alias("a"), F.when(F.col("id") < 20, "x").alias("b"))
    right = spark.createDataFrame([(3, "x", "found"), (4, "y", "other"), (None, "x", "no key")], "a bigint, b string, c string").hint("merge")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = left_join_sparse(left, right, ["a", "b"], ["id"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(r.id for r in got) == list(range(1000))
    assert [(r.id, r.c) for r in got if r.c] == [(3, "found")]
    tasks = [r.task for r in got if r.a is None]
    assert max(tasks.count(t) for t in set(tasks)) < 300


def test_truncate_counts_code_points_and_is_idempotent(spark):
    df = spark.createDataFrame([("ééééé", 1), ("ab", 2), (None, 3)], "t string, n int")
    cut, report = truncate_text(df, 3)
    assert [r.t for r in cut.orderBy("n").collect()] == ["ééé", "ab", None]
    assert {r.column_name: r.values_cut for r in report.collect()} == {"t": 1}
    twice, _ = truncate_text(cut, 3)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, cut.collect()), key=str)


def test_duplicate_count_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert tuple(profiling.duplicate_count(df).first()) == (4, 2, 2)


def test_missing_overall_rounding_and_empty(spark):
    df = spark.createDataFrame([(1, None, None), (None, 2, 3), (4, 5, 6)], "a int, b int, c int")
    row = profiling.missing_overall(df).first()
    assert (row.cells, row.missing) == (9, 3)
    assert row.missing_pct == pytest.approx(33.3)
    empty = spark.createDataFrame([], "a int")
    assert profiling.missing_overall(empty).first().missing_pct is None


def test_missing_counts_nan_for_floating_columns(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, None)], "d double, s string")
    got = {r.column_name: r.missing_pct for r in profiling.missing_by_column(df).collect()}
    assert got == {"d": 50.0, "s": 50.0}
    pats = {r.pattern: (r.row_count, r.null_columns) for r in profiling.missing_patterns(df).collect()}
    assert pats == {"10": (1, 1), "01": (1, 1)}


def test_profile_numeric_interpolates_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]], "x int")
    r = profiling.profile_numeric(df).first()
    assert (r.n, r.min, r.p25, r.p50, r.p75, r.max) == (4, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert r.stddev == pytest.approx(math.sqrt(5 / 3))


def test_profile_numeric_approx_returns_present_values_within_rank(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(v,) for v in values], "x int")
    r = profiling.profile_numeric(df, approximate=True).first()
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert v in values and abs(values.index(v) - q * 1000) <= 10


def test_profile_columns_types(spark):
    df = spark.createDataFrame([(1, "a", True, dt.datetime(2024, 1, 1))], "a bigint, b string, c boolean, d timestamp")
    got = [(r.column_name, r.ordinal, r.data_type, r.non_null) for r in profiling.profile_columns(df).collect()]
    assert got == [("a", 1, "bigint", 1), ("b", 2, "string", 1), ("c", 3, "boolean", 1), ("d", 4, "timestamp", 1)]


def test_completeness_gate_limit_is_inclusive(spark):
    # Batch 1: 5 of 10 cells missing (accepted); batch 2: 6 of 10 (quarantined).
    rows = [(1, None, None, None, None), (1, 1, 1, 1, None), (2, None, None, None, None), (2, None, None, 1, 1)]
    df = spark.createDataFrame(rows, "k int, a int, b int, c int, d int")
    gate = quality.completeness_gate(df, "k", 50.0)
    got = {r.k: (r.rows, r.missing_pct, r.accepted) for r in gate.summary.collect()}
    assert got == {1: (2, 50.0, True), 2: (2, 60.0, False)}
    assert gate.accepted.count() == 2 and gate.quarantined.count() == 2


def test_key_and_reference_audits(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "p bigint")
    parent = spark.createDataFrame([(1,), (2,)], "p bigint")
    assert [tuple(r) for r in quality.check_foreign_key(child, "p", parent, "p").collect()] == [(9, 1)]
    pk = {(r.p, r.row_count) for r in quality.check_primary_key(child, ["p"]).collect()}
    assert pk == {(2, 2), (None, 1)}
    nn = {r.column_name: r.null_count for r in quality.check_not_null(child).collect()}
    assert nn == {"p": 1}


def test_check_runner_reports_all_then_fails(spark):
    t = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    checks = [quality.Check("unique", "t", "k", "row_count", "distinct_count"),
              quality.Check("no_nulls", "t", "k", "null_count", 0),
              quality.Check("rows", "t", "k", "row_count", 3)]
    with pytest.raises(quality.ChecksFailed) as err:
        quality.run_checks(spark, {"t": t}, checks)
    report = {r["label"]: r["passed"] for r in err.value.report}
    assert report == {"unique": False, "no_nulls": False, "rows": True}


def test_sequence_within_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from matchday.operators.keys import sequence_within_groups

    # One hot group with most rows, a few small ones, a null ordering value.
    rows = [(0, i * 3601, i) for i in range(400)] + [(g, i * 7200, i) for g in (1, 2) for i in range(7)]
    rows.append((3, None, 99))
    df = spark.createDataFrame(rows, "g int, ts bigint, id int")
    got = sequence_within_groups(df, "seq", ["g"], ["ts", "id"], F.floor(F.coalesce("ts", F.lit(-1)) / 86400))
    expected = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("ts", "id")).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.select(*got.columns).collect()), key=repr)


def test_flatten_structs_keeps_lists_whole(spark):
    from matchday.operators import flatten_structs

    df = spark.createDataFrame(
        [((1, (2, "x")), [1, 2], "k")], "a struct<b:int, c:struct<d:int, e:string>>, l array<int>, s string"
    )
    flat = flatten_structs(df)
    assert flat.columns == ["a_b", "a_c_d", "a_c_e", "l", "s"]
    assert tuple(flat.first()) == (1, 2, "x", [1, 2], "k")


def test_sql_transform_literal_table_and_tagging(spark):
    from matchday.operators import literal_table, sql_transform, tag_request_key

    one = literal_table(spark, league_id=2, league_name="League")
    assert [tuple(r) for r in one.collect()] == [(2, "League")]
    df = spark.createDataFrame([(1, 9), (2, 9)], "x int, team_id int")
    tagged = tag_request_key(df, "team_id", 33)
    out = sql_transform(spark, "SELECT sum(x) AS s, max(team_id) AS t FROM {t}", t=tagged)
    assert tuple(out.first()) == (3, 33)


def test_read_named_json_fills_the_path_template(spark, tmp_path):
    from matchday.sources.tables import read_named_json

    folder = tmp_path / "2023-24" / "teams"
    folder.mkdir(parents=True)
    (folder / "part.json").write_text('{"team_id": 1, "name": "A"}\n{"name": "B", "extra": 3}\n')
    df = read_named_json(spark, str(tmp_path) + "/{season}/{endpoint}/*.json", "team_id bigint, name string",
                         season="2023-24", endpoint="teams")
    assert sorted(map(tuple, df.collect()), key=repr) == [(1, "A"), (None, "B")]


def test_exact_quantiles_match_interpolated_positions(spark):
    from matchday.operators.quantiles import exact_quantiles

    # A hot group with many repeated values, small groups, a single-value group, nulls.
    rows = [("a", v % 37) for v in range(2000)] + [("b", v) for v in (5, 1, 9, 9)] + [("c", 7), ("c", None)]
    rows += [("d", None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = {(r.g, r.q): r.quantile for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for q in (0.25, 0.5, 0.75):
            pos = q * (len(vals) - 1)
            lo, hi = vals[math.floor(pos)], vals[math.ceil(pos)]
            expected = lo + (pos - math.floor(pos)) * (hi - lo)
            assert got[(g, q)] == pytest.approx(expected), (g, q)
    assert not any(k[0] == "d" for k in got)


def test_connected_components_on_a_long_chain_and_a_star(spark):
    from matchday.operators.graph import connected_components

    # A 300-node chain in shuffled order, a star around one hub and an isolated node.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(299)]
    star = [("hub", f"s{i:03d}") for i in range(50)]
    edges = spark.createDataFrame(chain[::2] + star + chain[1::2], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for e in chain + star for n in e] + [("alone",)], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges, max_rounds=30).collect()}
    assert {got[f"c{i:03d}"] for i in range(300)} == {"c000"}
    assert {got[f"s{i:03d}"] for i in range(50)} | {got["hub"]} == {"hub"}
    assert got["alone"] == "alone"


def test_missing_share_is_rounded_once(spark):
    from pyspark.sql import functions as F

    from matchday.operators.profiling import share_in_percent

    rows = [(904, 1053), (1, 2000), (1, 3), (0, 7), (0, 0)]
    got = spark.createDataFrame(rows, "part long, whole long").select(share_in_percent(F.col("part"), F.col("whole"))).collect()
    assert [r[0] for r in got] == [85.8, 0.1, 33.3, 0.0, None]
