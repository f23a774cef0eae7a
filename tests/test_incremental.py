import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from matchday import jobs
from matchday.operators.quality import Check, ChecksFailed
from matchday.plans import incremental
from matchday.plans.incremental import incremental_run, warehouse_tables
from matchday.plans.warehouse import TABLES
from matchday.session import table_path
from matchday.sources import versions
from matchday.sources.feeds import Feeds

SPAN = 40


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark, sf001):
    """A warehouse brought up to date twice: first without the newest matches, then with them."""
    landing, root = tempfile.mkdtemp(prefix="feeds-landing-"), tempfile.mkdtemp(prefix="incremental-")
    last = pc.max(pq.read_table(os.path.join(sf001, "fixtures.parquet"))["fixture_id"]).as_py() - 5
    later = []
    for name in os.listdir(sf001):
        table = pq.read_table(os.path.join(sf001, name))
        if name.removesuffix(".parquet") not in incremental.INCREMENTAL_FEEDS:
            pq.write_table(table, os.path.join(landing, name))
            continue
        os.mkdir(os.path.join(landing, name))
        new = pc.fill_null(pc.greater(table["fixture_id"], last), False)
        pq.write_table(table.filter(pc.invert(new)), os.path.join(landing, name, "part-0.parquet"))
        later.append((table.filter(new), os.path.join(landing, name, "part-1.parquet")))
    incremental_run(spark, Feeds(spark, landing), root, span=SPAN)
    before = versions.last_version(spark, root)
    for table, path in later:
        pq.write_table(table, path)
    # Whoever reads an old file now finds that it isn't Parquet.
    kept = {}
    for _, path in later:
        old = path.replace("part-1", "part-0")
        with open(old, "rb") as f:
            kept[old] = f.read(), os.stat(old)
        with open(old, "r+b") as f:
            f.write(b"no"), f.seek(-2, 2), f.write(b"no")
        os.utime(old, ns=(kept[old][1].st_atime_ns, kept[old][1].st_mtime_ns))
    report = incremental_run(spark, Feeds(spark, landing), root, span=SPAN).collect()
    for old, (content, stat) in kept.items():
        with open(old, "wb") as f:
            f.write(content)
        os.utime(old, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    return landing, root, before, report, {os.path.basename(os.path.dirname(p)).removesuffix(".parquet"): len(t) for t, p in later}


def test_only_new_files_are_read_and_touched_parts_replaced(spark, landed):
    _, root, before, report, later = landed
    assert {r.table_name: r.row_count for r in report if r.table_name.startswith("feed:")} == {f"feed:{k}": n for k, n in later.items()}
    now = versions.last_version(spark, root)
    assert now.number == before.number + 1
    for name in [*incremental.BY_MATCH, "fixtures", "match_events"]:
        parts, old = now.tables[name].parts, before.tables[name].parts
        changed = {k for k in parts if parts[k] != old.get(k)}
        assert changed and len(changed) <= 2 < len(parts), name


def test_tables_equal_a_full_refresh(spark, sf001, landed):
    _, root, _, report, _ = landed
    sizes = {r.table_name: (r.row_count, r.key_count) for r in report if not r.table_name.startswith("feed:")}
    assert sizes == {r.table_name: (r.row_count, r.key_count) for r in jobs.refresh_warehouse(spark, sf001).collect()}
    found = warehouse_tables(spark, root)
    for name in TABLES:
        full = spark.read.parquet(table_path(spark, "warehouse", name))
        assert found[name].columns == full.columns and rows_of(found[name]) == rows_of(full), name


def test_a_run_without_news_or_with_a_failed_check(spark, landed):
    landing, root, *_ = landed
    before = versions.last_version(spark, root)
    never = Check("never", "dim_league", "league_id", "row_count", -1)
    with pytest.raises(ChecksFailed):
        incremental_run(spark, Feeds(spark, landing), root, span=SPAN, checks=[never])
    assert versions.last_version(spark, root) == before
    incremental_run(spark, Feeds(spark, landing), root, span=SPAN)
    assert versions.last_version(spark, root).tables == before.tables


def test_of_two_runs_only_one_publishes(spark, tmp_path):
    one = spark.range(5).toDF("id")
    start = versions.last_version(spark, str(tmp_path))
    first = versions.Version(start.number, {"t": versions.write_whole(one, f"{tmp_path}/a")})
    versions.publish(spark, str(tmp_path), first)
    with pytest.raises(RuntimeError):
        versions.publish(spark, str(tmp_path), versions.Version(start.number, {"t": versions.write_whole(one.limit(1), f"{tmp_path}/b")}))
    assert versions.last_version(spark, str(tmp_path)).tables["t"].rows == 5


@pytest.mark.parametrize("feed, column", [("player_match_stats", "player_id"), ("match_events", "fixture_id"), ("api_responses", "fixture_id")])
def test_a_feed_is_dealt_once_to_be_reduced_and_written(spark, sf001, tmp_path, feed, column, monkeypatch):
    plans = []
    write = versions.write_parts

    def seen(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert kwargs.get("dealt")
        return write(df, *args, **kwargs)

    monkeypatch.setattr(versions, "write_parts", seen)
    rows = Feeds(spark, sf001).table(feed)
    table, touched = incremental._folded(spark, feed, rows.union(rows), column, None, f"{tmp_path}/a", SPAN)
    assert plans[0].count("Exchange ") == 1
    assert touched == set(table.parts)
    assert rows_of(versions.read_table(spark, table)) == rows_of(incremental.compacted(feed, rows))


def test_keys_close_up_over_parts(spark, tmp_path):
    rows = spark.createDataFrame([(7, None), (8, 3), (9, 3), (20, 14), (21, 15)], "key int, id long")
    table = versions.write_parts(rows, f"{tmp_path}/a", versions.part_of("id", 10), "key")
    assert rows_of(versions.read_table(spark, table)) == [(1, None), (2, 3), (3, 3), (4, 14), (5, 15)]
    less = versions.replaced(table, versions.write_parts(rows.where("key = 9"), f"{tmp_path}/b", versions.part_of("id", 10), "key"), [0])
    assert rows_of(versions.read_table(spark, less)) == [(1, None), (2, 3), (3, 14), (4, 15)]
    assert rows_of(versions.read_table(spark, less, [1])) == [(3, 14), (4, 15)]
