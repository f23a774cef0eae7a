"""Hand-worked cases for the column functions."""

import datetime as dt

from matchday.functions import (
    base_rating,
    epoch_to_date,
    event_clock,
    fantasy_name_key,
    iso_to_timestamp,
    lenient_int,
    lineup_name_key,
    local_clock,
    match_outcome,
    null_if_sentinel,
    ratings_name_key,
    suffix_id,
    year_to_date,
)


def one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_match_outcome(spark):
    df = spark.createDataFrame([(2, 1), (0, 0), (0, 3), (None, 1)], "h int, a int")
    res, hp, ap = match_outcome("h", "a")
    got = [tuple(r) for r in df.select(res, hp, ap).collect()]
    assert got == [("HOME WIN", 3, 0), ("DRAW", 1, 1), ("AWAY WIN", 0, 3), (None, None, None)]


def test_clock_and_date_do_not_depend_on_session_zone(spark):
    kickoff = 1704151800  # 2024-01-01 23:30 UTC
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = spark.createDataFrame([(kickoff,)], "s bigint").select(
            epoch_to_date("s"), local_clock("s"), local_clock("s", zone="Europe/London")
        ).first()
        assert row[0] == dt.date(2024, 1, 1)
        assert row[1] == dt.datetime(2024, 1, 2, 0, 30)
        assert row[2] == dt.datetime(2024, 1, 1, 23, 30)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_clock(spark):
    noon = 1704110400  # 2024-01-01 12:00 UTC
    rows = [(noon, 45, 2), (noon, 47, None), (noon, None, None), (None, 10, 0)]
    got = one(spark, "k bigint, m int, e int", rows, event_clock("k", "m", "e"))
    assert got == [dt.datetime(2024, 1, 1, 13, 47), dt.datetime(2024, 1, 1, 13, 47), None, None]


def test_year_to_date(spark):
    assert one(spark, "y int", [(1901,), (None,)], year_to_date("y")) == [dt.date(1901, 1, 1), None]


def test_lenient_int(spark):
    got = one(spark, "t string", [("4",), ("4.0",), ("-4.9",), ("",), ("x",), ("99999999999999",)], lenient_int("t"))
    assert got == [4, 4, -4, None, None, None]


def test_rating_placeholder(spark):
    got = one(spark, "t string", [("7.3",), ("–",)], null_if_sentinel("t").try_cast("decimal(18,6)"))
    assert [None if g is None else float(g) for g in got] == [7.3, None]


def test_base_rating(spark):
    assert one(spark, "t string", [("88+2",), ("9+2",), ("100",)], base_rating("t")) == [88, None, 10]


def test_suffix_id(spark):
    assert one(spark, "t string", [("Ana_Reyes_42",), ("Ana_Reyes",), ("Ana",), ("Ana_4x",)], suffix_id("t")) == [
        42, None, None, None]


def test_name_keys_agree_on_simple_names(spark):
    assert one(spark, "n string", [("Ana Reyes",), ("A. Reyes",)], lineup_name_key("n")) == ["areyes", "areyes"]
    assert one(spark, "n string", [("Ana_Reyes_42",)], fantasy_name_key("n")) == ["areyes"]


def test_multi_word_surnames_give_three_keys(spark):
    assert one(spark, "n string", [("Ana De Luz",), ("A. De Luz",)], lineup_name_key("n")) == ["ade_luz", "adeluz"]
    assert one(spark, "n string", [("Ana_De Luz_7",)], fantasy_name_key("n")) == ["ade luz"]


def test_trailing_space_differs_between_lineup_and_ratings(spark):
    assert one(spark, "n string", [("Nilo ",)], lineup_name_key("n")) == ["n"]
    assert one(spark, "n string", [("Nilo ",)], ratings_name_key("n")) == ["nilo"]


def test_iso_kickoff(spark):
    got = one(spark, "t string", [("2024-01-01T12:00:00Z",), ("junk",)], iso_to_timestamp("t"))
    assert got == [dt.datetime(2024, 1, 1, 12, 0), None]


def test_hash_key_null(spark):
    from matchday.functions import hash_key

    got = one(spark, "a bigint, b string", [(1, "x"), (None, "x")], hash_key("a", "b"))
    assert got[0] is not None and got[1] is None


def test_name_keys_by_words_and_segments(spark):
    names = [("Ana Reyes",), ("A. Reyes",), ("A. De Luz",), ("Ana De Luz",), ("Nilo",), ("Nilo ",), (None,)]
    assert one(spark, "n string", names, lineup_name_key("n")) == ["areyes", "areyes", "adeluz", "ade_luz", "nilo", "n", None]
    assert one(spark, "n string", names, ratings_name_key("n")) == ["areyes", "areyes", "adeluz", "ade_luz", "nilo", "nilo", None]
    fantasy = [("Ana_Reyes_42",), ("Ana_De Luz_7",), ("Ana_Reyes",), (None,)]
    assert one(spark, "n string", fantasy, fantasy_name_key("n")) == ["areyes", "ade luz", "areyes", None]
