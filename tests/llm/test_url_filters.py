"""List entries in force at fetch time, on a few made-up URLs and dates."""

import datetime as dt

from orderpulse.llm.url_filters import filter_captures, validity_intervals

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
ENTRIES = [("ads", "domain:bad.example", True, DAY(10)), ("ads", "domain:bad.example", True, DAY(12)), ("ads", "domain:bad.example", False, DAY(20)),
           ("ads", "domain:bad.example", True, DAY(30)), ("spam", "domain:example", True, DAY(15)), ("spam", "domain:example", False, DAY(15)),
           ("spam", "url:ok.example/x?q=1", True, DAY(0)), ("spam", None, True, DAY(0)), ("spam", "domain:never", False, DAY(5))]


def entries(spark):
    return spark.createDataFrame(ENTRIES + ENTRIES[:2], "list_name string, pattern string, listed boolean, changed_at timestamp")


def test_intervals(spark):
    got = {tuple(r) for r in validity_intervals(entries(spark)).collect()}
    assert got == {("ads", "domain:bad.example", DAY(10), DAY(20)), ("ads", "domain:bad.example", DAY(30), None), ("spam", "url:ok.example/x?q=1", DAY(0), None)}


def test_captures(spark):
    cases = [("http://BAD.example:80/a", 9, []), ("http://BAD.example:80/a", 10, ["ads"]), ("https://u@sub.bad.example./", 19, ["ads"]), ("http://bad.example", 20, []),
             ("http://bad.example", 99, ["ads"]), ("http://notbad.example", 12, []), ("http://ok.example/x?q=1#top", 3, ["spam"]), ("http://ok.example/x", 3, []),
             ("http://bad.example", None, []), (None, 12, []), ("", 12, []), ("no url", 12, []), ("http://" + "a." * 3000 + "bad.example/", 12, [])]
    cases += cases[1:2]
    rows = [(i, u, None if d is None else DAY(d), "x") for i, (u, d, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "page_id long, url string, seen timestamp, lists string")
    got = {r["id"]: r for r in filter_captures(df, entries(spark), "page_id", "url", "seen").collect()}
    assert len(got) == len(cases)
    for i, (url, _, lists) in enumerate(cases[:12] + cases[13:]):
        i = i if i < 12 else i + 1
        assert got[i]["lists"] == lists and got[i]["blocked"] == bool(lists), url


def test_empty_tables(spark):
    none = entries(spark).limit(0)
    df = spark.createDataFrame([(1, "http://a.b", DAY(1))], "page_id long, url string, seen timestamp")
    assert [r["blocked"] for r in filter_captures(df, none, "page_id", "url", "seen").collect()] == [False]
    assert filter_captures(df.limit(0), none, "page_id", "url", "seen").count() == 0
