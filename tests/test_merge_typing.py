"""Score-source choice per file, repeats, and text-to-type rules, on rows built here."""

import datetime

from placepulse.operators import merge as M

POST = "message_id string, user_id string, date string, text string, latitude string, longitude string, GPS string, spatialerror string, source_file string"


def posts(spark, rows):
    return spark.createDataFrame(rows, POST)


def test_file_level_fallback_and_repeats(spark):
    p = posts(spark, [
        ("1", "u", "2020-01-01 00:00:00", "t", "40.0", "-100.0", "True", "10", "F1"),
        ("1", "u", "2020-01-01 00:00:00", "t", "40.0", "-100.0", "True", "10", "F1"),
        ("2", "u", "2020-01-01 00:00:00", "t", "40.0", "-100.0", "True", "10", "F2"),
        ("3", "u", "2020-01-01 00:00:00", "t", "40.0", "-100.0", "True", "10", "F3"),
        (" 4", "u", "2020-01-01 00:00:00", "t", "40.0", "-100.0", "True", "10", "F1"),
    ])
    orig = spark.createDataFrame([("1", 0.5, "F1"), ("4", 0.1, "F1"), ("9", 0.2, "F1")], "message_id string, score double, source_file string")
    rec = spark.createDataFrame([("1", 0.9, "F1", "m"), ("2", float("nan"), "F2", "m")],
                                "message_id string, score double, source_file string, model string")
    merged = M.merge_scores(p, orig, rec)
    rows = sorted((r.message_id, r.source_file, r.origin) for r in merged.collect())
    assert rows == [("1", "F1", "original"), ("1", "F1", "original"), ("2", "F2", "recomputed")]
    status = {r.source_file: (r.status, r.post_rows, r.score_rows, r.merged_rows)
              for r in M.merge_status(p, orig, rec).collect()}
    assert status == {"F1": ("original", 3, 3, 2), "F2": ("recomputed", 1, 1, 1), "F3": ("failed", 1, 0, 0)}


def test_typing_rules(spark):
    # Made-up odd archive text for the test.
    rows = [
        ("a", None, "2020-03-04 05:06:07", None, " 40.5 ", "-100.25", "true", None, "F", 0.5, "original"),
        ("b", None, "2020-03-04T05:06:07Z", None, "NaN", "-100.0", "TRUE", "-1", "F", float("nan"), "original"),
        ("c", None, "0000-00-00 00:00:00", None, "40", "-100", "True", "unknown", "F", 0.1, "original"),
        ("d", None, "2021-12-31T23:59:59Z", None, "91.5", "-100", "", "7606.0", "F", 0.2, "original"),
        ("e", None, None, None, "", "-100", None, "NaN", "F", 0.3, "original"),
    ]
    df = spark.createDataFrame(rows, POST + ", score double, origin string")
    typed = {r.message_id: r for r in M.type_posts(df).collect()}
    assert set(typed) == {"a", "d"}
    a, d = typed["a"], typed["d"]
    assert a.latitude == 40.5 and a.gps is True and a.spatialerror == 10000.0
    assert a.date == datetime.datetime(2020, 3, 4, 5, 6, 7) and (a.year, a.month) == (2020, 3)
    assert d.latitude == 91.5 and d.gps is False and d.spatialerror == 7606.0
    q = {r.message_id: r.failed_columns for r in M.quarantine(df).collect()}
    assert q == {"b": "latitude", "c": "date", "e": "latitude,date"}
    all_typed = {r.message_id: r for r in M.typed_columns(df).collect()}
    assert all_typed["b"].score is None and all_typed["b"].spatialerror == -1.0
    assert all_typed["c"].spatialerror == 10000.0
