"""Ad message parsing: hand-made dirty lines, and a plain-Python parse of a whole stored log."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickscope.functions.adlines import ad_line_rejects, parse_ad_clicks, with_parsed_fields

# Made-up messages covering the dirt the topic carries.
LINES = [
    (1, "1709251358746 Xijing Hexi 1952 14"),
    (2, "  1709251358746\tXijing  Hexi 1952 14  "),
    (3, "1709251358746 Xijing Hexi 1952"),
    (4, "1709251358746 Xijing Hexi 1952 14 extra"),
    (5, "1709251358746 Xijing Hexi u1952 14"),
    (6, ""),
    (7, None),
    (8, "heartbeat"),
    (9, "1709251358746 Xijing Hexi 1952 2147483648"),
    (10, "1709251358746 Xijing Hexi 1952 2147483647"),
    (11, "17092513587.46 Xijing Hexi 1952 14"),
]


def test_hand_lines(spark):
    df = spark.createDataFrame([(o, None, v) for o, v in LINES], "log_offset bigint, arrival_time timestamp, value string")
    parsed = {r["log_offset"]: r for r in parse_ad_clicks(df).collect()}
    assert set(parsed) == {1, 2, 4, 10}
    assert parsed[2]["province"] == "Xijing" and parsed[2]["city"] == "Hexi" and parsed[2]["ad_id"] == 14
    assert parsed[10]["ad_id"] == 2147483647
    rejects = {r["log_offset"]: r["reason"] for r in ad_line_rejects(df).collect()}
    assert set(rejects) == {3, 5, 6, 7, 8, 9, 11}
    assert all(rejects.values())


def _python_parse(value):
    if value is None:
        return None
    f = value.split()
    if len(f) < 5:
        return None
    try:
        epoch, user, ad = int(f[0]), int(f[3]), int(f[4])
    except ValueError:
        return None
    if not -2**31 <= ad < 2**31:
        return None
    return (epoch, f[1], f[2], user, ad)


def test_whole_log_matches_plain_python(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "ad_log.parquet")
    table = pq.read_table(path).to_pylist()
    want = {}
    for row in table:
        p = _python_parse(row["value"])
        if p is not None:
            want.setdefault(row["log_offset"], p)
    df = spark.read.parquet(path)
    clicks = parse_ad_clicks(df).select("log_offset", F.unix_millis("event_time").alias("ms"), "province",
                                        "city", "user_id", "ad_id")
    got = {r["log_offset"]: tuple(r)[1:] for r in clicks.collect()}
    assert got == want
    parsed = with_parsed_fields(df)
    assert parsed.count() == df.count()
