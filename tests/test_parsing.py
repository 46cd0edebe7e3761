"""Hand-worked parsing cases, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.functions import field_count, split_fields
from logtide.functions.messages import producer_time
from logtide.plans.access_logs import parse_lines
from logtide.plans.commerce import format_lines, parse_events

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _one_col(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  c ", ["a", "", "c"]),
        ("", [""]),
        ("   ", []),
        (" a", ["", "a"]),
        ("a\tb", ["a\tb"]),
        ("x\r", ["x\r"]),
        ("a  b", ["a", " b"]),
        (None, None),
    ],
)
def test_split_like_a_jvm_string_split(spark, text, expected):
    row = _one_col(spark, [text]).select(split_fields(F.col("value"), " ").alias("t")).first()
    assert row["t"] == expected


def test_field_counts(spark):
    rows = _one_col(spark, ["a,b,c,d,e,f\n", "a,b,c,d,e,", "a,b,c,d,e,f,,", "", None, ",,,"]).select(
        field_count(F.col("value"), ",").alias("n")
    )
    assert [r["n"] for r in rows.collect()] == [6, 5, 6, 1, 0, 0]


# Access-log lines made up for the test: valid, query string, two-token
# request, absent ip, host name, missing referer/agent, octets over 255,
# trailing CR, empty line.
ACCESS_LINES = [
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 12 "-" "ua"',
    '10.0.0.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a?x=1 HTTP/1.1" 404 - "-" "ua"',
    '10.0.0.2 - - [01/Jan/2024:00:00:02 +0000] "GET /a" 200 12 "-" "ua"',
    ' - - [01/Jan/2024:00:00:03 +0000] "GET /b HTTP/1.1" 200 12 "-" "ua"',
    'host.example - - [01/Jan/2024:00:00:04 +0000] "GET /a HTTP/1.1" 200 12 "-" "ua"',
    '10.0.0.3 - - [01/Jan/2024:00:00:05 +0000] "GET /a HTTP/1.1" 200 12',
    '999.0.0.1 - - [01/Jan/2024:00:00:12 +0000] "POST /a HTTP/1.1" 500 0 "" ""',
    '10.0.0.4 - - [01/Jan/2024:00:00:13 -0500] "GET /c HTTP/1.1" 200 1 "-" "ua"\r',
    "",
    '10.0.0.5 - - [01/Jan/2024:00:00:14 +0000] "GET /d HTTP/1.1 " 200 1 "-" "ua"',
]


def test_access_log_lines(spark):
    df = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(ACCESS_LINES)],
        "line_id bigint, arrival_ts timestamp, value string",
    )
    got = {r["line_id"]: r for r in parse_lines(df).collect()}
    expect = {
        0: (True, "10.0.0.1", "/a"),
        1: (True, "10.0.0.1", "/a?x=1"),
        2: (True, "10.0.0.2", "InvalidLogFound"),
        3: (True, None, "/b"),
        4: (False, "InvalidLogFound", "InvalidLogFound"),
        5: (False, "InvalidLogFound", "InvalidLogFound"),
        6: (True, "999.0.0.1", "/a"),
        7: (False, "InvalidLogFound", "InvalidLogFound"),
        8: (False, "InvalidLogFound", "InvalidLogFound"),
        9: (True, "10.0.0.5", "/d"),
    }
    for line_id, (valid, ip, url) in expect.items():
        row = got[line_id]
        assert (row["is_valid"], row["ip"], row["url"]) == (valid, ip, url), line_id
    assert got[0]["date_time"] == "[01/Jan/2024:00:00:00 +0000]"
    assert got[6]["referer"] == "" and got[6]["agent"] == ""
    assert got[4]["client"] is None and got[4]["status"] is None


def _messages(spark, values):
    return spark.createDataFrame(
        [(i % 3, i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)],
        "partition int, offset bigint, timestamp timestamp, line string",
    )


def test_commerce_lines_and_round_trip(spark):
    lines = [
        "T,r,page_view,v1,p,x\n",
        "T,r,add_to_cart,v1,p,x",
        "T,r,refund,v1,p,x",
        "T,r,sale,v1,p,",
        "T,r,sale,v1,p,x,y",
        "T,r,sale,v2,p,\n",
        "T,r,sale,v1,p,x,,",
        None,
        'T,r,sale,v3,"p,q",x',
    ]
    parsed = parse_events(_messages(spark, lines))
    got = {r["offset"]: (r["action"], r["visitor"], r["product"]) for r in parsed.collect()}
    assert got == {
        0: ("page_view", "v1", "x"),
        1: ("add_to_cart", "v1", "x"),
        2: ("refund", "v1", "x"),
        5: ("sale", "v2", ""),
        6: ("sale", "v1", "x"),
    }
    again = parse_events(format_lines(parsed).select("partition", "offset", F.lit(T0).alias("timestamp"), "line"))
    cols = ["offset", "event_ts", "referrer", "action", "visitor", "page", "product"]
    assert sorted(again.select(cols).collect()) == sorted(parsed.select(cols).collect())


@pytest.mark.parametrize(
    "text, broker, expected",
    [
        ("2024-01-01 12:00:01.5", "2024-01-01 00:00:03", "2024-01-01 00:00:01.005"),
        ("2024-01-01 01:00:00.250", "2024-01-01 13:00:02", "2024-01-01 13:00:00.250"),
        ("2024-01-01 06:00:00.0", "2024-01-01 12:00:00", "2024-01-01 06:00:00"),
        ("2024-01-01 13:00:00.1", "2024-01-01 13:00:00", None),
        ("2024-02-30 01:00:00.1", "2024-02-28 01:00:00", None),
        ("2024-01-01T01:00:00Z", "2024-01-01 01:00:00", None),
    ],
)
def test_producer_time(spark, text, broker, expected):
    df = spark.createDataFrame([(text, broker)], "t string, b string").select(
        producer_time(F.col("t"), F.to_timestamp("b")).alias("x")
    )
    got = df.select(F.date_format("x", "yyyy-MM-dd HH:mm:ss.SSS").alias("x")).first()["x"]
    if expected is None:
        assert got is None
    else:
        assert got == dt.datetime.fromisoformat(expected).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
