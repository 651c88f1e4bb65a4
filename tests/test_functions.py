import datetime as dt
import json

from pyspark.sql import functions as F

from newsflow.functions import (
    clean_comment,
    decode_message,
    encode_message,
    epoch_to_iso,
    is_json_object,
    normalise_symbol,
    parse_utc,
)


def test_parse_utc_accepts_offsets_and_zoneless_and_nulls_junk(spark):
    cases = [
        ("2026-03-01T00:02:44Z", dt.datetime(2026, 3, 1, 0, 2, 44)),
        ("2026-03-01T02:02:44+02:00", dt.datetime(2026, 3, 1, 0, 2, 44)),
        ("2026-03-01T00:02:44-05:30", dt.datetime(2026, 3, 1, 5, 32, 44)),
        ("2026-03-01 00:01:35", dt.datetime(2026, 3, 1, 0, 1, 35)),
        ("2026-03-01T00:01:35", dt.datetime(2026, 3, 1, 0, 1, 35)),
        ("N/A", None),
        ("", None),
        ("2026-02-30T10:00:00Z", None),
        ("2026-13-01 00:00:00", None),
        ("2026-03-01T00:02:44Zjunk", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string")
    got = [r[0] for r in df.select(parse_utc("p")).collect()]
    assert got == [e for _, e in cases]


def test_epoch_to_iso_truncates_to_seconds(spark):
    df = spark.createDataFrame([(1704103200,), (1704103200,)], "s long")
    assert df.select(epoch_to_iso("s")).first()[0] == "2024-01-01T10:00:00Z"


def test_normalise_symbol_trims_tabs_and_upper_cases(spark):
    df = spark.createDataFrame([(" aapl\t",), ("MSFT",), ("\nqq \r",), (None,)], "s string")
    assert [r[0] for r in df.select(normalise_symbol("s")).collect()] == ["AAPL", "MSFT", "QQ", None]


def test_clean_comment_chain(spark):
    cases = [
        ("Isn't GREAT!! HTTP://x.example/a 10%", "isnt great  "),
        ("www.example.com café", "wwwexamplecom caf"),
        ("123!!!", ""),
        ("linkhttp://a.b/c rest", "link rest"),
        ("tab\there\x0bvt", "tab\there\x0bvt"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "b string")
    assert [r[0] for r in df.select(clean_comment("b")).collect()] == [e for _, e in cases]


def test_message_round_trip_keeps_nulls(spark):
    # A news item made up for the test.
    rows = [("AAPL", "Up 5%", None, "2024-01-01T10:00:00Z", None, "https://x.example/1")]
    df = spark.createDataFrame(rows, "stock_symbol string, headline string, source string, "
                                     "published_at string, summary string, url string")
    msg = df.select(encode_message().alias("m")).first()[0]
    assert json.loads(msg) == dict(zip(df.columns, rows[0]))
    back = df.select(decode_message(F.encode(encode_message(), "UTF-8")).alias("d")).select("d.*").first()
    assert tuple(back) == rows[0]


def test_decode_odd_payloads(spark):
    # Payloads made up for the test: malformed, truncated, empty, array, numeric headline.
    payloads = [
        '{"headline": 1, "x": 2, "stock_symbol": "A\\u00e9"}',
        "{oops",
        '{"stock_symbol": "QDTBG", "headl',
        "",
        '[{"headline": "a"}]',
        '{"headline": null}',
        None,
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    out = df.select(decode_message("v").alias("d"), is_json_object("v").alias("o")).collect()
    assert out[0]["d"]["headline"] == "1" and out[0]["d"]["stock_symbol"] == "Aé" and out[0]["o"]
    for r in out[1:5]:
        assert not r["o"]
        assert r["d"] is None or all(v is None for v in r["d"])
    assert out[5]["o"] and out[5]["d"]["headline"] is None
    assert not out[6]["o"]


def test_only_a_single_json_object_is_a_message(spark):
    # Made-up payloads: text after the object, two objects, single quotes.
    bad = ['{"headline":"x"} trailing', '{"headline":"x"}{"headline":"y"}', '{"headline":"x"},{"a":1}', "{'headline':'x'}"]
    rows = spark.createDataFrame([(v,) for v in ['{"headline":"x"}', *bad]], "value string")
    assert [r[0] for r in rows.select(decode_message("value")["headline"]).collect()] == ["x", None, None, None, None]
