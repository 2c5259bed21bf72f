"""Column functions that type raw feed text."""

import datetime as dt

from pyspark.sql import functions as F

from starload.functions import text as T
from starload.plans import feeds


def test_pipe_split_quotes_empty_short_and_long_lines(spark):
    # Ragged pipe lines made up for the test: a quoted pipe, empty fields, a
    # quoted empty field, a short line and a long line.
    lines = ["1|\"a|b\"|00501", "2||", "3|\"\"|x", "4|short", "5|long|1|extra", "|lead"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    f = T.split_pipe_fields("line")
    got = df.select(T.nth_field(f, 1), T.nth_field(f, 2), T.nth_field(f, 3), F.size(f)).collect()
    assert [tuple(r) for r in got] == [
        ("1", "a|b", "00501", 3), ("2", None, None, 3), ("3", None, "x", 3), ("4", "short", None, 2),
        ("5", "long", "1", 4), (None, "lead", None, 2)]


def test_online_data_lines_skip_header_crlf_and_empty(spark):
    # A tiny landed file made up for the test, with CRLF endings and an empty last line.
    rows = [("inbound/ol/ol_txn_20240105_n00.psv", 1, "txn_id|consumer_id|txn_date|amount|merchant_id|channel\r"),
            ("inbound/ol/ol_txn_20240105_n00.psv", 2, "7| 12|2024-01-04| 5.5 |1001| Web\r"),
            ("inbound/ol/ol_txn_20240105_n00.psv", 3, "\r"),
            ("inbound/ol/ol_txn_20240105_n00.psv", 4, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = feeds.online_data_lines(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.txn_id, r.consumer_id, r.amount, r.channel, r.n_fields) == ("7", " 12", " 5.5 ", " Web", 6)
    assert r.file_date == dt.date(2024, 1, 5)


def test_typing_rules(spark):
    df = spark.createDataFrame([(" 42 ", "2024-02-29", " -1.5 "), ("4x", "2024-02-30", "1,234.50"),
                                (None, "24-01-01", "1.234")], "i string, d string, a string")
    got = df.select(T.digits_id("i"), T.iso_date("d"), T.plain_amount("a")).collect()
    assert got[0][0] == 42 and got[0][1] == dt.date(2024, 2, 29) and float(got[0][2]) == -1.5
    assert got[1][0] is None and got[1][1] is None and got[1][2] is None
    assert got[2][0] is None and got[2][1] is None and got[2][2] is None


def test_file_date_from_names(spark):
    df = spark.createDataFrame([("inbound/ol/ol_txn_20241211_n00_resend.psv",), ("landing/cp/cp_consumers_20240101_n00_v2.psv",),
                                ("no_date_here.psv",)], "f string")
    assert [r[0] for r in df.select(T.file_date("f")).collect()] == [dt.date(2024, 12, 11), dt.date(2024, 1, 1), None]
