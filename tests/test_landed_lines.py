"""Batch reading of landed order files: line numbers across pieces of large files, and facts traceable to them."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck
from starload.plans import staging
from starload.sinks.staging import EmptyLoadError
from starload.sources import announced
from starload.sources.files import read_landed_lines
from starload.tables import RawTables


def land(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_pieces_of_a_file_number_their_lines_in_order(spark, scratch):
    # Lines made up for the test: long and short ones, empty ones, and carriage returns.
    texts = {f"in/{n}.psv": [f"{n} {i} " + "ü" * (i % 90) + ("\r" if i % 7 == 0 else "") if i % 11 else ""
                             for i in range(n * 700)] for n in (1, 2, 5)}
    for name, lines in texts.items():
        land(scratch, name, "".join(line + "\n" for line in lines))
    land(scratch, "in/empty.psv", "")
    land(scratch, "in/open_end.psv", "a\n\nb")
    texts["in/open_end.psv"] = ["a", "", "b"]
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_landed_lines(spark, scratch, "in")
        assert read.rdd.getNumPartitions() > len(texts)
        found = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert found == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_facts_name_their_line(spark, scratch, name):
    lines = RawTables(spark, data_dir(name)).online_lines
    for shuffled in (lines, lines.orderBy("line")):
        facts = staging.load_landed_order_files(spark, shuffled, scratch, "2024-06-01")
        assert_same(facts, duck(data_dir(name)), staging.LANDED_ORDER_FACTS_SQL)
    staged = spark.read.parquet(f"{scratch}/OL_LINES")
    assert staged.columns == ["file_name", "line_no", "line", "ins_ts"] and staged.filter("line_no = 1").isEmpty()


def test_files_without_data_lines_are_refused(spark, scratch):
    # A header that looks like an order, made up for the test.
    lines = spark.createDataFrame([("f_20240101_n00.psv", 1, "1|2|2024-01-01|5|6|web"), ("f_20240101_n00.psv", 2, "\r")],
                                  "file_name string, line_no long, line string")
    good = lines.unionByName(spark.createDataFrame([("f_20240101_n00.psv", 3, "7|||||")], lines.schema))
    assert [r.txn_id for r in staging.load_landed_order_files(spark, good, scratch).collect()] == [7]
    with pytest.raises(EmptyLoadError):
        staging.load_landed_order_files(spark, lines, scratch)
    assert spark.read.parquet(f"{scratch}/OL_LINES").count() == 1


def test_announced_files_are_read_where_they_lie(spark, scratch, monkeypatch):
    # Files and announcements made up for the test.
    monkeypatch.setattr(announced, "BATCH_BYTES", 50)
    many = [f"{i}|{i % 7}|2024-01-02|1.50|3|\"web|gift\"" for i in range(1, 40)]
    land(scratch, "in/a_20240101.psv", "header\r\n1|2||4|5\r\n\r\n\n7|ü|c|d|e|f|g")
    land(scratch, "in/b_20240101.psv", "9|9|9|9|9|9\n" + "\n".join(many) + "\n")
    land(scratch, "in/empty.psv", "")
    land(scratch, "in/header_only.psv", "1|2|3|4|5|6\n\r\n")
    land(scratch, "in/unannounced.psv", "h\n1|1|1|1|1|1\n")
    manifest = spark.createDataFrame(
        [("in/a_20240101.psv", "OL"), ("in/a_20240101.psv", "ol"), ("in/b_20240101.psv", "Ol"), ("in/empty.psv", "OL"),
         ("in/header_only.psv", "OL"), ("in/gone.psv", "OL"), ("in/unannounced.psv", "1CP")], "file_name string, feed string")
    rows = staging.load_announced_order_files(spark, manifest, f"file://{scratch}", f"{scratch}/staging")
    expected = [("in/a_20240101.psv", 2, "1", "2", None, "4", "5", None), ("in/a_20240101.psv", 5, "7", "ü", "c", "d", "e", "f")]
    expected += [("in/b_20240101.psv", i + 1, str(i), str(i % 7), "2024-01-02", "1.50", "3", "web|gift") for i in range(1, 40)]
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == expected
    problems = dict(map(tuple, spark.read.parquet(f"{scratch}/staging/OL_UNUSABLE").collect()))
    assert problems == {"in/empty.psv": "no data line", "in/header_only.psv": "no data line", "in/gone.psv": "missing"}


def test_values_follow_the_header_of_their_file(spark, scratch):
    # Registration files made up for the test: two of one date, in different layouts.
    files = {
        "cp_20240105_n00.psv": ["consumer_id|consumer_name|segment|registered_on|child_id|child_name|child_birth_date",
                                '1|"A ""B"" | C"|FAMILY|2024-01-05|||', "1|short"],
        "cp_20240105_n01.psv": ["ZIP|note|CONSUMER_ID\r", "00501|x| 2 \r", "00501|x| 2 \r", "\r"],
        "cp_20240801_n00.psv": ["Zip|Consumer_Id", "10001|3"],
    }
    def lines(*names):
        return spark.createDataFrame([(n, i, line) for n in names for i, line in enumerate(files[n], 1)],
                                     "file_name string, line_no long, line string")
    def staged(root, *runs):
        for run in runs:
            found = staging.stage_changed_layouts(spark, lines(*run), f"{scratch}/{root}")
        return sorted(map(tuple, found.select("consumer_id", "consumer_name", "segment", "zip", "child_id", F.col("ins_ts").cast("string")).collect()), key=str)
    first, second, third = files
    expected = sorted([("1", 'A "B" | C', "FAMILY", None, None, "2024-01-05"), ("1", "short", None, None, None, "2024-01-05"),
                       (" 2 ", None, None, "00501", None, "2024-01-05"), (" 2 ", None, None, "00501", None, "2024-01-05"),
                       ("3", None, None, "10001", None, "2024-08-01")], key=str)
    assert staged("once", list(files)) == expected
    assert staged("several", [third], [second], [first], [second]) == expected
    layouts = {r.file_name: (set(r.missing), r.unknown) for r in staging.changed_layouts(spark, f"{scratch}/several").collect()}
    assert layouts[first] == ({"zip"}, []) and layouts[second][1] == ["note"] and len(layouts) == 3
