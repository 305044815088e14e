"""Folders of raw filings and tool logs. All files here are made up."""

import pytest
from quarterlens.sources.lines import read_lines

HEADER = "Call Date;Bank RSSD Identifier;MDRM #;Value;Last Update;Short Definition;Call Schedule;Line Number"
GOOD = '20230331;7;RCFD0001;5%;20230401;"Quoted;RC;'
BAD = {"20230331;7;RCFD0001": "line does not have 8 fields", "20231331;7;A;1;20230401;d;RC;1": "call_date is not a yyyyMMdd date",
       "20230331;7;A;1;n/a;d;RC;1": "last_update is not a yyyyMMdd date", "20230331;-7;A;1;20230401;d;RC;1": "filer id is not an integer",
       "20230331;99999999999999999999;A;1;20230401;d;RC;1": "filer id is not an integer"}


def put(folder, path, text):
    target = folder / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode())


def test_line_numbers_hold_across_the_splits_of_a_file(spark, tmp_path):
    texts = {"a b+c/x%20.log": "\r\n".join(f"line {i}" for i in range(500)), "d/x.log": "\n\nthird\n", "d/empty.log": "", "d/x.LOG": "no\n"}
    for path, text in texts.items():
        put(tmp_path, path, text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = read_lines(spark, str(tmp_path), "*.log")
        assert lines.rdd.getNumPartitions() > 0
        found = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted([("a b+c/x%20.log", i + 1, f"line {i}") for i in range(500)] + [("d/x.log", 1, ""), ("d/x.log", 2, ""), ("d/x.log", 3, "third")])
