"""Landed CSV files: numbering, header binding and quarantine against Python's csv module."""

import csv
import io
import os

from salesmart.operators import csv_records
from salesmart.plans import files
from salesmart.schemas import RAW_COLUMNS
from salesmart.sources.landing import read_lines

HEADER = ",".join(RAW_COLUMNS)
REORDERED = ["sub_category", "order_id", "category", "profit", "product_id", "sales",
             "customer_id", "quantity", "region", "order_date"]

# Made up for the test: landing files with a BOM, CRLF endings, a reordered
# header, quoted commas and quotes, a truncated line, a long line and an empty last line.
FILES = {
    "a/one.csv": "\ufeff" + HEADER + "\n"
    + '10,C1,P1,West,2026-07-01,2,500,50,Furniture,"Desk, large"\n'
    + '11,C2,P2, Pacific ,2026-07-02,,12.345,NaN,Tech,"He said ""hi"""\n'
    + "12,C3,P3,East,2026-07-03,1\n"
    + "13,,P4,NA,07/04/2026,1,2,3,x,\n",
    "a/two.csv": "\r\n".join([",".join(REORDERED), "Chairs,20,Furniture,5,P9,700,C9,3,Midwest,2026-07-05",
                              'x,21,y,1,P8,"1,000",C8,1,South,2026-07-06'])
    + "\r\n",
    "c/narrow.csv": ",".join(RAW_COLUMNS[:-1]) + "\n"
    + "30,C1,P1,West,2026-07-01,1,5,1,Toys\n"
    + "31,C1,P1,West,2026-07-01,1,5,1,Toys,extra\n"
    + '32,C2,P2,"East, far",2026-07-02,2,6,1,Toys\n',
    "c/wide.csv": ",".join(RAW_COLUMNS[:2] + ["note"] + RAW_COLUMNS[2:]) + "\n"
    + '40,C4,"a note, with a comma",P4,West,2026-07-03,1,7,1,Toys,Cars\n'
    + "41,C4,P4,West,2026-07-03,1,7,1,Toys,Cars\n",
    "b/three.csv": HEADER + "\n" + "\n".join(
        f"{100 + i},C{i},P{i},West,2026-07-01,1,{i},0,c,{'long text ' * 40}" for i in range(300)
    ) + "\n\n",
}


def land(folder):
    for name, text in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))


def brute_force():
    """Records and malformed lines computed with Python's csv module."""
    records, bad = {}, set()
    for name, text in FILES.items():
        lines = text.split("\n")
        header = next(csv.reader([lines[0].lstrip("\ufeff").rstrip("\r")]))
        for no, raw in enumerate(lines[1:], start=2):
            line = raw.removesuffix("\r")
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != len(header):
                bad.add((name, no))
                continue
            row = dict(zip(header, fields))
            records[(name, no)] = tuple(row.get(c) or None for c in RAW_COLUMNS)
    return records, bad


def test_lines_are_numbered_across_file_splits(spark, scratch):
    land(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_lines(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for name, text in FILES.items():
        for no, line in enumerate(text.split("\n"), start=1):
            if no == len(text.split("\n")) and line == "":
                continue  # the final line feed ends the last line
            # The text reader drops a byte-order mark at the start of a file.
            want[(name, no)] = line.lstrip("\ufeff") if no == 1 else line
    assert got == want


def test_records_bind_by_header_name_and_quarantine(spark, scratch):
    land(scratch)
    records, quarantine = files.landed_records(spark, scratch)
    want, bad = brute_force()
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in RAW_COLUMNS) for r in records.collect()}
    assert got == want
    assert {(r["file_name"], r["line_no"]) for r in quarantine.collect()} == bad
    assert got[("a/two.csv", 2)][0] == "20" and got[("a/two.csv", 3)][6] == "1,000"
    assert got[("a/one.csv", 3)][3] == " Pacific " and got[("a/one.csv", 3)][9] == 'He said "hi"'
    assert got[("c/narrow.csv", 4)][3] == "East, far" and got[("c/narrow.csv", 4)][9] is None
    assert got[("c/wide.csv", 2)][2] == "P4" and ("c/wide.csv", 3) in bad


def test_header_report(spark, scratch):
    land(scratch)
    rows = {r["file_name"]: r for r in files.feed_header_check(spark, scratch).collect()}
    assert rows["a/one.csv"]["header_exact"] and rows["a/one.csv"]["same_names"]
    assert not rows["a/two.csv"]["header_exact"] and rows["a/two.csv"]["same_names"]
    assert (rows["a/one.csv"]["data_lines"], rows["a/one.csv"]["malformed_lines"]) == (4, 1)
    assert rows["b/three.csv"]["data_lines"] == 300
    assert (rows["c/narrow.csv"]["data_lines"], rows["c/narrow.csv"]["malformed_lines"]) == (3, 1)
    assert (rows["c/wide.csv"]["data_lines"], rows["c/wide.csv"]["malformed_lines"]) == (2, 1)
    assert not rows["c/wide.csv"]["same_names"] and not rows["c/narrow.csv"]["header_exact"]


def test_typed_scan_and_silver_from_files(spark, scratch):
    land(scratch)
    typed = {(r["file_name"], r["line_no"]): r for r in files.csv_scan_typed(spark, scratch).collect()}
    r = typed[("a/one.csv", 3)]
    assert str(r["sales"]) == "12.35" and r["profit"] is None and r["quantity"] is None
    assert typed[("a/one.csv", 5)]["order_date"] is None
    silver = {r["order_id"]: r for r in files.silver_from_files(spark, scratch).collect()}
    assert str(silver[11]["quantity"]) == "1.00" and str(silver[11]["profit"]) == "0.00"
    assert str(silver[21]["sales"]) == "0.00"  # "1,000" is not a plain number
    assert silver[10]["file_name"] == "a/one.csv" and silver[10]["line_no"] == 2


def test_header_positions(spark):
    lines = spark.createDataFrame(
        [("f", 1, ",".join(REORDERED)), ("g", 1, "order_id,order_id")], "file_name string, line_no long, line string"
    )
    heads = {r["file_name"]: r for r in csv_records.file_headers(lines).collect()}
    assert heads["f"]["_pos_order_id"] == 2 and heads["f"]["same_names"]
    assert not heads["g"]["same_names"] and not heads["g"]["header_exact"]


def test_numbering_does_not_shuffle_text(spark, scratch):
    land(scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = read_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
