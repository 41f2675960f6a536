"""Rare inputs that once lost rows or ranked wrongly. All rows and files are made up for the tests."""

from decimal import Decimal

from salesmart.operators.kpis import kpi_dashboard, repeat_customer_pct, top_product_margin
from salesmart.functions.cleaning import parse_plain_decimal
from salesmart.plans import files
from salesmart.schemas import RAW_COLUMNS


def test_number_with_line_feed_is_junk(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(parse_plain_decimal("v")).collect()] == [None, Decimal("12.00")]


def test_group_without_customers_is_kept(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), ("b", "x")], "region string, customer_id string")
    got = {r["region"]: (r["customers"], r["repeat_customer_pct"]) for r in repeat_customer_pct(df, ["region"]).collect()}
    assert got == {"a": (0, None), "b": (1, 100.0)}


def test_nearly_equal_margins_rank_exactly(spark):
    rows = [("a", Decimal("299999999.98"), Decimal("99999999.99")), ("b", Decimal("300000000.01"), Decimal("100000000.00")),
            ("c", Decimal("3.00"), Decimal("-1.00")), ("d", Decimal("3.00"), Decimal("-1.01"))]
    df = spark.createDataFrame(rows, "product_id string, sales decimal(18,2), profit decimal(18,2)")
    exact = sorted(rows, key=lambda r: (-(int(r[2] * 100) * 10**60 // int(r[1] * 100)), r[0]))
    assert [r["product_id"] for r in top_product_margin(df).orderBy("rank").collect()] == [r[0] for r in exact]


def test_landed_files_with_wide_headers_marks_and_open_quotes(spark, tmp_path):
    folder = tmp_path / "land ing"
    folder.mkdir()
    wide = RAW_COLUMNS + [f"more{i}" for i in range(60)]
    (folder / "a b+c.csv").write_text("\n".join([",".join(wide), ",".join(["\u0001"] + ["1"] * 69), ",".join(["1"] * 71), ",".join(["2"] * 70)]))
    (folder / "open.csv").write_text('a,"b\n1,"2\n')
    records = sorted((r["file_name"], r["line_no"], r["order_id"], r["sub_category"]) for r in files.csv_scan_raw(spark, str(folder)).collect())
    assert records == [("a b+c.csv", 2, "\u0001", "1"), ("a b+c.csv", 4, "2", "2")]
    report = {r["file_name"]: (r["data_lines"], r["malformed_lines"]) for r in files.feed_header_check(spark, str(folder)).collect()}
    assert report == {"a b+c.csv": (3, 1), "open.csv": (1, 1)}
