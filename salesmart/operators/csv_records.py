"""Headed CSV records from numbered lines, with columns bound by header name.

Input is one row per line: (file_name, line_no, line). Line 1 of each file is
its header; a leading byte-order mark on it and a trailing carriage return on
any line are not data, and empty lines are skipped. Fields are split with
Spark's own CSV record parser (``from_csv``): double-quoted fields may hold
commas and doubled quotes, and an empty field is null. A data line whose field
count differs from its header's is malformed and
goes to a quarantine with its file, line number and text.

Every file may order its header differently, so each file's header is parsed
once into the position of every expected column, and data lines pick their
values by those positions. The header table has one row per file; adaptive
execution broadcasts it when it is small and else splits oversized files.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_iso_date, parse_plain_decimal, parse_whole_number
from salesmart.schemas import RAW_COLUMNS

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
BYTE_ORDER_MARK = "\ufeff"


class FieldParser:
    """Splits lines with Spark's CSV parser and counts their fields.

    Every line is parsed with one more field, a mark appended after a comma. Where
    the mark lands is the line's field count as the parser sees it (quotes
    respected); a quote that is never closed swallows it. The mark is random, so no
    delivered field equals it, and as many fields are parsed as the widest header
    can have: a line with more has the wrong count anyway.
    """

    def __init__(self, heads: DataFrame) -> None:
        commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
        self.width = (heads.agg(F.max(commas)).first()[0] or 0) + 2
        self.mark = uuid4().hex

    def fields(self, text: Column) -> Column:
        """The line's fields as an array (an empty field is null)."""
        schema = ", ".join(f"_c{i} string" for i in range(self.width))
        parsed = F.from_csv(F.concat(text, F.lit("," + self.mark)), F.lit(schema), CSV_OPTIONS)
        return F.array(*[parsed[f"_c{i}"] for i in range(self.width)])

    def count(self, fields: Column) -> Column:
        """Number of fields before the mark; null when it was swallowed or is out of reach."""
        at = F.array_position(fields, self.mark)
        return F.when(at > 1, (at - 1).cast("int"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drops the trailing carriage return of every line and the BOM of line 1."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(
        F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    ).otherwise(text)
    return lines.withColumn("text", text)


def file_headers(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS, parser: FieldParser | None = None) -> DataFrame:
    """One row per file: header names, checks and the position of each column.

    _width is the header's field count. header_exact: the names are ``columns``
    in that order. same_names: they are ``columns`` in any order, each once.
    ``_pos_<c>`` is the 1-based position of column c in the header (0 when absent).
    """
    head = clean_lines(lines).where(F.col("line_no") == 1)
    parser = parser or FieldParser(head)
    parsed = head.select("file_name", parser.fields(F.col("text")).alias("_f"))
    width = parser.count(F.col("_f"))
    names = F.slice(F.col("_f"), 1, F.greatest(width, F.lit(1)))
    wanted = F.array(*[F.lit(c) for c in columns])
    out = parsed.select(
        "file_name",
        width.alias("_width"),
        F.when(width > 0, names).otherwise(F.array()).alias("header_names"),
    )
    n = len(columns)
    out = out.withColumns(
        {
            "header_exact": F.coalesce((F.col("_width") == n) & (F.col("header_names") == wanted), F.lit(False)),
            "same_names": F.coalesce(
                (F.col("_width") == n)
                & (F.size(F.array_distinct("header_names")) == n)
                & (F.array_sort("header_names") == F.array_sort(wanted)),
                F.lit(False),
            ),
        }
    )
    return out.withColumns(
        {f"_pos_{c}": F.coalesce(F.array_position(F.col("header_names"), c).cast("int"), F.lit(0)) for c in columns}
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).where((F.col("line_no") > 1) & (F.col("text") != ""))


def split_records(
    lines: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    heads: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Splits data lines into (records, quarantine).

    records: file_name, line_no and the text of each column, bound by the file's
    header names. quarantine: file_name, line_no and line of malformed lines
    (field count different from the header's).
    ``heads`` holds line 1 of every file when the caller has it separately
    (it saves a second pass over the lines); otherwise it is taken from ``lines``.
    """
    heads = lines.where("line_no = 1") if heads is None else heads
    parser = FieldParser(heads)
    headers = file_headers(heads, columns, parser)
    headers = headers.select("file_name", "_width", *[f"_pos_{c}" for c in columns])
    parsed = _data_lines(lines).withColumn("_f", parser.fields(F.col("text")))
    joined = parsed.join(headers, "file_name", "left")
    malformed = F.coalesce(parser.count(F.col("_f")) != F.col("_width"), F.lit(True))
    quarantine = joined.where(malformed).select("file_name", "line_no", "line")
    bound = {
        c: F.when(F.col(f"_pos_{c}") > 0, F.element_at(F.col("_f"), F.col(f"_pos_{c}")))
        for c in columns
    }
    records = joined.where(~malformed).select("file_name", "line_no", *[bound[c].alias(c) for c in columns])
    return records, quarantine


def header_report(
    lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS, heads: DataFrame | None = None
) -> DataFrame:
    """Per file: header checks, number of data lines and of malformed lines.

    Lines are first counted per (file, field count), so the join with the
    header table only sees a few rows per file.
    """
    heads = lines.where("line_no = 1") if heads is None else heads
    parser = FieldParser(heads)
    widths = (
        _data_lines(lines)
        .select("file_name", parser.count(parser.fields(F.col("text"))).alias("_n"))
        .groupBy("file_name", "_n")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    checks = file_headers(heads, columns, parser)
    checks = checks.select("file_name", "_width", "header_exact", "same_names")
    joined = checks.join(widths, "file_name", "left")
    counts = joined.groupBy("file_name", "header_exact", "same_names").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.sum(F.when(~F.coalesce(F.col("_n") == F.col("_width"), F.lit(False)), F.col("_lines"))), F.lit(0))
        .cast("long")
        .alias("malformed_lines"),
    )
    return counts.select("file_name", "header_exact", "same_names", "data_lines", "malformed_lines")


def typed_records(records: DataFrame) -> DataFrame:
    """Types the text columns without defaults: junk becomes null."""
    return records.withColumns(
        {
            "order_id": parse_whole_number("order_id"),
            "order_date": parse_iso_date("order_date"),
            "quantity": parse_plain_decimal("quantity"),
            "sales": parse_plain_decimal("sales"),
            "profit": parse_plain_decimal("profit"),
        }
    )
