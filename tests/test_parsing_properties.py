"""Parsing rules against plain-Python versions, over many generated strings."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from salesmart.functions.cleaning import parse_iso_date, parse_plain_decimal, parse_whole_number


def python_decimal(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return None if abs(value) >= Decimal(10) ** 16 else value


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    try:
        return date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def python_whole(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def generated_numbers(n, seed):
    rnd = random.Random(seed)
    pieces = ["0", "1", "5", "9", "00", "125", "005", "995", ".", "-", "+", " ", "e", "NaN", "inf", ",", "9" * 17]
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 5))))
    return out


def generated_dates(n, seed):
    rnd = random.Random(seed)
    out = [None, "", "0000-00-00"]
    for _ in range(n):
        y = rnd.choice(["0000", "0001", "1900", "2000", "2024", "2025", "2026", "9999", "20x6"])
        m = rnd.choice(["00", "01", "02", "04", "12", "13", "1"])
        d = rnd.choice(["00", "01", "28", "29", "30", "31", "32", "5"])
        sep = rnd.choice(["-", "-", "-", "/"])
        out.append(f"{y}{sep}{m}{sep}{d}" + rnd.choice(["", "", " ", "T00"]))
    return out


def test_plain_decimals_match_python(spark):
    values = generated_numbers(3000, seed=5)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["v"], r["d"]) for r in df.select("v", parse_plain_decimal("v").alias("d")).collect()]
    assert got == [(v, python_decimal(v)) for v in values]


def test_whole_numbers_match_python(spark):
    values = generated_numbers(3000, seed=6)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["v"], r["n"]) for r in df.select("v", parse_whole_number("v").alias("n")).collect()]
    assert got == [(v, python_whole(v)) for v in values]


def test_iso_dates_match_python(spark):
    values = generated_dates(3000, seed=7)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["v"], r["d"]) for r in df.select("v", parse_iso_date("v").alias("d")).collect()]
    assert got == [(v, python_date(v)) for v in values]
