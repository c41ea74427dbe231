"""Parsers and the grid key against plain-Python versions of their rules, on generated text."""

import datetime
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from roadwatch.functions import blank_to_null, grid_key, parse_coordinate, parse_event_time, parse_int

random.seed(20260302)


def event_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}[Zz])", s):
        return None
    try:
        return datetime.datetime.strptime(s[:10] + " " + s[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def integer(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def coordinate(s):
    if s is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return float(s)
    low = s.lower()
    if re.fullmatch(r"[+-]?nan", low):
        return "nan"
    if re.fullmatch(r"[+]?inf(inity)?", low):
        return float("inf")
    if re.fullmatch(r"-inf(inity)?", low):
        return float("-inf")
    return None


def key_part(x, places):
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    text = format(d.copy_abs() if d == 0 else d, "f").rstrip("0")
    return text + "0" if text.endswith(".") else text


def timestamps(n):
    out = []
    for _ in range(n):
        y, mo, d = random.randint(1900, 2100), random.randint(0, 13), random.randint(0, 32)
        h, mi, se = random.randint(0, 25), random.randint(0, 61), random.randint(0, 61)
        sep, z = random.choice([" ", "T", "t", "  ", "/"]), random.choice(["", "Z", "z", ".1Z", "+01:00"])
        pad = random.choice([2, 2, 2, 1])
        out.append(f"{y:04d}-{mo:0{pad}d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:0{pad}d}{z}")
    return out


def numbers(n):
    pieces = ["", "+", "-", "0", "7", "12", "007", "3.7", ".5", "5.", "1e3", "1E-2", "NaN", "-nan", "inf", "+Infinity",
              "-INF", "N/A", "52,1", "\t", "x", "99999999999", "2147483647", "2147483648", "-2147483648", " "]
    return ["".join(random.choice(pieces) for _ in range(random.randint(1, 3))) for _ in range(n)]


def test_text_parsers_follow_their_rules(spark):
    values = timestamps(3000) + numbers(3000)
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v",
        blank_to_null(F.col("v")).alias("b"),
        parse_event_time(F.col("v")).alias("t"),
        parse_int(F.col("v")).alias("i"),
        parse_coordinate(F.col("v")).alias("c"),
    )
    for r in df.collect():
        assert r.b == (r.v.strip(" ") or None), r.v
        assert r.t == event_time(r.v), r.v
        assert r.i == integer(r.v), r.v
        expected = coordinate(r.v)
        if expected == "nan":
            assert r.c != r.c, r.v
        else:
            assert r.c == expected, r.v


def test_grid_key_rounds_the_shortest_decimal_half_up(spark):
    points = [(round(random.uniform(-90, 90), random.randint(0, 7)), round(random.uniform(-180, 180), random.randint(0, 7))) for _ in range(3000)]
    points += [(0.0005, -0.0005), (1.0005, -2.0015), (-0.0004, 0.0004), (52.27955, 4.89565)]
    df = spark.createDataFrame(points, "Latitude double, Longitude double")
    for places in (1, 3, 4):
        got = df.select("Latitude", "Longitude", grid_key(F.col("Latitude"), F.col("Longitude"), places).alias("k")).collect()
        for r in got:
            assert r.k == f"{key_part(r.Latitude, places)}_{key_part(r.Longitude, places)}", (r.Latitude, r.Longitude, places)
