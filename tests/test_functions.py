"""Column expressions checked against Python on whole ranges of inputs."""

from __future__ import annotations

from decimal import Decimal
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marketlens.functions.dates import month_name, parse_day_month_year, sunday_week
from marketlens.functions.numeric import rounded_ratio
from marketlens.functions.text import null_if_missing, number_without_units


def test_sunday_week_matches_strftime_on_every_day(spark):
    start, end = dt.date(1995, 1, 1), dt.date(2030, 12, 31)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = days.select("d", sunday_week(F.col("d")).alias("w"), month_name(F.col("d")).alias("m"))
    for d, w, m in got.collect():
        assert w == int(d.strftime("%U")), d
        assert m == d.strftime("%B"), d


def test_day_month_year_parsing(spark):
    texts = ["6/7/20", "06/07/20", "31/12/19", "1/1/18", "29/02/20", "29/02/19", "bad", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_month_year(F.col("t"))).collect()]
    assert got == [dt.date(2020, 7, 6), dt.date(2020, 7, 6), dt.date(2019, 12, 31),
                   dt.date(2018, 1, 1), dt.date(2020, 2, 29), None, None, None, None]


def _half_away(num: int, den: int, places: int, scale: int) -> float | None:
    if den == 0:
        return None
    exact = Decimal(num * scale) / Decimal(den)
    return float(exact.copy_abs().quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
                 .copy_sign(exact))


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(11)
    pairs = [(1005, 1000), (-1005, 1000), (1, 8), (3, 8), (-3, 8), (5, 0), (0, 7), (2, 3),
             (125, 10000), (-125, 10000), (10**15 + 5, 10**3)]
    pairs += [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    for places, scale in ((2, 1), (2, 100), (4, 1)):
        got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), places, scale)).collect()
        for n, d, r in got:
            assert r == _half_away(n, d, places, scale), (n, d, places, scale)


def test_text_cleaning_spellings(spark):
    # Made-up hand-entered values.
    values = ["20km", "13.4 km", " 25 ", "8KM", "27mins", "10minute", "null", "NULL", "", "n/a",
              "5.", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(
        number_without_units(null_if_missing(F.col("v"), ("null",)))).collect()]
    assert got == [20.0, 13.4, 25.0, 8.0, 27.0, 10.0, None, None, None, None, 5.0, 0.5, None]


def _decode(segment):
    if segment is None:
        return None, None
    if segment in ("", "null"):
        return "Unknown", "Unknown"
    last, first = segment[-1], segment[0]
    bands = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
    band = bands.get(last, None if last in "56789" else "Unknown")
    return band, {"C": "Couples", "F": "Families"}.get(first)


def test_segment_decoding_on_every_short_code(spark):
    from marketlens.functions.segments import age_band, demographic
    alphabet = ["C", "F", "X", "c", "0", "1", "2", "3", "4", "5", "9", " "]
    codes = [a + b for a in alphabet for b in alphabet] + alphabet + ["", "null", "NULL", None]
    df = spark.createDataFrame([(c,) for c in codes], "s string")
    got = df.select("s", age_band(F.col("s")), demographic(F.col("s"))).collect()
    for s, band, demo in got:
        assert (band, demo) == _decode(s), s


def test_rounded_ratio_rounds_once(spark):
    rng = random.Random(12)
    pairs = [(1_234_499_970, 10_000_000_000), (-1_234_499_970, 10_000_000_000), (5, 0), (None, 3), (3, None),
             (10 ** 26, 3 * 10 ** 25), (7, -8)]
    pairs += [(rng.randint(-10 ** 15, 10 ** 15), rng.randint(1, 10 ** 15)) for _ in range(300)]
    df = spark.createDataFrame([(str(i), None if n is None else str(n), None if d is None else str(d))
                                for i, (n, d) in enumerate(pairs)], "i string, n string, d string")
    whole = [F.col(c).cast("decimal(38,0)") for c in ("n", "d")]
    got = {int(r.i): r.ratio for r in df.select("i", rounded_ratio(*whole, 2, 100).alias("ratio")).collect()}
    for i, (n, d) in enumerate(pairs):
        if n is None or not d:
            assert got[i] is None
        else:
            exact = (Decimal(abs(n)) * 10_000 * 2 + abs(d)) // (2 * abs(d)) / 100
            assert got[i] == float(exact) * (1 if n * d >= 0 else -1)
