"""Property tests: the Spark parsers and exact rounding agree with plain-Python readings of the same rules."""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from opsight.functions.datetime_text import parse_clock_12h, parse_us_date


def python_us_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
        return None
    month, day, yy = (int(p) for p in text.split("/"))
    year = 1900 + yy if yy >= 70 else 2000 + yy
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


def python_clock(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9]) (AM|PM)", text or "")
    if not m or not 1 <= int(m.group(1)) <= 12:
        return None
    hour = int(m.group(1)) % 12 + (12 if m.group(4) == "PM" else 0)
    return f"{hour:02d}:{m.group(2)}:{m.group(3)}"


def _num(lo, hi):
    return st.integers(lo, hi).flatmap(lambda n: st.sampled_from([str(n), f"{n:02d}"]))


date_text = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", _num(0, 13), _num(0, 32), st.integers(0, 99).map(lambda y: f"{y:02d}")),
    st.text(alphabet="0123456789/- ", max_size=10),
    st.none(),
)

clock_text = st.one_of(
    st.builds(
        lambda h, m, s, a: f"{h}:{m}:{s}{a}",
        _num(0, 13),
        st.integers(0, 61).map(lambda v: f"{v:02d}"),
        st.integers(0, 61).map(lambda v: f"{v:02d}"),
        st.sampled_from([" AM", " PM", " am", "PM", "", " XM"]),
    ),
    st.text(alphabet="0123456789: APM", max_size=12),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=60))
def test_dates_match_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parse_us_date("raw")).collect()]
    assert got == [python_us_date(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clock_text, min_size=1, max_size=60))
def test_clock_times_match_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parse_clock_12h("raw")).collect()]
    assert got == [python_clock(v) for v in values]


def python_half_up(num, den, places):
    from fractions import Fraction

    if den == 0:
        return None
    value = Fraction(num, den) * 10**places
    sign = -1 if value < 0 else 1
    q = int(abs(value) + Fraction(1, 2))  # floor(|x| + 1/2): halves go away from zero
    return float(Fraction(sign * q, 10**places))


big = st.integers(-(2**62), 2**62)
small = st.integers(-1000, 1000)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(small, big), st.one_of(small.filter(bool), big.filter(bool))), min_size=1, max_size=40))
@example([(92_233_720_368_547_759, 1), (-(2**62), 3), (201, 200), (-1, 8)])  # a quotient beyond the long range
def test_ratio_half_up_matches_exact_fractions(spark, pairs):
    from pyspark.sql import functions as F

    from opsight.functions.exact import ratio_half_up

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r.p0, r.p2) for r in df.select(ratio_half_up("n", "d", 0).alias("p0"), ratio_half_up(F.col("n"), F.col("d"), 2).alias("p2")).collect()]
    for (n, d), pair in zip(pairs, got):
        for places, value in zip((0, 2), pair):
            want = python_half_up(n, d, places)
            if abs(want) * 10**places < 2**53:
                assert value == want  # exact
            else:
                # Rounding is exact; beyond 2**53 units the conversion to double may differ by one ulp.
                assert math.isclose(value, want, rel_tol=2**-52)
