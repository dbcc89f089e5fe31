import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.functions import dates as D
from receivables.functions import text as X


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


# Date texts as hand-typed sources deliver them, malformed ones on purpose.
STRICT_CASES = {
    "2025-1-5": dt.date(2025, 1, 5),
    "2025-01-05": dt.date(2025, 1, 5),
    "2025-06-01 10:00:00": None,
    "2025-02-30": None,
    "20250407": None,
    "07/04/2025": None,
    "0000-00-00": None,
    "0000-01-01": None,
    " 2025-01-01": None,
    "2025-01-01 ": None,
    "12025-01-01": None,
    "2025-001-01": None,
    "": None,
    "abc": None,
}

LENIENT_CASES = {
    "2025-1-5": dt.date(2025, 1, 5),
    "2025-06-01 10:00:00": dt.date(2025, 6, 1),
    " 2025-01-01": dt.date(2025, 1, 1),
    "\t2025-01-01x": dt.date(2025, 1, 1),
    "2025-02-30": None,
    "20250407": None,
    "07/04/2025": None,
    "0000-00-00": None,
    "0000-01-01": None,
    "": None,
}


def test_strict_and_lenient_dates(spark):
    rows = list(STRICT_CASES) + [k for k in LENIENT_CASES if k not in STRICT_CASES] + [None]
    df = spark.createDataFrame([(v,) for v in rows], "v string").select(
        "v", D.strict_date("v").alias("s"), D.lenient_date("v").alias("l"), D.issued_state("v").alias("state")
    )
    got = {r["v"]: (r["s"], r["l"], r["state"]) for r in df.collect()}
    for text, expected in STRICT_CASES.items():
        assert got[text][0] == expected, text
    for text, expected in LENIENT_CASES.items():
        assert got[text][1] == expected, text
    assert got[None] == (None, None, "missing")
    assert got[""][2] == "missing"
    assert got["2025-02-30"][2] == "rejected"
    assert got["2025-1-5"][2] == "ok"


def test_typed_dates_are_their_own_date(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 15, 11, 0, 1),)], "v timestamp_ntz")
    row = df.select(
        D.strict_date("v", T.TimestampNTZType()).alias("s"),
        D.issue_age_days("v", T.TimestampNTZType(), "2026-03-02 11:00:00").alias("age"),
    ).first()
    assert row["s"] == dt.date(2026, 1, 15)
    assert row["age"] == 45


def test_age_of_timestamps_rounds_down(spark):
    cases = {
        dt.datetime(2026, 1, 15, 11, 0, 0): 46,
        dt.datetime(2026, 1, 15, 11, 0, 1): 45,
        dt.datetime(2026, 3, 2, 12, 0, 0): -1,
        dt.datetime(2026, 3, 5, 0, 0, 0): -3,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v timestamp_ntz").select(
        "v", D.issue_age_days("v", T.TimestampNTZType(), "2026-03-02 11:00:00").alias("age")
    )
    assert {r["v"]: r["age"] for r in df.collect()} == cases


@settings(max_examples=25, deadline=None)
@given(
    issued=st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)),
    as_of=st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)),
)
def test_age_matches_python(spark, issued, as_of):
    expected = math.floor((as_of - dt.datetime.combine(issued, dt.time())).total_seconds() / 86400)
    text = f"{issued.year:04d}-{issued.month}-{issued.day}"
    got = _one(spark, text, lambda c: D.issue_age_days(c, T.StringType(), as_of))
    assert got == expected


def test_year_ranges_merge_consecutive_years():
    assert D.year_ranges([2026, 2025, 2028]) == [
        (dt.date(2025, 1, 1), dt.date(2027, 1, 1)),
        (dt.date(2028, 1, 1), dt.date(2029, 1, 1)),
    ]


def test_status_matching_ignores_case_and_accents_only(spark):
    cases = {
        "PENDIENTE": (True, False),
        "Pendiénte": (True, False),
        "pendiente": (True, False),
        "PENDIENTE ": (False, False),
        "PENDIENTE  ": (False, False),
        "COBRADA TOTAL": (False, True),
        "cobrada parcial": (False, True),
        "COBRADA  TOTAL": (False, False),
        "Cobrada Parcial.": (False, False),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string").select(
        "s",
        F.coalesce(X.is_pending("s"), F.lit(False)).alias("p"),
        F.coalesce(X.is_collected("s"), F.lit(False)).alias("c"),
    )
    got = {r["s"]: (r["p"], r["c"]) for r in df.collect()}
    assert got.pop(None) == (False, False)
    assert got == cases


def test_names(spark):
    df = spark.createDataFrame(
        [("Ríos", "Ana"), (None, "Ana"), ("Sosa", None), (" Paz", "Leo Ian")], "last string, first string"
    ).select(X.display_name("last", "first").alias("d"), X.full_name("last", "first").alias("f"))
    assert [tuple(r) for r in df.collect()] == [
        ("Ríos, Ana", "Ríos, Ana"),
        ("None, Ana", None),
        ("Sosa, None", None),
        (" Paz, Leo Ian", " Paz, Leo Ian"),
    ]
