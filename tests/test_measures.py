"""Exact rounding of ratios and means, checked against Python's Decimal."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.functions.text import normal_form, normal_form_py


def reference_pct(num: Decimal, den: Decimal, places=2, factor=100):
    """100 x num / den at 60 significant digits, then rounded half up (away from zero)."""
    if den == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        return (Decimal(factor) * num / den).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_half_cent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00")),
         (None, Decimal("1.00"))],
        "p decimal(12,2), s decimal(12,2)",
    )
    got = [r[0] for r in df.select(M.pct("p", "s")).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), None, None]


def test_money_mean_of_one_and_one_cent(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "x decimal(12,2)")
    assert df.agg(M.money_mean(F.sum("x"), F.count("x"))).first()[0] == Decimal("1.01")
    neg = spark.createDataFrame([(Decimal("-1.00"),), (Decimal("-1.01"),)], "x decimal(12,2)")
    assert neg.agg(M.money_mean(F.sum("x"), F.count("x"))).first()[0] == Decimal("-1.01")


cents = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_pct_matches_exact_rational_rounding(spark, pairs):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "p decimal(12,2), s decimal(12,2)")
    got = [r[0] for r in df.select(M.pct("p", "s")).collect()]
    want = [reference_pct(p, s) for p, s in rows]
    assert got == want


def test_days_mean_rounds_to_one_place(spark):
    df = spark.createDataFrame([(5,), (4,), (5,), (5,)], "d int")
    assert df.agg(M.days_mean(F.sum("d"), F.count("d"))).first()[0] == Decimal("4.8")
    assert Decimal("4.75").quantize(Decimal("0.1"), ROUND_HALF_UP) == Decimal("4.8")


def test_normal_form_ignores_case_accents_and_trailing_blanks(spark):
    # Made-up spellings of one place and one code.
    df = spark.createDataFrame([("Perú ",), ("PERU",), ("peru",), ("Bjørn",), ("ab-1 ",)], "s string")
    got = [r[0] for r in df.select(normal_form("s")).collect()]
    assert got == ["PERU", "PERU", "PERU", "BJORN", "AB-1"]
    assert normal_form_py("Perú ") == "PERU"
