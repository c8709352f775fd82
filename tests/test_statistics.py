"""Statistical tests against known values and hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.functions.tails import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p
from kpiforge.operators.stats import (box_stats, chi_square_tests, correlation_matrix, crosstab, logistic_drivers,
                                      standardize, two_proportion_summary, welch_tests)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("x,k,p", [(7.04, 1, 0.00797), (20.82, 4, 0.00034), (2.9, 5, 0.715), (4.32, 1, 0.037667)])
def test_chi_square_tail_known_values(spark, x, k, p):
    # The statistics are given to two places only, so allow for that in the p-value.
    got = one(spark, chi_square_upper_p(F.lit(x), F.lit(k)))
    assert abs(got - p) <= max(5e-6, 2e-3 * p)


def test_chi_square_tail_exact_small_dof(spark):
    for x, k, want in [(3.0, 2, math.exp(-1.5)), (2.0, 4, math.exp(-1.0) * 2.0),
                       (1.0, 1, math.erfc(math.sqrt(0.5))), (5.0, 3, math.erfc(math.sqrt(2.5))
                                                            + math.sqrt(10.0 / math.pi) * math.exp(-2.5))]:
        assert math.isclose(one(spark, chi_square_upper_p(F.lit(x), F.lit(k))), want, rel_tol=1e-9)


def test_chi_square_tail_large_dof(spark):
    # Median of chi-square(2000) is close to 1999.33: the tail there is one half.
    assert abs(one(spark, chi_square_upper_p(F.lit(1999.3334), F.lit(2000))) - 0.5) < 1e-3


def test_normal_tail(spark):
    assert math.isclose(one(spark, normal_two_sided_p(F.lit(1.959963984540054))), 0.05, rel_tol=1e-8)
    assert one(spark, normal_two_sided_p(F.lit(0.0))) == pytest.approx(1.0, abs=1e-12)


def test_student_t_tail(spark):
    # Two-sided 5% point of t with 10 degrees of freedom.
    assert math.isclose(one(spark, student_t_two_sided_p(F.lit(2.228138851986274), F.lit(10.0))), 0.05, rel_tol=1e-7)


def test_chi_square_with_yates_on_two_by_two(spark):
    rows = [("a", "y")] * 30 + [("a", "n")] * 10 + [("b", "y")] * 20 + [("b", "n")] * 20
    df = spark.createDataFrame(rows, "v string, out string")
    r = chi_square_tests(df, ["v"], "out").first()
    assert r.dof == 1 and math.isclose(r.chi2, 4.32, rel_tol=1e-9)
    assert math.isclose(r.p_value, 0.037667, rel_tol=1e-4) and r.significant
    plain = chi_square_tests(df, ["v"], "out", yates=False).first()
    assert math.isclose(plain.chi2, 16 / 3, rel_tol=1e-9)


def test_chi_square_completes_the_grid_and_handles_single_level(spark):
    rows = [("a", "y"), ("a", "y"), ("b", "n"), ("c", "y"), ("c", "n"), (None, "y")]
    df = spark.createDataFrame(rows + [("z", None)], "v string, out string").withColumn("w", F.lit("k"))
    got = {r.variable: r for r in chi_square_tests(df, ["v", "w"], "out").collect()}
    assert got["v"].dof == 2
    assert got["w"].dof == 0 and got["w"].chi2 == 0.0 and got["w"].p_value == 1.0


def test_uncorrected_chi_square_equals_z_squared(spark):
    rows = [("control", 1)] * 40 + [("control", 0)] * 160 + [("treatment", 1)] * 60 + [("treatment", 0)] * 140
    df = spark.createDataFrame(rows, "arm string, converted int")
    z = two_proportion_summary(df, "arm", "converted").first().z
    chi = chi_square_tests(df, ["arm"], "converted", yates=False).first().chi2
    assert math.isclose(z * z, chi, rel_tol=1e-9)


def test_welch_matches_hand_computation(spark):
    rows = [(True, float(v)) for v in (1, 2, 3, 4)] + [(False, float(v)) for v in (2, 4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "g boolean, x double")
    r = welch_tests(df, ["x"], F.col("g")).first()
    assert math.isclose(r.t_stat, -2.251436, rel_tol=1e-6)
    assert math.isclose(r.dof, 5.520788, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.069134, rel_tol=1e-5)
    assert not r.significant


def test_ab_known_counts(spark):
    # Published aggregates of a checkout test: 489 of 5,200 control and 548 of 5,150 treatment users converted.
    rows = ([("control", 1)] * 489 + [("control", 0)] * (5200 - 489)
            + [("treatment", 1)] * 548 + [("treatment", 0)] * (5150 - 548))
    df = spark.createDataFrame(rows, "arm string, converted int")
    r = two_proportion_summary(df, "arm", "converted").first()
    assert round(r.z, 3) == 2.095 and round(r.p_value, 4) == 0.0361
    assert round(r.lift * 100, 2) == 1.24 and round(r.relative_lift * 100, 1) == 13.2
    assert round(r.ci_low * 100, 2) == 0.08 and round(r.ci_high * 100, 2) == 2.39


def test_swapping_arms_negates_z(spark):
    rows = [("control", 1)] * 30 + [("control", 0)] * 70 + [("treatment", 1)] * 45 + [("treatment", 0)] * 55
    df = spark.createDataFrame(rows, "arm string, converted int")
    a = two_proportion_summary(df, "arm", "converted", "control", "treatment").first()
    b = two_proportion_summary(df, "arm", "converted", "treatment", "control").first()
    assert math.isclose(a.z, -b.z, rel_tol=1e-12) and math.isclose(a.p_value, b.p_value, rel_tol=1e-9)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, None), (4.0, 5.0, 8.3)],
                               "a double, c double, b double")
    got = {(r.x, r.y): r.correlation for r in correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert len(got) == 9
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    want = np.corrcoef([1.0, 2.0, 4.0], [2.0, 4.1, 8.3])[0, 1]
    assert math.isclose(got[("a", "b")], want, rel_tol=1e-12) and got[("a", "b")] == got[("b", "a")]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "x double, k double")
    rows = standardize(df, ["x", "k"]).collect()
    assert sorted(r.z_x for r in rows) == pytest.approx([-math.sqrt(1.5), 0.0, math.sqrt(1.5)])
    assert all(r.z_k == 0.0 for r in rows)


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 6, 7, 8, 100)], "x double")
    r = box_stats(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.outliers, r.n) == (1.0, 8.0, 1, 9)


def test_crosstab_zero_fills(spark):
    df = spark.createDataFrame([("HR", "Yes"), ("HR", "Yes"), ("IT", "No"), (None, "No")], "d string, a string")
    got = {(r.d, r.a): r.n for r in crosstab(df, "d", "a", "n").collect()}
    assert got == {("HR", "Yes"): 2, ("HR", "No"): 0, ("IT", "Yes"): 0, ("IT", "No"): 1}


def test_logistic_matches_newton_optimum(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.5 * x[:, 1])))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), bool(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y boolean")
    got = {r.feature: r.coefficient for r in logistic_drivers(df, ["a", "b", "c"], F.col("y")).collect()}
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    xa = np.hstack([np.ones((400, 1)), z])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y)
        g[1:] += w[1:]
        h = (xa * (p * (1 - p))[:, None]).T @ xa
        h[1:, 1:] += np.eye(3)
        w -= np.linalg.solve(h, g)
    scale = np.abs(w[1:]).max()
    for name, want in zip("abc", w[1:]):
        assert abs(got[name] - want) <= 1e-5 * scale
