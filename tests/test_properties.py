"""Property tests: operators against plain NumPy/Python on random small inputs."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiforge.operators.quantiles import exact_quantiles
from kpiforge.operators.ranking import global_rank

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-100, 100, allow_nan=False)),
                  min_size=1, max_size=40)


@SETTINGS
@given(xs=values, probs=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, xs, probs):
    present = [x for x in xs if x is not None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    names = [f"q{i}" for i in range(len(probs))]
    for kwargs in ({}, {"in_memory_limit": 0, "rows_per_bucket": 5}):
        rows = exact_quantiles(df, "x", probs, names=names, **kwargs).collect()
        if not present:
            assert len(rows) == 1 and all(rows[0][n] is None for n in names)
            continue
        want = np.quantile(np.array(present), probs, method="linear")
        got = [rows[0][n] for n in names]
        assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 3), st.text("ab", min_size=0, max_size=3)), min_size=1, max_size=40,
                     unique=True))
def test_global_rank_matches_sorting(spark, keys):
    df = spark.createDataFrame(keys, "f int, k string")
    for per_bucket in (None, 4):
        ranked = global_rank(df, ["f", "k"], "r", rows_per_bucket=per_bucket).collect()
        order = [(r.f, r.k) for r in sorted(ranked, key=lambda r: r.r)]
        assert order == sorted(keys, key=lambda t: (t[0], t[1].encode()))
        assert sorted(r.r for r in ranked) == list(range(1, len(keys) + 1))
