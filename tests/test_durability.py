"""Late arrivals, storage on clusters, layout-independent samples, many rank buckets and removal of staged copies."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kpiforge import session
from kpiforge.operators import ranking, sampling
from kpiforge.plans import storefront


def test_cluster_without_shared_folder_is_refused():
    made = SimpleNamespace(sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077"),
                           conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(made)


def test_sample_of_ties_does_not_depend_on_layout(spark, monkeypatch):
    rows = spark.range(40).select(F.lit("same").alias("key"), (F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    layouts = [rows.repartition(n, "b") for n in (1, 3, 8)]
    draw = lambda df: sorted(tuple(r) for r in sampling.sample_rows(df, "key", n=9).collect())
    expected = draw(rows)
    assert all(draw(df) == expected for df in layouts)
    monkeypatch.setattr(sampling, "TOP_K_LIMIT", 0)
    assert draw(rows) == expected


@pytest.mark.parametrize("buckets", [16, 1024])
def test_rank_over_many_buckets(spark, buckets):
    rows = spark.range(4096).select((F.col("id") * 7919 % 4096).alias("v"))
    ranked = ranking.global_rank(rows, ["v"], rows_per_bucket=4096 // buckets, n_rows=4096)
    assert ranked.where("rank != v + 1").count() == 0


def test_staged_copies_can_be_released(spark, data_root):
    storefront.run_rfm_metrics(spark, f"{data_root}/sf0.001").count()
    staged = [p.replace("file:", "") for p in session._RELEASABLE]
    assert staged and all(os.path.isdir(p) for p in staged)
    session.release_stages(spark)
    assert not any(os.path.exists(p) for p in staged)
