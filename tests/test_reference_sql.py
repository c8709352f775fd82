"""Every job with reference SQL agrees with DuckDB running that SQL over the same stored tables."""

import importlib
import os

import pytest

from kpiforge.plans.sql import available, reference_sql
from tests.compare import assert_same

MODULES = [importlib.import_module(f"kpiforge.plans.{m}")
           for m in ("storefront", "orders", "attrition", "marketing", "experiments", "subscriptions", "campaigns", "price_ledger",
                     "recurring_revenue", "acquisition")]
JOBS = {name: getattr(m, f"run_{name}") for m in MODULES for name in available() if hasattr(m, f"run_{name}")}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("REFERENCE_TEST_SF", "sf0.001"))
    assert_same(JOBS[name](spark, tables), reference_sql(name), tables)
