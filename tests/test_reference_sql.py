"""Jobs whose result can be stated in SQL agree row for row with that SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import os

import pytest

from aerostar.plans import queries as Q
from aerostar.plans.reference_sql import REFERENCE_SQL
from compare import diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    sf_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_dir):
        sf_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    job = getattr(Q, name)
    cols, n_spark, n_duck, only_spark, only_duck, n_os, n_od = diff(job(spark, sf_dir), sf_dir, REFERENCE_SQL[name])
    assert n_spark == n_duck
    assert (n_os, n_od) == (0, 0), f"{name}: only in Spark {only_spark}, only in DuckDB {only_duck}"
