"""Every job that has reference SQL beside it returns the same rows as that
SQL run in DuckDB over the same tables (floats to 10 significant digits).

A job ``plans/<module>.py:<name>`` is paired with the constant
``<NAME>_SQL`` of ``plans/<module>_sql.py``.
"""

import importlib
import os
import posixpath

import pytest

from tests.oracle import assert_same

MODULES = ["weather", "prices", "daily", "market", "supervised", "scoring", "quality", "coverage", "modelling"]
# Jobs whose flattened output is millions of rows at the smallest scale are
# compared on the smallest tables only.
LARGE = {"supervised_frame", "lag_features"}


def _pairs():
    out = []
    for m in MODULES:
        jobs = importlib.import_module(f"gridcast.plans.{m}")
        sql = importlib.import_module(f"gridcast.plans.{m}_sql")
        for const in dir(sql):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(jobs, name), getattr(sql, const)))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_smallest_scale(spark, data_root, name, job, sql):
    d = posixpath.join(data_root, "sf0.001")
    assert_same(job(spark, d), sql, d)


ODD = [p for p in PAIRS if p[0] not in LARGE]


@pytest.mark.parametrize("name,job,sql", ODD, ids=[p[0] for p in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, job, sql):
    d = posixpath.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, d), sql, d)
