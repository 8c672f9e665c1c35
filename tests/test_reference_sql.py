"""Every job with reference SQL returns the same rows as the SQL, on the odd-rows tables and at sf0.001."""

import os

import pytest

import oracle
from tillflow.plans import documents, documents_sql, invoicing, invoicing_sql, reporting, reporting_sql

CASES = [(invoicing, name, sql) for name, sql in invoicing_sql.BY_QUERY.items()] + \
        [(reporting, name, sql) for name, sql in reporting_sql.BY_QUERY.items()] + \
        [(documents, name, sql) for name, sql in documents_sql.BY_QUERY.items()]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def location(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def con(location):
    return oracle.duck(location)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, location, con, module, name, sql):
    oracle.assert_same(getattr(module, name)(spark, location), con, sql)
