"""The jobs with expected-result SQL also agree on the odd copy (NULLs, repeats, repeated keys)."""

import os

import pytest
from tests.cases import SCHEMA_DRIVEN
from tests.oracle import assert_same_rows


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.mark.parametrize("name", sorted(SCHEMA_DRIVEN))
def test_odd_schema_driven(spark, odd, name):
    job, make_sql = SCHEMA_DRIVEN[name]
    assert_same_rows(job(spark, odd), make_sql(odd), odd)
