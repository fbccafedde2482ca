"""Each job with expected-result SQL returns exactly the SQL's rows on the sf0.01 tables."""

import pytest

from tests.cases import SCHEMA_DRIVEN
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(SCHEMA_DRIVEN))
def test_matches_schema_driven_sql(spark, sf001, name):
    job, make_sql = SCHEMA_DRIVEN[name]
    assert_same_rows(job(spark, sf001), make_sql(sf001), sf001)
