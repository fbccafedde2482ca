"""Approximate dashboards, overlap groups and learned estimates, against exact answers."""

import duckdb
import pytest
from pyspark.sql import functions as F

from auditlake.operators import learn
from auditlake.plans import reports as rp
from auditlake.sources.tables import SourceTables


def _duck(sf):
    con = duckdb.connect()
    for t in ("contains_pu", "auditing"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return con


def test_sample_per_division_sizes_and_determinism(spark, sf001):
    from pyspark.sql import functions as F

    from auditlake.operators.organisation import audit_division_bridge, finding_divisions
    from auditlake.sources.tables import SourceTables

    t = SourceTables(spark, sf001)
    bridge = audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)
    membership = finding_divisions(t.issue.select(F.col("id").alias("finding_id"), "auditing_id"), bridge)
    sizes = {r[0]: r[1] for r in membership.groupBy("division").count().collect()}
    allowed = {(r[0], r[1]) for r in membership.select("division", "finding_id").collect()}
    a = rp.sample_findings_for_review(spark, sf001, k=25, seed=1).collect()
    b = rp.sample_findings_for_review(spark, sf001, k=25, seed=1).collect()
    c = rp.sample_findings_for_review(spark, sf001, k=25, seed=2).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
    per = {}
    for division, finding in a:
        assert (division, finding) in allowed
        per.setdefault(division, set()).add(finding)
    assert {d: len(v) for d, v in per.items()} == {d: min(25, n) for d, n in sizes.items()}


@pytest.mark.slow
def test_models_take_any_number_of_categories(spark, sf001):
    t = SourceTables(spark, sf001)
    many = t.issue.withColumn("severity", F.concat(F.lit("level "), F.col("id") % 200))
    features = learn.finding_features(many, t.auditing, t.guideline)
    assert learn.predict_overdue(features).scores.count() > 0
    assert learn.estimate_close_days(features).scores.count() > 0
