"""Masked copies: no personal data, and one pseudonym for one person."""

from auditlake.operators import masking
from auditlake.plans import loading
from auditlake.sources import publish


def test_equal_emails_share_a_pseudonym_that_needs_the_secret(spark):
    # emails and secrets made up for the test
    rows = [(1, " Ann@corp.example ", "Ann", 3), (2, "ann@CORP.example", "A.", None), (3, "bob@corp.example", None, 1), (4, None, "x", 1), (5, "", "y", 1)]
    table = spark.createDataFrame(rows, "id long, Email string, firstname string, n int")

    def people(secret):
        return {r.id: r.Email for r in masking.mask(table, secret).collect()}

    got = people("s1")
    assert got[1] == got[2] and got[4] is None and len({got[1], got[3], got[5]}) == 3
    assert got == people("s1") and not set(got.values()) & (set(people("s2").values()) - {None})
    masked = masking.mask(table, "s1")
    assert masked.where("firstname is not null").count() == 0 and masked.schema == table.schema
    assert [r.n for r in masked.orderBy("id").collect()] == [r[3] for r in rows]


def test_copies_hold_all_rows_and_plans_no_secret(spark, sf0001, tmp_path):
    secret = "made-up-secret"
    got = loading.publish_masked_copy(spark, sf0001, secret, str(tmp_path))
    counts = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").count() for name in loading.MASKED_TABLES}
    assert {r.table_name: r["count"] for r in got.groupBy("table_name").count().collect()} == counts
    assert got.where("person like '%@%'").count() == 0
    assert got.where("table_name = 'account_snapshot' and id is not null").count() == 0
    emails = spark.read.parquet(f"{sf0001}/wal_user.parquet").selectExpr("id", "lower(trim(email)) as email").where("email is not null")
    users = got.where("table_name = 'wal_user'").join(emails, "id").selectExpr("count(distinct email) as e", "count(distinct person) as p").first()
    assert users.e == users.p
    plan = masking.mask(spark.read.parquet(f"{sf0001}/wal_user.parquet"), secret)._jdf.queryExecution().toString()
    assert secret not in plan and "keyed_hash" in plan
    assert publish.read_published(spark, f"{tmp_path}/issue").where("finding_title is not null or action_description is not null").count() == 0
