"""Row-level security: which organisation nodes each user may see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.dates import parse_date_text
from auditlake.operators.findings import DEFAULT_AS_OF, open_findings


def replicate_join(small_rows: DataFrame, big_rows: DataFrame, buckets: int) -> DataFrame:
    """Pair every row of ``small_rows`` with every row of ``big_rows``.

    The pairs are the wanted result (for example every node for a global user), so the
    work is spread evenly instead: ``big_rows`` is hashed into ``buckets`` and each small
    row is copied once per bucket, giving an equi-join whose every key carries
    ``|small| x |big| / buckets`` pairs.
    """
    b = big_rows.withColumn("_bucket", F.pmod(F.xxhash64(*big_rows.columns), F.lit(buckets)))
    s = small_rows.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return s.join(b, "_bucket").drop("_bucket")


def default_grants(users: DataFrame, first_node: int = 101, n_nodes: int = 78) -> DataFrame:
    """Grants of active users: node ``first_node + id mod n_nodes``; users of the
    'Audit' department are global."""
    return users.where(F.col("is_active") == 1).select(
        F.col("id").alias("user_id"),
        (F.lit(first_node) + F.pmod(F.col("id"), F.lit(n_nodes))).alias("granted_node"),
        F.coalesce(F.col("department") == "Audit", F.lit(False)).alias("is_global"),
    )


def security_map(grants: DataFrame, closure: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct ``(user_id, node_id)``: granted subtrees plus every node for global users.

    ``closure`` holds nodes of ``nodes`` only, so global users need no subtrees and the
    large list of their nodes has no repeats to remove.
    """
    global_users = grants.where("is_global").select("user_id").distinct()
    other = F.col("grant.user_id").eqNullSafe(F.col("global.user_id"))
    local = grants.alias("grant").join(global_users.alias("global"), other, "left_anti")
    subtree = local.join(closure, F.col("granted_node") == F.col("ancestor_id")).select("user_id", "node_id").distinct()
    buckets = int(grants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everything = replicate_join(
        global_users,
        nodes.select(F.col("id").alias("node_id")).distinct(),
        buckets,
    )
    return subtree.unionByName(everything)


def visible_findings(
    grants: DataFrame, closure: DataFrame, nodes: DataFrame, contains_pu: DataFrame, issue: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Open and overdue findings that each user of ``security_map`` may see.

    A user sees a finding whose audit is linked to a node they may see; it counts once however
    many links there are.  Users with the same grants see the same, so figures are worked out
    once for each set of grants, not for each user, and from findings added up per audit.
    """
    ids = nodes.select(F.col("id").alias("node_id")).distinct()
    known = grants.join(ids, F.col("granted_node") == F.col("node_id"), "left").groupBy("user_id").agg(
        F.max("is_global").alias("is_global"), F.array_sort(F.collect_set("node_id")).alias("granted")
    )
    users = known.where("is_global or size(granted) > 0").select(
        "user_id", F.when(F.col("is_global"), "all").otherwise(F.array_join("granted", ",")).alias("view"), "is_global", "granted"
    )
    views = users.where("not is_global").select("view", "granted").distinct().select("view", F.explode("granted").alias("ancestor_id"))
    seen = views.join(closure, "ancestor_id").select("view", "node_id").unionByName(ids.select(F.lit("all").alias("view"), "node_id"))
    audits = seen.join(contains_pu, F.col("node_id") == F.col("planning_unit_id")).select("view", "auditing_id").distinct()
    per_audit = open_findings(issue).groupBy("auditing_id").agg(
        F.count(F.lit(1)).alias("n_open"), F.count_if(parse_date_text("due_date") < F.lit(as_of)).alias("n_overdue")
    )
    totals = audits.join(per_audit, "auditing_id").groupBy("view").agg(F.sum("n_open").alias("n_open"), F.sum("n_overdue").alias("n_overdue"))
    return users.join(totals, "view", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_open", "n_overdue")]
    )
