import random

import pytest

from auditlake.operators.graph import audit_overlap_groups, connected_components


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    random.seed(seed)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [(None, 3), (7, 7), (5, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_of_audits_is_one_group(spark):
    size = 5000
    order = random.Random(3).sample(range(size), size)
    audits = spark.createDataFrame([(i,) for i in range(size + 1)], "id long")
    units = [(order[i + k], i) for i in range(size - 1) for k in (0, 1)]
    bridge = spark.createDataFrame(units, "auditing_id long, planning_unit_id long")
    rows = audit_overlap_groups(audits, bridge).groupBy("group_id", "group_size").count().collect()
    assert {tuple(r) for r in rows} == {(0, size, size), (size, 1, 1)}
