import pytest

from logtrail.plans import properties as plans
from tests.conftest import assert_matches_sql

CASES = [
    ("customer_milestones", plans.CUSTOMER_MILESTONES_SQL),
    ("onboarding_funnel", plans.ONBOARDING_FUNNEL_SQL),
    ("account_properties", plans.ACCOUNT_PROPERTIES_SQL),
    ("task_progress", plans.TASK_PROGRESS_SQL),
    ("properties_without_billing", plans.PROPERTIES_WITHOUT_BILLING_SQL),
    ("billing_without_provisioning", plans.BILLING_WITHOUT_PROVISIONING_SQL),
    ("billing_plan_changes", plans.BILLING_PLAN_CHANGES_SQL),
    ("property_activity_sessions", plans.PROPERTY_ACTIVITY_SESSIONS_SQL),
    ("lifecycle_monthly_rollup", plans.LIFECYCLE_MONTHLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf01), sf01, sql)


def _union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, s in edges:
        ra, rs = find(("account", a)), find(("property", s))
        if ra != rs:
            parent[ra] = rs
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        least = min(n[1] for n in nodes if n[0] == "property")
        for n in nodes:
            out[n] = (least, len(nodes))
    return out


def test_customer_groups_equal_union_find(spark, sf01):
    edges = [(r.accountId, r.spid) for r in plans.account_properties(spark, sf01).collect()]
    want = _union_find_groups(edges)
    got = {(r.node_type, r.node_id): (r.group_id, r.group_size) for r in plans.customer_groups(spark, sf01).collect()}
    assert got == want


def test_customer_groups_chain(spark):
    # A chain a1-p3-a2-p2-a3-p1 is one group labelled by its least property.
    edges = spark.createDataFrame(
        [("a1", "p3"), ("a2", "p3"), ("a2", "p2"), ("a3", "p2"), ("a3", "p1"), ("b", "q")],
        "accountId string, spid string",
    )
    from logtrail.operators.graph import connected_components

    got = {(r.node_type, r.node_id): (r.group_id, r.group_size) for r in connected_components(edges).collect()}
    assert got[("account", "a1")] == ("p1", 6)
    assert got[("property", "p3")] == ("p1", 6)
    assert got[("account", "b")] == ("q", 2)


def test_components_end_once_no_neighbour_has_a_lesser_label(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    from logtrail.operators.graph import components

    saved, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *args: saved.append(self.columns) or checkpoint(self, *args))
    star = spark.createDataFrame([(0, i) for i in range(1, 6)], "a long, b long")
    assert {tuple(r) for r in components(star).collect()} == {(i, 0) for i in range(6)}
    assert len(saved) == 3  # the edges, the first labels and one look at the neighbours
