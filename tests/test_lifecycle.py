import pytest

from logtrail.plans import lifecycle as plans
from tests.conftest import assert_matches_sql

CASES = [
    ("provisioning_events", plans.PROVISIONING_EVENTS_SQL),
    ("billing_events", plans.BILLING_EVENTS_SQL),
    ("task_events", plans.TASK_EVENTS_SQL),
    ("correlate_requests_by_trace", plans.CORRELATE_REQUESTS_BY_TRACE_SQL),
    ("new_business_events", plans.NEW_BUSINESS_EVENTS_SQL),
    ("lifecycle_stage_counts", plans.LIFECYCLE_STAGE_COUNTS_SQL),
    ("lifecycle_preview", plans.LIFECYCLE_PREVIEW_SQL),
    ("trace_fanout_skew", plans.TRACE_FANOUT_SKEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf01), sf01, sql)


def test_customer_lifecycle_saved_and_complete(spark, sf01):
    df = plans.customer_lifecycle(spark, sf01, table="lifecycle_under_test")
    assert_matches_sql(df, sf01, plans.CUSTOMER_LIFECYCLE_SQL)
    first = df.count()
    # A second run replaces the table instead of appending to it.
    again = plans.customer_lifecycle(spark, sf01, table="lifecycle_under_test")
    assert again.count() == first
