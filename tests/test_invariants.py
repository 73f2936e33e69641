"""Laws that hold whatever the data: stage counts add up, results ignore input partitioning."""

from logtrail.operators import lifecycle as lc
from logtrail.operators import reservations as rv
from logtrail.plans import lifecycle
from logtrail.sources.logs import integration_raw_lines
from tests.conftest import normalized_rows


def _inputs(spark, d, parts=None):
    names = ["provisioning_logs", "billing_logs", "checklist_logs", "log_lines"]
    dfs = [spark.read.parquet(f"{d}/{n}.parquet") for n in names]
    if parts:
        dfs = [df.repartition(parts) for df in dfs]
    return dfs[0], dfs[1], dfs[2], integration_raw_lines(dfs[3])


def test_stage_counts_obey_the_law(spark, sf01):
    counts = {r.stage: r.n_rows for r in lifecycle.lifecycle_stage_counts(spark, sf01).collect()}
    assert counts["lifecycle"] == counts["provisioning"] + counts["billing"] + counts["tasks"] + counts["new_business"]
    assert counts["lifecycle"] == lifecycle.lifecycle_timeline(spark, sf01).count()
    fan = lifecycle.trace_fanout_skew(spark, sf01).agg({"n_joined": "sum"}).first()[0]
    assert fan == counts["joined"] == lifecycle.correlate_requests_by_trace(spark, sf01).count()


def test_timeline_ignores_input_partitioning(spark, sf01):
    one = lc.customer_lifecycle(*_inputs(spark, sf01, 1))
    many = lc.customer_lifecycle(*_inputs(spark, sf01, 7))
    assert normalized_rows(one.collect()) == normalized_rows(many.collect())


def test_delivery_outcomes_ignore_input_partitioning(spark, sf01):
    payloads = spark.read.parquet(f"{sf01}/reservation_payloads.parquet")
    one = rv.delivery_outcomes(rv.trace_records(rv.explode_payloads(payloads.repartition(1))))
    many = rv.delivery_outcomes(rv.trace_records(rv.explode_payloads(payloads.repartition(9))))
    assert normalized_rows(one.collect()) == normalized_rows(many.collect())


def test_repeated_payload_changes_nothing(spark, sf01):
    payloads = spark.read.parquet(f"{sf01}/reservation_payloads.parquet")
    from pyspark.sql import functions as F

    # The same payloads pasted again under new ids count once.
    again = payloads.withColumn("payload_id", F.col("payload_id") + F.lit(10**15))
    base = rv.delivery_outcomes(rv.trace_records(rv.explode_payloads(payloads)))
    doubled = rv.delivery_outcomes(rv.trace_records(rv.explode_payloads(payloads.unionByName(again))))
    assert normalized_rows(base.collect()) == normalized_rows(doubled.collect())
