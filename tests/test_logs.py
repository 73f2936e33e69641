import pytest

from logtrail.plans import logs as plans
from logtrail.sources.ingest import BRONZE_COLUMNS
from tests.conftest import assert_matches_sql

CASES = [
    ("late_log_arrivals", plans.LATE_LOG_ARRIVALS_SQL),
    ("ingested_file_summary", plans.INGESTED_FILE_SUMMARY_SQL),
    ("message_templates", plans.MESSAGE_TEMPLATES_SQL),
    ("trace_summary", plans.TRACE_SUMMARY_SQL),
    ("duplicate_log_lines", plans.DUPLICATE_LOG_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(plans, name)(spark, sf01), sf01, sql)


def test_distinct_properties_within_five_percent(spark, sf01):
    approx = plans.distinct_properties_daily_approx(spark, sf01)
    exact = plans.bronze(spark, sf01, ["time", "spid"]).filter("time IS NOT NULL AND spid IS NOT NULL")
    from pyspark.sql import functions as F

    exact = exact.groupBy("service", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("spid").alias("d")
    )
    rows = approx.join(exact, ["service", "day"], "full").collect()
    assert rows
    for r in rows:
        assert r.n_rows == r.n
        assert abs(r.approx_properties - r.d) <= max(1, -(-5 * r.d // 100))


def test_quarantine_reasons(spark):
    # Made-up log lines covering each check.
    lines = spark.createDataFrame(
        [
            ("f", 1, '{"time": "2024-01-01T00:00:00.000Z", "msg": "ok"}'),
            ("f", 2, '{"time": "2024-01-01 00:00:00", "msg": "no zone is fine"}'),
            ("f", 3, '{"time": "2024-01-01T00:0'),
            ("f", 4, "panic: runtime error"),
            ("f", 5, '{"msg": "no time"}'),
            ("f", 6, '{"time": null, "msg": "null time"}'),
            ("f", 7, '{"time": "yesterday", "msg": "x"}'),
            ("f", 8, '{"time": 1704067200, "msg": "x"}'),
            ("f", 9, '{"time": "2024-01-01T00:00:00Z"}'),
            ("f", 10, "   "),
            ("f", 11, "[1, 2]"),
        ],
        "file_path string, line_no long, value string",
    )
    from logtrail.operators.logs import quarantine_lines

    got = {r.line_no: r.reason for r in quarantine_lines(lines).collect()}
    assert got == {3: "not_json", 4: "not_json", 5: "no_time", 6: "no_time", 7: "bad_time",
                   8: "bad_time", 9: "no_msg", 11: "not_json"}


def test_quarantine_matches_reference_sql(spark, sf01):
    from logtrail.plans.logs import QUARANTINE_BAD_LOG_LINES_SQL

    assert_matches_sql(plans.quarantine_bad_log_lines(spark, sf01, table=None), sf01, QUARANTINE_BAD_LOG_LINES_SQL)


def test_lines_that_pass_go_on_to_bronze(spark, sf001):
    bad = plans.quarantine_bad_log_lines(spark, sf001, "test_quarantine", "test_checked")
    checked = spark.table("test_checked")
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").filter(r"value rlike '[^\\s]'")
    assert checked.count() + bad.count() == lines.count() and checked.count() > 0
    assert checked.filter("time is null or msg is null or record_file_path is null").count() == 0
    assert checked.columns == BRONZE_COLUMNS
