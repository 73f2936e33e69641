"""Column expressions and folder rules, on values the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from logtrail.functions.text import is_blank, iso_timestamp, json_literal, least_first, whole_ms_between
from logtrail.sources.logs import path_in_service, service_glob


def test_iso_timestamp_reads_iso_text_only(spark):
    rows = [("2024-01-05T10:00:00.123Z",), ("2024-01-05 10:00:00",), ("2024-01-05T12:00:00+02:00",),
            ("12345",), ("yesterday",), (None,), ("2024-13-40T00:00:00Z",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(iso_timestamp(F.col("s")).alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 5, 10, 0, 0, 123000), dt.datetime(2024, 1, 5, 10, 0),
                       dt.datetime(2024, 1, 5, 10, 0)]
    assert got[3:] == [None, None, None, None]


def test_json_literal_escapes_like_a_json_encoder(spark):
    import json

    values = ['plain', 'quote " and \\ backslash', "new\nline\ttab\x01", "é 漢字 😀", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.q for r in df.select(json_literal(F.col("s")).alias("q")).collect()]
    assert got == [json.dumps(v, ensure_ascii=False) if v is not None else "null" for v in values]
    assert [json.loads(g) for g in got] == values


def test_blank_least_first_and_whole_ms(spark):
    df = spark.createDataFrame([("",), ("  \t",), (" x ",)], "s string")
    assert [r.b for r in df.select(is_blank(F.col("s")).alias("b")).collect()] == [True, True, False]
    pairs = spark.createDataFrame([("b", "x"), (None, "a"), ("a", None), ("a", "z")], "k string, v string")
    best = pairs.agg(F.min(least_first(F.col("k"), F.col("v"))).alias("m")).first().m
    assert (best.v0, best.v1) == ("a", "z")
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 999)
    t1 = dt.datetime(2024, 1, 1, 0, 0, 1, 998)
    ms = spark.createDataFrame([(t0, t1), (t1, t0)], "a timestamp, b timestamp").select(
        whole_ms_between(F.col("a"), F.col("b")).alias("ms")).collect()
    assert [r.ms for r in ms] == [999, -999]


def test_service_folders(spark):
    assert service_glob("/data/logs", "provisioning") == "/data/logs/svc-provisioning.*/2024/*/*/*/*"
    assert service_glob("/data/logs", "billing", None) == "/data/logs/svc-billing.core-api/*/*/*/*/*"
    paths = [
        "logs/svc-provisioning.api-4c7e1a/2024/01/02/03/f.json",
        "logs/svc-provisioning-legacy.api/2024/01/02/03/f.json",
        "logs/svc-provisioning.worker-b20f9d/2023/12/31/23/f.json",
        "logs/svc-billing.core-api/2024/01/02/03/f.json",
        "logs/svc-billing.core-api-canary/2024/01/02/03/f.json",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    prov = [r.p for r in df.filter(path_in_service(F.col("p"), "provisioning")).collect()]
    bill = [r.p for r in df.filter(path_in_service(F.col("p"), "billing")).collect()]
    assert prov == [paths[0]]
    assert bill == [paths[3]]


def test_json_object_is_strict(spark):
    from pyspark.sql import functions as F

    from logtrail.functions.text import json_object

    # Made-up lines: only the first two are exactly one JSON object.
    lines = ['{"a": 1}', ' {"a": {"b": []}} ', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', "[]", '[{"a": 1}]', "3", "", None]
    got = spark.createDataFrame([(v,) for v in lines], "v string").select(json_object(F.col("v")).alias("o")).collect()
    assert [r.o for r in got] == [*lines[:2], *[None] * 8]
