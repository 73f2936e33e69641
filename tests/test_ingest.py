"""Ingestion of JSON log files into bronze tables, on files the tests write."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from logtrail.sources import ingest
from logtrail.sources.logs import service_glob


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_schema_on_read_rules(spark, tmp_path):
    root = str(tmp_path)
    # Made-up log lines with mistyped fields, a repeated key and a broken line.
    _write(root, "logs/svc-billing.core-api/2024/01/02/03/f.json", [
        '{"time": 1704067200, "msg": "number time", "level": "30"}',
        '{"time": "2024-01-01 10:00:00", "msg": "a", "msg": "b", "level": 30.0}',
        "",
        '{"time": "2024-01-01T10:00:00.5+02:00", "msg": "z", "level": 50, "statusCode": 200, "extra": 1}',
        '{"time": "2024-01-01T10:00:00Z", "Msg": "case", "responseTime": {"ms": 1}}',
        "panic: not json",
        '[{"msg": "first"}, {"msg": "second"}]',
        "[]",
        '{"msg": "cut short"} and more',
        '{"msg": "two"} {"msg": "objects"}',
    ])
    df = ingest.to_bronze(ingest.read_log_files(spark, service_glob(f"{root}/logs", "billing"), streaming=False), root)
    assert df.columns == ingest.BRONZE_COLUMNS
    rows = sorted(df.select("msg", "time", "level", "status_code", "response_time", "record_file_path").collect(),
                  key=lambda r: repr(r.msg))
    path = "logs/svc-billing.core-api/2024/01/02/03/f.json"
    rows = [tuple(json.dumps(json.loads(v)) if str(v).startswith("{") else v for v in r) for r in rows]
    assert rows == sorted([
        ("number time", None, None, None, None, path),
        ("b", dt.datetime(2024, 1, 1, 10, 0), None, None, None, path),
        ("z", dt.datetime(2024, 1, 1, 8, 0, 0, 500000), 50, "200", None, path),
        (None, dt.datetime(2024, 1, 1, 10, 0), None, None, '{"ms": 1}', path),
        *[(None, None, None, None, None, path)] * 5,
    ], key=lambda r: repr(r[0]))
    assert df.filter(F.col("processed_date").isNull()).count() == 0


def test_rerun_reads_only_new_files_and_ignores_rewrites(spark, tmp_path):
    root = str(tmp_path / "files")
    first = "logs/svc-provisioning.api-1/2024/01/01/00/a.json"
    _write(root, first, ['{"time": "2024-01-01T00:00:00Z", "msg": "one"}'])
    _write(root, "logs/svc-provisioning-legacy.api/2024/01/01/00/x.json", ['{"msg": "decoy"}'])
    _write(root, "logs/svc-provisioning.api-1/2023/12/31/23/old.json", ['{"msg": "last year"}'])
    glob = service_glob(f"{root}/logs", "provisioning")
    ckpt = str(tmp_path / "ckpt")
    table = "bronze_rerun_test"
    kwargs = dict(root=root, location=str(tmp_path / "table"))
    ingest.ingest_service(spark, glob, table, ckpt, extra_columns={"run": F.lit(1)}, **kwargs)
    _write(root, "logs/svc-provisioning.worker-2/2024/02/01/00/b.json", ['{"msg": "two"}', '{"msg": "three"}'])
    _write(root, first, ['{"msg": "rewritten"}'])
    ingest.ingest_service(spark, glob, table, ckpt, extra_columns={"run": F.lit(2)}, **kwargs)
    ingest.ingest_service(spark, glob, table, ckpt, extra_columns={"run": F.lit(3)}, **kwargs)
    got = sorted((r.run, r.msg) for r in spark.table(table).select("run", "msg").collect())
    assert got == [(1, "one"), (2, "three"), (2, "two")]
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props.get("quality") == "bronze"


def test_small_files_give_the_same_lines_from_the_same_files(spark, tmp_path):
    root = str(tmp_path / "files")
    folder = "logs/svc-integration.raw/2024/01/02"
    # Made-up lines: a blank one, one with a carriage return, and a last one without a line break.
    for name, text in {"03/a.json": "one\n\n two \r\n", "03/b.json": "\n", "04/c.json": "", "04/d.json": "last"}.items():
        _write(root, f"{folder}/{name}", [])
        with open(f"{root}/{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    _write(root, f"{folder}/high.json", ["a level too high"])
    _write(root, f"{folder}/05/06/deep.json", ["a level too deep"])
    expected = sorted([("one", "03/a.json"), ("", "03/a.json"), (" two \r", "03/a.json"), ("", "03/b.json"), ("last", "04/d.json")])
    for small in (True, False):
        table = f"raw_lines_small_{small}"
        ingest.ingest_raw_lines(spark, f"{root}/logs", table, str(tmp_path / f"ckpt-{small}"),
                                location=str(tmp_path / f"table-{small}"), small_files=small)
        assert sorted((r.value, r.record_file_path.removeprefix(f"{folder}/")) for r in spark.table(table).collect()) == expected


def test_files_are_listed_by_folder(spark, tmp_path):
    root = str(tmp_path / "files")
    for i in range(40):
        _write(root, f"logs/svc-billing.core-api/2024/01/02/03/{i}.json", ['{"msg": "one"}'])
    lines = ingest.stream_lines(spark, service_glob(f"{root}/logs", "billing"), small_files=True)
    source = lines._jdf.queryExecution().logical().collectLeaves().head().dataSource()
    assert source.options().apply("path").endswith("/2024/*/*/*")
