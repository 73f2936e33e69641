"""Cleaned logs, known errors and endpoint health against plain Python over the same tables."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from logtrail.operators import logs as ops
from logtrail.plans import logs

FOLDERS = ["sf0.01", "odd"]


def _rank(values, percent):
    """The exact percentile by nearest rank."""
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def _bronze(spark, folder):
    for service, name in logs.BRONZE_TABLES.items():
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            yield service, r


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_record_is_kept_once(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    copies = defaultdict(list)
    for service, r in _bronze(spark, folder):
        copies[(service, *r[:-2])].append((r.processed_date, r.record_file_path))
    got = logs.clean_service_logs(spark, folder, "clean_logs_test").collect()
    assert len(got) == len(copies)
    for r in got:
        same = copies[tuple(r)[:24]]
        assert (r.n_copies, r.processed_date, r.record_file_path) == (len(same), *min(same))


def test_shipping_rows_again_changes_only_their_number(spark, sf001):
    bronze = logs.bronze(spark, sf001, logs.BRONZE_COLUMNS)
    fields = logs.BRONZE_COLUMNS[:-2]
    once, twice = (ops.each_record_once(df, fields) for df in (bronze, bronze.unionByName(bronze.filter("level >= 50"))))
    assert once.drop("n_copies").exceptAll(twice.drop("n_copies")).isEmpty() and once.count() == twice.count()
    assert twice.agg({"n_copies": "sum"}).first()[0] == bronze.count() + bronze.filter("level >= 50").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_signatures_equal_plain_grouping(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for service, r in _bronze(spark, folder):
        if r.err and re.search(r"\S", r.err, re.ASCII):
            lines = r.err.split("\n")
            first = next(line for line in lines if line.strip(" \t\r\x0b\x0c"))
            error = " ".join("<*>" if re.search("[0-9]", w) else w for w in re.split(r"[ \t\r\x0b\x0c]+", first) if w)
            frames = [line.strip(" \t\r\x0b\x0c") for line in lines if re.match(r"[ \t\r\x0b\x0c]*at ", line)]
            groups[(service, error, re.sub("[0-9]+", "#", frames[0]) if frames else None)].append(r)
    got = {(r.service, r.error, r.frame): r for r in logs.error_signatures(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r, times = got[key], [x.time for x in rows if x.time]
        seen = [(x.time, x.kubernetes_container_image) for x in rows if x.time and x.kubernetes_container_image is not None]
        assert r.n_rows == len(rows) and r.n_properties == len({x.spid for x in rows} - {None, ""})
        assert (r.first_time, r.last_time) == ((min(times), max(times)) if times else (None, None))
        assert r.first_image == (min(seen)[1] if seen else None)


def test_traces_without_a_frame(spark):
    """Made-up traces: none, indented, with blank lines first, and with ``at`` inside a line only."""
    errs = ["Boom 12 at dawn", " \n\n Error: x\r\n\t at a.js:10:2 \n at b.js:3", "Error: x\nat a.js:7:99", "  \n", None]
    rows = [("s", e, "p", None, None) for e in errs]
    got = ops.error_signatures(spark.createDataFrame(rows, "service string, err string, spid string, time timestamp, kubernetes_container_image string"))
    assert sorted((r.error, r.frame, r.n_rows) for r in got.collect()) == [("Boom <*> at dawn", None, 1), ("Error: x", "at a.js:#:#", 2)]


def test_endpoints_and_percentiles(spark):
    """Percentiles equal the nearest rank below 100 values and are within a hundredth of it above."""
    day = dt.datetime(2024, 5, 1, 12)
    rows = [(f"n{n}", day, f"GET /a/{n} 200 {(i * 7919) % 1009}", None) for n in [*range(1, 100), 5000] for i in range(n)]
    rows += [
        ("x", day, "GET /v1/users/12ab-4/x9z/7 404", "12.5"), ("x", day, "GET /v1/users/3/x9z/ff00 503 8", "soon"), ("x", day, "GET /v1/users/3/x9z/ff00 200 8", None),
        ("x", day, "GET /beef?id=1 200", None), ("x", None, "GET /a 200", None), ("x", day, "GET  /a 200", None), ("x", day, "GET /a 200 1\n", None), ("x", day, "get /a 200", None), ("x", day, None, "1"),
    ]
    got = {(r.service, r.endpoint): tuple(r)[3:] for r in ops.endpoint_health(spark.createDataFrame(rows, "service string, time timestamp, msg string, response_time string")).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "x"} == {"GET /v1/users/{id}/x9z/{id}": (3, 1, 1, 8.0, 12.5), "GET /beef?id=1": (1, 0, 0, None, None)}
    for n in [*range(1, 100), 5000]:
        values = [(i * 7919) % 1009 for i in range(n)]
        p50, p95 = got[(f"n{n}", "GET /a/{id}")][3:]
        if n < 100:
            assert (p50, p95) == (_rank(values, 50), _rank(values, 95)), n
        else:
            assert all(abs(sum(v <= p for v in values) / n - t) < 0.01 for p, t in ((p50, 0.5), (p95, 0.95)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_requests_of_all_services_are_counted(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    pattern = re.compile(r"([A-Z]+) (/[^ \t\n\r\x0b\x0c]*) ([0-9]{3})(?: [0-9]+(?:\.[0-9]+)?)?")
    want = defaultdict(int)
    for service, r in _bronze(spark, folder):
        if r.time and pattern.fullmatch(r.msg or ""):
            want[service] += 1
    got = defaultdict(int)
    for r in logs.endpoint_health_daily(spark, folder).collect():
        got[r.service] += r.n_requests
    assert got.pop("bridge", 0) > 0 or folder.endswith("odd")
    assert got == want
