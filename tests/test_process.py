"""Fate of new-business requests and the map of onboarding steps, against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from logtrail.plans import lifecycle, properties

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fates_account_for_every_request(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    from logtrail.operators import lifecycle as lc

    lines = spark.read.parquet(f"{folder}/log_lines.parquet").filter("file_path LIKE 'logs/svc-integration.raw/%'")
    requests = lc.raw_new_business_requests(lines, "file_path", "line_no").collect()
    spids = defaultdict(set)
    for r in lifecycle.provisioning_events(spark, folder).collect():
        spids[r.trace_token].add(r.spid)
    spids.pop(None, None)

    def order(spid, r):
        return tuple((v is None, v or "") for v in (spid, r.accountId, r.opportunityId, r.msg))

    kept = {}
    for r in requests:
        for spid in spids.get(r.traceToken, ()):
            kept[r.time_text] = min(kept.get(r.time_text, order(spid, r)), order(spid, r))
    want = Counter()
    for r in requests:
        pairs = [order(spid, r) for spid in spids.get(r.traceToken, ())]
        fate = "no_token" if r.traceToken is None else "no_provisioning" if not pairs else "kept" if kept[r.time_text] in pairs else "merged"
        want[(r.file_path, r.line_no, r.accountId, r.opportunityId, fate)] += 1
    got = lifecycle.new_business_request_audit(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == want
    assert len(kept) == lifecycle.new_business_events(spark, folder).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_equals_plain_ordering(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    steps = defaultdict(set)
    for r in lifecycle.lifecycle_timeline(spark, folder).collect():
        if r.spid and r.time:
            known = {"Provisioned nxs property product": r.msg, "Created property billing plan": r.msg, "Completed task": f"Completed task: {r.taskCode or ''}"}
            steps[r.spid].add((r.time, known.get(r.msg, "New business")))
    moves = defaultdict(list)
    for spid, found in steps.items():
        ordered = [(None, None), *sorted(found), (None, None)]
        for (t, a), (u, b) in zip(ordered, ordered[1:], strict=False):
            moves[(a, b)].append((spid, (u - t).total_seconds() / 3600 if t and u else None))
    got = {(r.from_step, r.to_step): r for r in properties.onboarding_process_map(spark, folder).collect()}
    assert set(got) == set(moves)
    for key, pairs in moves.items():
        r, hours = got[key], sorted(h for _, h in pairs if h is not None)
        assert (r.n_transitions, r.n_properties) == (len(pairs), len({s for s, _ in pairs}))
        for value, percent in ((r.p50_hours, 50), (r.p90_hours, 90)):
            if not hours:
                assert value is None
            elif len(hours) < 100:
                assert value == pytest.approx(hours[-(-percent * len(hours) // 100) - 1])
    entered, left = Counter(), Counter()
    for (a, b), r in got.items():
        left[a] += r.n_transitions
        entered[b] += r.n_transitions
    assert left == entered
