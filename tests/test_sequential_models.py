"""Generated request lists against small one-at-a-time models of the same rules."""

from __future__ import annotations

from conftest import bundle, day, table, ts
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lastmile.operators import mutations

AS_OF = "2025-06-27 18:00:00"
STATUSES = {10: "in_progress", 11: "completed", 12: "scheduled"}
ISSUES = {1: "pending", 2: "refund", 3: " Pending"}


def _complete_model(reqs):
    done = {d: s == "completed" for d, s in STATUSES.items()}
    out = {}
    for rid, d in reqs:
        if d not in done:
            out[rid] = "not_found"
        elif done[d]:
            out[rid] = "already_completed"
        else:
            out[rid] = "completed"
            done[d] = True
    return out


def _resolve_model(reqs):
    state = {i: r.strip().lower() for i, r in ISSUES.items()}
    out = {}
    for rid, i, res in reqs:
        if i not in state:
            out[rid] = "unknown_issue"
        elif res not in ("resend", "refund", "partial_refund", "reinspect", "dismissed"):
            out[rid] = "invalid_resolution"
        elif state[i] != "pending":
            out[rid] = "not_pending"
        else:
            out[rid] = "ok"
            state[i] = res
    return out


SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.sampled_from([10, 11, 12, 13]), min_size=1, max_size=8))
def test_complete_matches_model(spark, targets):
    t = bundle(spark, deliveries=[{"delivery_id": d, "order_id": d, "vehicle_id": 1, "scheduled_date": day("2025-06-27"),
                                   "status": s} for d, s in STATUSES.items()])
    reqs = table(spark, "action_requests", [
        {"request_id": i + 1, "kind": "complete", "requested_at": ts(AS_OF), "requested_by": "d", "delivery_id": d}
        for i, d in enumerate(targets)
    ])
    got = {r.request_id: r.code for r in mutations.complete_deliveries(t, reqs, AS_OF).outcomes.collect()}
    assert got == _complete_model([(i + 1, d) for i, d in enumerate(targets)])
