"""Plain Python simulations of the order and application state machines.

They replay each key's events one by one in (ts, seq, event_id) order, firing
deadlines between events, exactly as the rules read. Tests compare the Spark
jobs with them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

SEC = dt.timedelta(seconds=1)


def _by_key(rows, key):
    groups = defaultdict(list)
    seen = set()
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        groups[r[key]].append(r)
    for evs in groups.values():
        evs.sort(key=lambda r: (r["ts"], r["seq"], r["event_id"]))
    return groups


def order_model(rows, as_of):
    """rows: dicts of order_event columns. Returns {order_id: state dict}."""
    out = {}
    for oid, evs in _by_key([r for r in rows if r["ts"] <= as_of], "order_id").items():
        creates = [e for e in evs if e["kind"] == "create"]
        if not creates:
            continue
        c = creates[0]
        st = {"status": "Created", "buyer": None, "shot": None, "await": "accept", "deadline": c["ts"] + 5 * SEC}
        ledger = []
        started = False
        for e in evs:
            if e is c:
                started = True
                continue
            if not started:
                continue
            if st["deadline"] is not None and st["deadline"] < e["ts"]:
                _fire(st, ledger)
            if st["deadline"] is None:
                break
            k = e["kind"]
            if k == "accept":
                st["buyer"] = e["buyer"]
                st["status"] = "Accepted"
                st["shot"] = None
                if st["await"] == "accept":
                    st["status"] = "FoundsHeld"
                    ledger.append(("hold", e["ts"]))
                    st["await"] = "buyer"
                    st["deadline"] = e["ts"] + 30 * SEC
            elif k == "buyer_confirm" and st["status"] == "FoundsHeld":
                st["status"] = "ConfirmedByBuyer"
                st["shot"] = e["screenshot_url"]
                st["await"] = "seller"
                st["deadline"] = e["ts"] + 30 * SEC
            elif k == "seller_confirm" and st["status"] == "ConfirmedByBuyer":
                st["status"] = "Completed"
                ledger.append(("transfer", e["ts"]))
                st["deadline"] = None
        if st["deadline"] is not None and st["deadline"] <= as_of:
            _fire(st, ledger)
        if st["status"] in ("Created", "Cancelled"):
            st["buyer"] = None
            st["shot"] = None
        out[oid] = {
            "order_id": oid,
            "status": st["status"],
            "final": st["status"] in ("Cancelled", "Stuck", "Completed"),
            "seller": c["seller"],
            "buyer": st["buyer"],
            "screenshot_url": st["shot"],
            "amount": c["amount"],
            "currency": c["currency"],
            "ledger": ledger,
        }
    return out


def _fire(st, ledger):
    if st["await"] == "accept":
        st["status"] = "Cancelled"
    elif st["await"] == "buyer":
        st["status"] = "Cancelled"
        ledger.append(("release", st["deadline"]))
    elif st["await"] == "seller":
        if st["status"] == "ConfirmedByBuyer":
            st["status"] = "Stuck"
        ledger.append(("release", st["deadline"]))
    st["deadline"] = None


def application_model(rows, as_of):
    """rows: dicts of application_event columns. Returns {application_id: record dict}."""
    out = {}
    for aid, evs in _by_key([r for r in rows if r["ts"] <= as_of], "application_id").items():
        starts = [e for e in evs if e["kind"] == "start"]
        if not starts:
            continue
        s = starts[0]
        rec = {
            "application_id": aid, "step": 0, "email": s["email"], "info": None, "travel_history": None,
            "documents": None, "paid": None, "submission": None, "score": None, "approved": None,
            "cancelled": False, "cancel_reason": None, "modified_at": s["ts"], "ended": False,
        }
        state = {"confirmed_at": None, "left": [2, 3, 4, 5, 6], "scored": False}
        email_deadline = s["ts"] + 60 * SEC

        def timers_until(t, inclusive):
            # Fire any timer due before an event at t (or at or before t when closing).
            due = []
            if state["confirmed_at"] is None:
                due.append((email_deadline, "Email not confirmed"))
            elif state["left"]:
                due.append((state["confirmed_at"] + 900 * SEC, "Form timeout"))
            for when, reason in due:
                if when < t or (inclusive and when <= t):
                    rec.update(cancelled=True, cancel_reason=reason, step=9, modified_at=when, ended=True)
                    return True
            return False

        started = False
        for e in evs:
            if e is s:
                started = True
                continue
            if not started:
                continue
            if rec["ended"] or timers_until(e["ts"], inclusive=False):
                break
            k = e["kind"]
            step = rec["step"]
            applied = True
            if k == "confirm_email":
                rec["step"] = 1
                if state["confirmed_at"] is None:
                    state["confirmed_at"] = e["ts"]
            elif k == "add_primary_info" and step <= 3:
                rec.update(info=e["info"], step=2)
            elif k == "add_travel_record" and step <= 3:
                rec["travel_history"] = [e["record"]] + (rec["travel_history"] or [])
            elif k == "travel_recording_finished" and step <= 3:
                rec["step"] = 3
            elif k == "upload_documents" and step == 3:
                rec.update(documents=e["documents"], step=4)
            elif k == "service_fee_paid" and step == 4:
                rec.update(paid=True, step=5)
            elif k == "add_submission_data" and step == 5:
                rec.update(submission=e["submission"], step=6)
            elif k == "add_score" and step == 6:
                rec.update(score=e["score"], step=7)
                first, state["scored"] = not state["left"] and not state["scored"], not state["left"]
                if first and (e["score"] is None or e["score"] < 75):
                    rec.update(approved=False, step=8, ended=True)
            elif k == "final_decision" and step == 7:
                rec.update(approved=e["approved"], step=8)
            elif k == "delivered" and step == 8:
                rec.update(step=9, ended=not state["left"])
            elif k == "cancel":
                rec.update(cancelled=True, cancel_reason="User cancelled", step=9, ended=True)
            else:
                applied = False
            if applied:
                rec["modified_at"] = e["ts"]
                if state["confirmed_at"] is not None and state["left"][:1] == [rec["step"]]:
                    state["left"].pop(0)
        if not rec["ended"]:
            timers_until(as_of, inclusive=True)
        out[aid] = rec
    return out
