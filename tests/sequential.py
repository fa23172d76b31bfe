"""One-request-at-a-time models of the workflows, used as the tests' ground truth."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd


def _none(v):
    return None if pd.isna(v) else v


def load(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return [{k: _none(v) for k, v in row.items()} for row in df.to_dict("records")]


def once(rows: list[dict], key: str = "id") -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def admission(bookings, slots, members, cutoff):
    rows = once(bookings)
    stored = [r for r in rows if r["booked_at"] < cutoff]
    requests = sorted((r for r in rows if r["booked_at"] >= cutoff), key=lambda r: (r["booked_at"], r["id"]))
    cap = {s["id"]: s["capacity"] for s in slots}
    known = {m["id"] for m in members}
    seats = Counter(r["slot_id"] for r in stored if r["slot_id"] is not None)
    pairs = {(r["member_id"], r["slot_id"]) for r in stored if r["member_id"] is not None and r["slot_id"] is not None}
    outcomes, admitted = {}, []
    for r in requests:
        m, s = r["member_id"], r["slot_id"]
        if s in cap and seats[s] >= cap[s]:
            out = "FULL"
        elif m is not None and s is not None and (m, s) in pairs:
            out = "DUPLICATE"
        elif (m is not None and m not in known) or (s is not None and s not in cap):
            out = "UNKNOWN_REFERENCE"
        else:
            out = "ADMITTED"
            if s is not None:
                seats[s] += 1
            if m is not None and s is not None:
                pairs.add((m, s))
            admitted.append(r)
        outcomes[r["id"]] = out
    return stored, admitted, outcomes


def maintenance(stored, admitted, slots, classes, machines, threshold=10):
    class_ids = {c["id"] for c in classes}
    class_of = {s["id"]: s["class_id"] for s in slots if s["class_id"] in class_ids}
    branch_of = {s["id"]: s["branch_id"] for s in slots}
    count = Counter(class_of[r["slot_id"]] for r in stored if r["slot_id"] in class_of)
    free = defaultdict(list)
    for m in sorted(machines, key=lambda m: m["id"]):
        if m["state_id"] == 1 and m["branch_id"] is not None:
            free[m["branch_id"]].append(m["id"])
    events = {}
    for r in admitted:
        if r["slot_id"] not in class_of:
            continue
        c = class_of[r["slot_id"]]
        count[c] += 1
        if count[c] >= threshold:
            b = branch_of[r["slot_id"]]
            machine = free[b].pop(0) if b is not None and free[b] else None
            events[r["id"]] = (c, count[c], b, machine)
    return events


def _status_end(memberships, member):
    ends = [m["end_date"] for m in memberships if m["member_id"] == member]
    return max(ends) if ends else None


def cancellations(desk_requests, bookings, slots, memberships, as_of):
    import datetime as dt

    requests = sorted(once([r for r in desk_requests if r["kind"] == "cancel"], "request_id"),
                      key=lambda r: r["request_id"])
    booked = {b["id"]: b for b in once(bookings)}
    slot_of = {s["id"]: s for s in slots}
    latest = {}
    for m in memberships:
        if m["member_id"] is not None:
            latest[m["member_id"]] = max(latest.get(m["member_id"], m["end_date"]), m["end_date"])
    gone, out = set(), {}
    for r in requests:
        b = booked.get(r["booking_id"]) if r["booking_id"] is not None else None
        slot = slot_of.get(b["slot_id"]) if b is not None and b["slot_id"] is not None else None
        requester = r["member_id"]
        if b is None or r["booking_id"] in gone or b["member_id"] is None or slot is None:
            res = "NOT_FOUND"
        else:
            start = dt.datetime.combine(slot["class_date"], dt.time()) + dt.timedelta(seconds=int(slot["start_time"]))
            end = latest.get(requester) if requester is not None else None
            if requester is not None and requester != b["member_id"]:
                res = "NOT_OWNER"
            elif start <= as_of:
                res = "ALREADY_STARTED"
            elif start - as_of < dt.timedelta(hours=24):
                res = "TOO_LATE"
            elif requester is None or end is None or end < as_of.date():
                res = "MEMBERSHIP_INACTIVE"
            else:
                res = "CANCELLED"
                gone.add(r["booking_id"])
        out[r["request_id"]] = res
    return out


def registrations(desk_requests, members, branches, plans):
    def too_long(v, n):
        return v is not None and len(v.rstrip(" ")) > n

    requests = sorted(once([r for r in desk_requests if r["kind"] == "signup"], "request_id"),
                      key=lambda r: r["request_id"])
    emails = {m["email"] for m in members if m["email"] is not None}
    branch_ids = {b["id"] for b in branches}
    plan_ids = {p["id"] for p in plans}
    next_id = max(m["id"] for m in members)
    out = {}
    for r in requests:
        if too_long(r["name"], 100) or too_long(r["email"], 100) or too_long(r["phone"], 15):
            res = "TOO_LONG"
        elif r["name"] is None or r["email"] is None or r["birth_date"] is None:
            res = "MISSING_FIELD"
        elif r["email"] in emails:
            res = "DUPLICATE_EMAIL"
        elif r["branch_id"] is not None and r["branch_id"] not in branch_ids:
            res = "UNKNOWN_BRANCH"
        elif r["plan_id"] is None or r["plan_id"] not in plan_ids:
            res = "UNKNOWN_PLAN"
        else:
            res = "REGISTERED"
            emails.add(r["email"])
            next_id += 1
        out[r["request_id"]] = (res, next_id if res == "REGISTERED" else None)
    return out


def front_desk(t, cutoff, threshold=10):
    """All requests handled one at a time on live tables; ``t`` maps table names to rows.

    Returns ``{(kind, request_id): (outcome, member_id, machine_id)}`` and the bookings left.
    """
    import datetime as dt

    asked = {(r["kind"], r["request_id"]): r for r in t["desk_requests"] if r["kind"] in ("signup", "cancel")}
    queue = [(r["submitted_at"], 0 if kind == "signup" else 1, i, r) for (kind, i), r in asked.items()]
    booked = once(t["bookings"])
    queue += [(b["booked_at"], 2, b["id"], b) for b in booked if b["booked_at"] >= cutoff]
    bookings = {b["id"]: b for b in booked if b["booked_at"] < cutoff}
    seats = Counter(b["slot_id"] for b in bookings.values())
    pairs = Counter((b["member_id"], b["slot_id"]) for b in bookings.values())
    slots, classes = {s["id"]: s for s in t["slots"]}, {c["id"] for c in t["classes"]}
    plans, branches = {p["id"]: p for p in t["plans"]}, {b["id"] for b in t["branches"]}
    members, emails = {m["id"] for m in t["members"]}, {m["email"] for m in t["members"]}
    ends = {}
    for m in t["memberships"]:
        ends[m["member_id"]] = max(ends.get(m["member_id"], m["end_date"]), m["end_date"])
    free = defaultdict(list)
    for m in sorted(t["machines"], key=lambda m: m["id"]):
        if m["state_id"] == 1 and m["branch_id"] is not None:
            free[m["branch_id"]].append(m["id"])

    def class_of(slot_id):
        found = slots[slot_id]["class_id"] if slot_id in slots else None
        return found if found in classes else None

    popular = Counter(class_of(b["slot_id"]) for b in bookings.values())
    next_member, out = max(members, default=0), {}
    for at, kind, i, r in sorted(queue, key=lambda q: q[:3]):
        member, machine = None, None
        if kind == 0:
            long = any(r[c] is not None and len(r[c].rstrip(" ")) > n for c, n in (("name", 100), ("email", 100), ("phone", 15)))
            if long:
                res = "TOO_LONG"
            elif None in (r["name"], r["email"], r["birth_date"]):
                res = "MISSING_FIELD"
            elif r["email"] in emails:
                res = "DUPLICATE_EMAIL"
            elif r["branch_id"] is not None and r["branch_id"] not in branches:
                res = "UNKNOWN_BRANCH"
            elif r["plan_id"] not in plans:
                res = "UNKNOWN_PLAN"
            else:
                res, next_member = "REGISTERED", next_member + 1
                member = next_member
                members.add(member)
                emails.add(r["email"])
                end = at.date() + dt.timedelta(days=int(plans[r["plan_id"]]["duration_days"]))
                ends[member] = max(ends.get(member, end), end)
        elif kind == 1:
            b, who = bookings.get(r["booking_id"]), r["member_id"]
            if b is None or b["member_id"] is None or b["slot_id"] not in slots:
                res = "NOT_FOUND"
            else:
                slot = slots[b["slot_id"]]
                start = dt.datetime.combine(slot["class_date"], dt.time()) + dt.timedelta(seconds=int(slot["start_time"]))
                if who is not None and who != b["member_id"]:
                    res = "NOT_OWNER"
                elif start <= at:
                    res = "ALREADY_STARTED"
                elif start - at < dt.timedelta(hours=24):
                    res = "TOO_LATE"
                elif who is None or who not in ends or ends[who] < at.date():
                    res = "MEMBERSHIP_INACTIVE"
                else:
                    res = "CANCELLED"
                    del bookings[b["id"]]
                    seats[b["slot_id"]] -= 1
                    pairs[b["member_id"], b["slot_id"]] -= 1
                    popular[class_of(b["slot_id"])] -= 1
        else:
            m, s = r["member_id"], r["slot_id"]
            if s in slots and seats[s] >= slots[s]["capacity"]:
                res = "FULL"
            elif m is not None and s is not None and pairs[m, s] > 0:
                res = "DUPLICATE"
            elif (m is not None and m not in members) or (s is not None and s not in slots):
                res = "UNKNOWN_REFERENCE"
            else:
                res, bookings[i] = "ADMITTED", r
                seats[s] += 1
                pairs[m, s] += 1
                if class_of(s) is not None:
                    popular[class_of(s)] += 1
                    if popular[class_of(s)] >= threshold and free[slots[s]["branch_id"]]:
                        machine = free[slots[s]["branch_id"]].pop(0)
        out[("signup", "cancel", "booking")[kind], i] = (res, member, machine)
    return out, sorted(bookings)


def rebookings(stored, admitted, outcomes, t):
    """Refused requests given the next session one at a time: ``{booking_id: (slot_id, new_slot_id)}``."""
    import datetime as dt

    held = Counter(b["slot_id"] for b in stored + admitted)
    pairs = {(b["member_id"], b["slot_id"]) for b in stored + admitted}
    before, names, members = set(pairs), {c["id"]: c["name"] for c in t["classes"]}, {m["id"] for m in t["members"]}
    starts = {s["id"]: dt.datetime.combine(s["class_date"], dt.time()) + dt.timedelta(seconds=int(s["start_time"])) for s in t["slots"]}
    slots, alike = {s["id"]: s for s in t["slots"]}, defaultdict(list)
    for s in sorted(t["slots"], key=lambda s: (starts[s["id"]], s["id"])):
        if s["branch_id"] is not None and s["class_id"] in names:
            alike[s["branch_id"], names[s["class_id"]]].append(s)
    asked, out = set(), {}
    for b in sorted((b for b in once(t["bookings"]) if outcomes.get(b["id"]) == "FULL"), key=lambda b: (b["booked_at"], b["id"])):
        m, refused = b["member_id"], slots[b["slot_id"]]
        if m not in members or (m, refused["id"]) in before or (m, refused["id"]) in asked:
            continue
        asked.add((m, refused["id"]))
        new = next((
            s["id"] for s in alike[refused["branch_id"], names.get(refused["class_id"])]
            if starts[s["id"]] > max(starts[refused["id"]], b["booked_at"]) and held[s["id"]] < s["capacity"] and (m, s["id"]) not in pairs
        ), None)
        if new is not None:
            held[new] += 1
            pairs.add((m, new))
        out[b["id"]] = (refused["id"], new)
    return out
