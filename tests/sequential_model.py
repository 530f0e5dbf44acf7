"""Plain-Python, one-edit-at-a-time versions of the record-edit rules, used
to check the set-based Spark job."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = "\t\n\x0b\x0c\r \x85\xa0                　"
EMAIL = re.compile(r"[^@%s]+@[^@%s]*\.[A-Za-z]{2,}" % (re.escape(WS), re.escape(WS)))
PHONE = re.compile(r"[0-9 ()+\-]{10,20}")
NUMBER = re.compile(r"[\t\n\x0b\x0c\r ]*(-?[0-9]+(\.[0-9]+)?)[\t\n\x0b\x0c\r ]*")
DATE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                  r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?")
INTEGER = re.compile(r"[\t\n\x0b\x0c\r ]*(-?[0-9]+)[\t\n\x0b\x0c\r ]*")


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"))


def parse_body(body):
    """(parsed, keys in order, values as text) of a JSON body."""
    if body is None:
        return False, None, None
    try:
        obj = json.loads(body, object_pairs_hook=lambda pairs: pairs)
    except ValueError:
        return False, None, None
    if not isinstance(obj, list) or (obj and not isinstance(obj[0], tuple)):
        return False, None, None
    keys = [k for k, _ in obj]
    values = {}
    for k, v in obj:
        values[k] = as_text(v)
    return True, keys, values


def number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    try:
        value = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e13") else None


def date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def integer(text):
    if text is None:
        return None
    m = INTEGER.fullmatch(text)
    return int(m.group(1)) if m else None


def length_outside(value, lo, hi):
    if value is None:
        return False
    n = len(value)
    return (lo is not None and n < lo) or (hi is not None and n > hi)


def missing(value):
    return value is None or value == ""


def borrower_reason(r, doc_taken, mail_taken):
    checks = [
        (missing(r["name"]), "name.required"),
        (length_outside(r["name"], 2, 100), "name.length"),
        (missing(r["email"]), "email.required"),
        (r["email"] is not None and not EMAIL.fullmatch(r["email"]), "email.invalid"),
        (missing(r["phone"]), "phone.required"),
        (r["phone"] is not None and not PHONE.fullmatch(r["phone"]), "phone.invalid"),
        (missing(r["document"]), "document.required"),
        (length_outside(r["document"], 11, 18), "document.length"),
        (r["address"] == "", "address.empty"),
        (length_outside(r["address"], None, 200), "address.length"),
        (r["notes"] == "", "notes.empty"),
        (length_outside(r["notes"], None, 500), "notes.length"),
        (r["status"] is not None and r["status"] not in ("active", "inactive", "blocked"), "status.invalid"),
        (doc_taken(r["document"]), "document.duplicate"),
        (mail_taken(r["email"]), "email.duplicate"),
    ]
    return next((reason for failed, reason in checks if failed), None)


def ledger_reason(r, client_ok, loan_ok):
    checks = [
        (r["type"] not in ("income", "expense"), "type.invalid"),
        (r["amount"] is None or r["amount"] <= 0, "amount.positive"),
        (missing(r["description"]), "description.required"),
        (length_outside(r["description"], 3, 200), "description.length"),
        (missing(r["category"]), "category.required"),
        (length_outside(r["category"], None, 50), "category.length"),
        (r["txn_date"] is None, "txn_date.required"),
        (r["client_id"] is not None and not client_ok(r["client_id"]), "client_id.not_found"),
        (r["loan_id"] is not None and not loan_ok(r["loan_id"]), "loan_id.not_found"),
    ]
    return next((reason for failed, reason in checks if failed), None)


BORROWER_KEYS = ("name", "email", "phone", "document", "address", "notes", "status")
LEDGER_KEYS = ("type", "amount", "description", "category", "date", "client_id", "loan_id")


def record_edits(edits, borrowers, ledger, loans):
    """edits: dicts with seq, user_id, target, record_id, body (op 'update').
    borrowers/ledger/loans: lists of dicts as stored.  Returns {seq: reason}."""
    b_state = {(b["user_id"], b["client_id"]): dict(b) for b in borrowers}
    x_state = {(x["user_id"], x["txn_id"]): dict(x) for x in ledger}
    docs, mails = {}, {}
    for b in borrowers:
        docs.setdefault(b["document"], set()).add(b["client_id"])
        mails.setdefault(b["email"], set()).add(b["client_id"])
    client_keys = {(b["user_id"], b["client_id"]) for b in borrowers}
    loan_keys = {(lo["user_id"], lo["loan_id"]) for lo in loans}
    out = {}
    for e in sorted(edits, key=lambda e: e["seq"]):
        key = (e["user_id"], e["record_id"])
        state = b_state if e["target"] == "borrower" else x_state
        allowed = BORROWER_KEYS if e["target"] == "borrower" else LEDGER_KEYS
        if key not in state:
            out[e["seq"]] = "record_id.not_found"
            continue
        parsed, keys, values = parse_body(e["body"])
        if not parsed:
            out[e["seq"]] = "body.malformed"
            continue
        unknown = [k for k in keys if k not in allowed]
        if unknown:
            out[e["seq"]] = unknown[0] + ".unknown"
            continue
        merged = dict(state[key])
        if e["target"] == "borrower":
            for k in BORROWER_KEYS:
                if values.get(k) is not None:
                    merged[k] = values[k]
            rid = e["record_id"]

            def taken(index, value):
                return value is not None and bool(index.get(value, set()) - {rid})

            reason = borrower_reason(merged, lambda v: taken(docs, v), lambda v: taken(mails, v))
        else:
            conv = {"type": lambda v: v, "amount": number, "description": lambda v: v,
                    "category": lambda v: v, "date": date, "client_id": integer, "loan_id": integer}
            field = {"date": "txn_date"}
            for k in LEDGER_KEYS:
                if values.get(k) is not None:
                    merged[field.get(k, k)] = conv[k](values[k])
            user = e["user_id"]
            reason = ledger_reason(merged, lambda c: (user, c) in client_keys,
                                   lambda lo: (user, lo) in loan_keys)
        out[e["seq"]] = reason
        if reason is None:
            if e["target"] == "borrower":
                for index, field in ((docs, "document"), (mails, "email")):
                    index[state[key][field]].discard(e["record_id"])
                    index.setdefault(merged[field], set()).add(e["record_id"])
            state[key] = merged
    return out
