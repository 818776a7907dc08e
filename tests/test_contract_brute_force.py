"""The contract checks against a plain-Python validator over whole tables."""

import json
import math
from collections import Counter

import pytest

from orderlake.operators import contract
from orderlake.plans.messages import messages
from orderlake.schemas import CATEGORIES, STATUSES

REQUIRED = contract.REQUIRED
DECLARED = contract.DECLARED


class Malformed(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Malformed(name)


def parse(raw: bytes | None):
    if raw is None:
        raise Malformed("null")
    try:
        text = raw.decode("utf-8")
        return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError, Malformed) as exc:
        raise Malformed(str(exc)) from exc


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integer(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def errors_of(raw):
    try:
        obj = parse(raw)
    except Malformed:
        return [("$", "malformed")]
    if not isinstance(obj, dict):
        return [("$", "type")]
    out = [("$", "required") for k in REQUIRED if k not in obj]
    for k in DECLARED:
        if k not in obj:
            continue
        v = obj[k]
        ok = is_integer(v) if k == "quantity" else is_number(v) if k in ("unit_price", "total_amount") else isinstance(v, str)
        if not ok:
            out.append((f"$.{k}", "type"))
    for k in ("order_id", "buyer_id", "seller_id", "product_id"):
        if isinstance(obj.get(k), str) and len(obj[k]) == 0:
            out.append((f"$.{k}", "minLength"))
    for k, allowed in (("category", CATEGORIES), ("status", STATUSES)):
        if k in obj and not (isinstance(obj[k], str) and obj[k] in allowed):
            out.append((f"$.{k}", "enum"))
    for k, low in (("quantity", 1), ("unit_price", 0), ("total_amount", 0)):
        if k in obj and is_number(obj[k]) and obj[k] < low:
            out.append((f"$.{k}", "minimum"))
    if set(obj) - set(DECLARED):
        out.append(("$", "additionalProperties"))
    return out


def decoded_of(raw):
    try:
        obj = parse(raw)
    except Malformed:
        return None
    if not isinstance(obj, dict):
        return None
    row = {}
    for k in DECLARED:
        v = obj.get(k)
        if v is None:
            row[k] = None
        elif k == "quantity":
            if not is_integer(v) or not (-(2**31) <= v < 2**31):
                return None
            row[k] = int(v)
        elif k in ("unit_price", "total_amount"):
            if not is_number(v):
                return None
            row[k] = float(v)
        elif not isinstance(v, str):
            return None
        else:
            row[k] = v
    return row


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    m = messages(spark, odd_dir)
    return m, {(r.partition, r.offset): r.value for r in m.select("partition", "offset", "value").collect()}


def test_errors_match_brute_force(table):
    m, raw = table
    got = {(r.partition, r.offset): sorted((e.path, e.rule) for e in r.errors) for r in contract.validate_messages(m).collect()}
    want = {k: sorted(errors_of(None if v is None else bytes(v))) for k, v in raw.items()}
    assert got == want


def test_error_lines_and_labels(table):
    m, raw = table
    lines = Counter((r.partition, r.offset, r.order_id, r.path, r.rule) for r in contract.validation_errors(m).collect())
    want = Counter()
    for (p, o), v in raw.items():
        b = None if v is None else bytes(v)
        try:
            obj = parse(b)
            label = obj["order_id"] if isinstance(obj, dict) and isinstance(obj.get("order_id"), str) else "N/A"
        except Malformed:
            label = "N/A"
        for path, rule in errors_of(b):
            want[(p, o, label, path, rule)] += 1
    assert lines == want


def test_each_check_matches_brute_force(table):
    m, raw = table
    per_rule = {
        "type": contract.check_types,
        "minLength": contract.check_min_length,
        "enum": contract.check_enum,
        "minimum": contract.check_minimum,
    }
    expected = {k: errors_of(None if v is None else bytes(v)) for k, v in raw.items()}
    for rule, check in per_rule.items():
        got = Counter((r.partition, r.offset, r.path, r.rule) for r in check(m).collect())
        want = Counter((p, o, path, r) for (p, o), errs in expected.items() for path, r in errs if r == rule)
        assert got == want, rule
    missing = Counter((r.partition, r.offset, r.missing_key) for r in contract.check_required(m).collect())
    want_missing = Counter()
    for (p, o), v in raw.items():
        try:
            obj = parse(None if v is None else bytes(v))
        except Malformed:
            continue
        if isinstance(obj, dict):
            for k in REQUIRED:
                if k not in obj:
                    want_missing[(p, o, k)] += 1
    assert missing == want_missing
    extra = {(r.partition, r.offset): r.extra_keys for r in contract.check_no_extra_fields(m).collect()}
    want_extra = {}
    for (p, o), v in raw.items():
        try:
            obj = parse(None if v is None else bytes(v))
        except Malformed:
            continue
        if isinstance(obj, dict) and set(obj) - set(DECLARED):
            want_extra[(p, o)] = sorted(set(obj) - set(DECLARED))
    assert extra == want_extra
