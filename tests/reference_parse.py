"""A plain sequential model of payload decoding, used to check the Spark decoder."""

from __future__ import annotations

import datetime
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_STR_FIELDS = ("id", "type", "vendor_name", "client_name", "date")
_Q = Decimal("0.0001")
_LIMIT = Decimal("100000000000000")


def _is_num(x):
    return isinstance(x, (int, float, Decimal)) and not isinstance(x, bool)


def _dec(x):
    if x is None:
        return None
    try:
        d = Decimal(str(x)).quantize(_Q, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise ValueError("does not fit")
    if abs(d) >= _LIMIT:
        raise ValueError("does not fit")
    return d


def _date(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def decode(payload):
    """Return (outcome, fields dict or None)."""
    if payload is None:
        return "empty", None
    text = payload.strip(" \t\r\n").replace("```json", "").replace("```", "")
    try:
        v = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "malformed", None
    if v in ({}, [], None, False, "") or (_is_num(v) and v == 0):
        return "empty", None
    if not isinstance(v, dict):
        return "malformed", None
    for f in _STR_FIELDS:
        if v.get(f) is not None and not isinstance(v[f], str):
            return "malformed", None
    for f in ("total", "confidence_score"):
        if v.get(f) is not None and not _is_num(v[f]):
            return "malformed", None
    items = v.get("items")
    out_items = None
    try:
        total = _dec(v.get("total"))
        if items is not None:
            if not isinstance(items, list):
                return "malformed", None
            out_items = []
            for it in items:
                if not isinstance(it, dict):
                    return "malformed", None
                name = it.get("name")
                if name is not None and not isinstance(name, str):
                    return "malformed", None
                for f in ("qty", "price"):
                    if it.get(f) is not None and not _is_num(it[f]):
                        return "malformed", None
                out_items.append((name, _dec(it.get("qty")), _dec(it.get("price"))))
    except ValueError:
        return "malformed", None
    cs = v.get("confidence_score")
    return "parsed", {
        "id": v.get("id"), "type": v.get("type"), "vendor_name": v.get("vendor_name"),
        "client_name": v.get("client_name"), "doc_date": _date(v.get("date")),
        "total": total, "confidence_score": None if cs is None else float(cs),
        "items": out_items,
    }
