"""Plain sequential models of the ledger rules, used as brute-force checks."""

from __future__ import annotations


def fifo(invoice_lines, receipt_lines):
    """invoice_lines: (side, seq, line_no, parent_id, item, qty) ; receipt_lines:
    (side, seq, line_no, receipt_id, item, qty).  Returns dict keyed by
    (side, seq, line_no) -> (invoice_seq, invoice_line_no, invoice_id, fulfilled, status)
    or None for orphans.  Applies events one by one in arrival order."""
    events = [(s, q, 0, ln, p, it, qty) for s, q, ln, p, it, qty in invoice_lines]
    events += [(s, q, 1, ln, r, it, qty) for s, q, ln, r, it, qty in receipt_lines]
    events.sort(key=lambda e: (e[1], e[3]))
    lines = {}
    out = {}
    for side, seq, kind, ln, ref, item, qty in events:
        if kind == 0:
            if item is not None and qty is not None:
                lines.setdefault((side, item), []).append([seq, ln, ref, qty, 0, "Incomplete"])
            continue
        if item is None or qty is None:
            out[(side, seq, ln)] = None
            continue
        cands = [x for x in lines.get((side, item), []) if x[5] != "Completed" and x[0] < seq]
        if not cands:
            out[(side, seq, ln)] = None
            continue
        head = min(cands, key=lambda x: (x[0], x[1]))
        head[4] += qty
        head[5] = "Completed" if head[4] >= head[3] else "Partial"
        out[(side, seq, ln)] = (head[0], head[1], head[2], head[4], head[5])
    return out


def streaks(scans):
    """scans: iterable of (seq, entity_name, is_error) -> {seq: streak}."""
    cur = {}
    out = {}
    for seq, name, err in sorted(scans):
        cur[name] = cur.get(name, 0) + 1 if err else 0
        out[seq] = cur[name]
    return out


def penalty(streak):
    return -{1: 1, 2: 2, 3: 2, 4: 3}.get(streak, 5)


def fairness(lines, rates, default=None):
    """lines: (seq, line_no, vendor, item, price, processed_at); rates: (seq, fetched_at, rate).
    Returns {(seq, line_no): (last, new, inflation, is_fair)} for repeat prices."""
    from decimal import Decimal
    default = Decimal("4.0") if default is None else default
    rates = sorted(rates, key=lambda r: (r[1], r[0]))
    prev = {}
    out = {}
    for seq, ln, vendor, item, price, at in sorted(lines, key=lambda x: (x[0], x[1])):
        key = (vendor, item)
        if key in prev:
            last = prev[key]
            infl = default
            for rs, rf, rr in rates:
                if rf <= at:
                    infl = rr
            if last is None or price is None or last == 0:
                fair = None
            else:
                pct = (price - last) / last * 100
                fair = not (pct > 2 * infl)
            out[(seq, ln)] = (last, price, infl, fair)
        prev[key] = price
    return out
