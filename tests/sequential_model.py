"""A one-request-at-a-time model of order placement and returns, for tests.

It replays a log in seq order with plain dictionaries, the way the shop's
request handlers do, so the set-based jobs can be compared with it.
"""

from __future__ import annotations

KEY = ("first_name", "last_name", "email", "phone_number")


def replay_orders(requests, customers, products, loads):
    """requests: dicts with seq, customer_info, products, address, type (distinct seq)."""
    by_key = {}
    for cid, *vals in customers:
        k = tuple(vals)
        by_key[k] = min(by_key.get(k, cid), cid)
    next_customer = max([c[0] for c in customers] or [0])
    stock = {pid: max(q, 0) for pid, q, _ in products}
    limits = {pid: lim for pid, _, lim in products}
    loads = dict(loads)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        info = r["customer_info"]
        items = r["products"] or []
        if info is None or any(info[f] is None for f in KEY):
            reason = "bad_customer"
        elif r["address"] is None:
            reason = "bad_address"
        elif r["type"] not in ("shipping", "pickup"):
            reason = "bad_type"
        elif any((p["quantity"] if p["quantity"] is not None else 0) < 1 for p in items):
            reason = "bad_quantity"
        else:
            reason = None
        if reason:
            out[r["seq"]] = (False, reason, None, None, None, None)
            continue
        k = tuple(info[f] for f in KEY)
        if k not in by_key:
            next_customer += 1
            by_key[k] = next_customer
        manager = min(loads, key=lambda m: (loads[m], m))
        loads[manager] += 1
        last = {}
        for p in items:
            last[p["id"]] = p["quantity"]
        lines = units = 0
        for pid, qty in last.items():
            if pid not in stock:
                continue
            want = min(qty, limits[pid]) if limits[pid] != 0 else qty
            granted = min(want, stock[pid])
            stock[pid] -= granted
            if granted > 0:
                lines += 1
                units += granted
        out[r["seq"]] = (True, None, by_key[k], manager, lines, units)
    return out


def replay_returns(requests, permissions, orders, lines, stored_lines):
    """lines: (id, order_id, product_id, quantity); stored_lines: set of returned line ids."""
    first_line = {}
    for lid, oid, pid, qty in sorted(lines):
        first_line.setdefault((oid, pid), (lid, qty))
    returned = set(stored_lines)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        perm = permissions.get(r["actor_id"])
        line = first_line.get((r["order_id"], r["product_id"]))
        if perm is None or perm & 3 == 0:
            reason = "forbidden"
        elif r["order_id"] not in orders:
            reason = "unknown_order"
        elif line is None:
            reason = "unknown_item"
        elif r["quantity"] < 1 or r["quantity"] > line[1]:
            reason = "bad_quantity"
        elif line[0] in returned:
            reason = "already_returned"
        else:
            reason = None
        if reason:
            out[r["seq"]] = (False, reason, None, None)
        else:
            returned.add(line[0])
            out[r["seq"]] = (True, None, line[0], r["quantity"])
    return out
