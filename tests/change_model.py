"""A one-request-at-a-time model of the change-log routes, for tests."""

from __future__ import annotations

import json
import re

ROUTE = re.compile(r"^/api/v0/([A-Za-z_]+)(?:/([0-9]+)(?:/chars/([0-9]+))?)?/?$")
ACTIONS = {"POST": "create", "PATCH": "patch", "PUT": "set", "DELETE": "delete"}
RIGHTS = {"orders": 2, "returns": 2, "categories": 4, "products": 8, "characteristics": 8, "chars": 8,
          "customers": 16, "managers": 0}


def parse(r):
    m = ROUTE.match(r["path"] or "")
    if not m:
        return None, ACTIONS.get(r["method"]), None, None
    ent = "chars" if m.group(3) else m.group(1)
    return ent, ACTIONS.get(r["method"]), (int(m.group(2)) if m.group(2) else None), \
        (int(m.group(3)) if m.group(3) else None)


def body(r):
    try:
        b = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        return None
    return b if isinstance(b, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


KINDS = {"string": lambda v: isinstance(v, str), "int": is_int, "number": is_num}


def typed(b, fields, required=()):
    if b is None:
        return False
    if any(b.get(f) is None for f in required):
        return False
    return all(b.get(f) is None or KINDS[k](b[f]) for f, k in fields.items())


def allowed(perms, actor, entity):
    p = perms.get(actor)
    return p is not None and (p & (1 | RIGHTS[entity])) != 0


def replay(requests, entity, perms, fn):
    seen = {}
    for r in requests:
        seen.setdefault(r["seq"], r)
    for r in sorted(seen.values(), key=lambda r: r["seq"]):
        ent, action, tid, cid = parse(r)
        if ent != entity:
            continue
        fn(r, action, tid, cid, allowed(perms, r["actor_id"], entity))


PRODUCT_FIELDS = {"model": "string", "manufacturer": "string", "price": "number", "quantity": "int",
                  "per_order_limit": "int", "image_url": "string", "warranty_days": "int", "category_id": "int"}


def replay_products(requests, perms, products, categories):
    table = {p["id"]: dict(p) for p in products}
    created = []

    def step(r, action, tid, cid, ok):
        if not ok or action not in ("create", "patch", "delete") or (action == "create") == (tid is not None):
            return
        if action == "delete":
            table.pop(tid, None)
            return
        b = body(r)
        req = ("model", "manufacturer", "price") if action == "create" else ()
        if not typed(b, PRODUCT_FIELDS, req):
            return
        if any(b.get(f) is not None and len(b[f]) > 128 for f in ("model", "manufacturer")):
            return
        if any(b.get(f) is not None and b[f] < 0 for f in ("price", "quantity", "per_order_limit")):
            return
        if b.get("category_id") is not None and b["category_id"] not in categories:
            return
        if action == "create":
            row = {"model": b["model"], "manufacturer": b["manufacturer"], "price": float(b["price"]),
                   "quantity": b.get("quantity") or 0, "per_order_limit": b.get("per_order_limit") or 0,
                   "image_url": b.get("image_url"), "warranty_days": 14 if b.get("warranty_days") is None
                   else b["warranty_days"], "category_id": b.get("category_id")}
            created.append(row)
            return
        if tid not in table:
            return
        for f in PRODUCT_FIELDS:
            if b.get(f) is not None:
                table[tid][f] = float(b[f]) if f == "price" else b[f]

    replay(requests, "products", perms, step)
    return table, created


def replay_simple(requests, perms, entity, rows, fields, required_patch=(), lengths=None, can_delete=True,
                  required_create=None):
    table = {p["id"]: dict(p) for p in rows}
    created = []
    lengths = lengths or {}

    def step(r, action, tid, cid, ok):
        if not ok:
            return
        if action == "delete" and can_delete and tid is not None:
            table.pop(tid, None)
            return
        if action == "create" and required_create is not None and tid is None:
            b = body(r)
            if typed(b, fields, required_create) and all(b.get(f) is None or len(b[f]) <= n
                                                         for f, n in lengths.items()):
                created.append({f: b.get(f) for f in fields})
            return
        if action != "patch" or tid is None:
            return
        b = body(r)
        if not typed(b, fields, required_patch):
            return
        if any(b.get(f) is not None and len(b[f]) > n for f, n in lengths.items()):
            return
        if tid not in table:
            return
        for f in fields:
            if b.get(f) is not None:
                table[tid][f] = b[f]

    replay(requests, entity, perms, step)
    return table, created
