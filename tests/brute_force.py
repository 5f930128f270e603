"""A plain-Python replay of the vault rules, used as an independent check.

Rows are dictionaries, keys are computed with ``hashlib``, and every load is
applied one at a time exactly as the rules read. It is slow and holds all
rows in memory, which is fine for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

ZERO = bytes(16)
GHOST_TS = dt.datetime(1900, 1, 1)
END = dt.datetime(9999, 12, 31)


def read(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return repr(v)
    return str(v)


def hkey(*fields) -> bytes:
    parts = ["" if text(f) is None else text(f) for f in fields]
    joined = "-".join(parts)
    if joined == "-" * (len(fields) - 1):
        return ZERO
    return hashlib.md5(joined.encode("utf-8")).digest()


def nkey(*fields) -> str:
    parts = ["" if text(f) is None else text(f) for f in fields]
    joined = "-".join(parts)
    return "0" * 32 if joined == "-" * (len(fields) - 1) else joined


def ikey(*fields) -> int:
    return int.from_bytes(hashlib.md5(nkey(*fields).encode("utf-8")).digest()[8:], "big")


def norm(v, case_sensitive=False):
    t = text(v)
    if t is None:
        return None
    t = t.strip(" ")
    if not case_sensitive:
        t = t.upper()
    return t or None


def hdiff(row: dict, cols, case_sensitive=False, sep="||", token="^^", render=None) -> bytes:
    render = render or {}
    ordered = sorted(cols, key=str.lower)
    vals = []
    for c in ordered:
        v = render[c](row.get(c)) if c in render else row.get(c)
        n = norm(v, case_sensitive)
        vals.append(token if n is None else n)
    return hashlib.md5(sep.join(vals).encode("utf-8")).digest()


def stage(rows, keys: dict, ldts="load_ts", source="src_system"):
    """Staged rows (``last_updated``, ``dv_source``, hash keys) plus the ghost."""
    out = []
    for r in rows:
        s = dict(r)
        s["last_updated"] = r[ldts]
        s["dv_source"] = r[source]
        for k, fields in keys.items():
            s[k] = hkey(*[r[f] for f in fields])
        out.append(s)
    ghost = {k: ZERO for k in keys}
    ghost.update(last_updated=GHOST_TS, dv_source="System")
    out.append(ghost)
    return out


def hub_load(stored: dict, stages, hk, carried):
    """Append to ``stored`` (hk -> row) the first sighting of each new key."""
    best = {}
    for r in stages:
        k = r[hk]
        cand = (r["last_updated"], r["dv_source"])
        if k not in best or cand < best[k][0]:
            best[k] = (cand, r)
    added = []
    for k, (_, r) in best.items():
        if k not in stored:
            row = {hk: k, **{c: r.get(c) for c in carried}, "last_updated": r["last_updated"], "dv_source": r["dv_source"]}
            stored[k] = row
            added.append(row)
    return added


def _freeze(row: dict):
    def f(v):
        if isinstance(v, list):
            return tuple(f(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, f(x)) for k, x in v.items()))
        return v
    return tuple(sorted((k, f(v)) for k, v in row.items()))


def sat_load(history: list, stages, hk, hd, payload, first, mark=True, render=None, diff=None):
    diff = diff or (lambda r: hdiff(r, payload, render=render))
    rows = []
    for r in stages:
        row = {hk: r[hk], hd: diff(r), "last_updated": r["last_updated"],
               "dv_source": r["dv_source"], **{c: r.get(c) for c in payload}}
        rows.append(row)
    if not first:
        if mark and history:
            m = max(h["last_updated"] for h in history)
            rows = [r for r in rows if r["last_updated"] > m]
        latest = {}
        for h in history:
            k = h[hk]
            order = (h["last_updated"], _neg(h[hd]), _neg_s(h["dv_source"]))
            if k not in latest or order > latest[k][0]:
                latest[k] = (order, h)
        keep = []
        for r in rows:
            p = latest.get(r[hk])
            if p is None or p[1][hd] is None:
                keep.append(r)
            elif r[hd] != p[1][hd] and r["last_updated"] > p[1]["last_updated"]:
                keep.append(r)
        rows = keep
    seen, added = set(), []
    for r in rows:
        f = _freeze(r)
        if f not in seen:
            seen.add(f)
            added.append(r)
    history.extend(added)
    return added


class _Rev:
    def __init__(self, v):
        self.v = v

    def __lt__(self, o):
        return self.v > o.v

    def __gt__(self, o):
        return self.v < o.v

    def __eq__(self, o):
        return self.v == o.v


def _neg(b):
    return _Rev(b)


def _neg_s(s):
    return _Rev(s)


def msat_load(history: list, stages, hk, member, hd, payload, first, now):
    rows = []
    for r in stages:
        rows.append({hk: r[hk], member: r.get(member), hd: hdiff(r, payload), "last_updated": r["last_updated"],
                     "dv_source": r["dv_source"], **{c: r.get(c) for c in payload}, "is_deleted": False})
    uniq, seen = [], set()
    for r in rows:
        f = _freeze(r)
        if f not in seen:
            seen.add(f)
            uniq.append(r)
    if first:
        history.extend(uniq)
        return uniq
    latest = {}
    for h in history:
        k = (h[hk], h[member])
        order = (h["last_updated"], bool(h["is_deleted"]), _Rev(h[hd]), _Rev(h["dv_source"]))
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, h)
    added = []
    for r in uniq:
        p = latest.get((r[hk], r[member]))
        if p is None or p[1][hd] is None:
            added.append(r)
            continue
        p = p[1]
        if r["last_updated"] > p["last_updated"] and (p["is_deleted"] or r[hd] != p[hd]):
            added.append(r)
    present = {(r[hk], r[member]) for r in uniq}
    for k, (_, p) in latest.items():
        if not p["is_deleted"] and k not in present:
            t = dict(p)
            t["last_updated"] = now
            t["is_deleted"] = True
            added.append(t)
    out, seen = [], set()
    for r in added:
        f = _freeze(r)
        if f not in seen:
            seen.add(f)
            out.append(r)
    history.extend(out)
    return out


def esat_load(history: list, stages, hk, first, now):
    s = {}
    for r in stages:
        k = r[hk]
        cand = (r["last_updated"], r["dv_source"])
        if k not in s or cand < s[k]:
            s[k] = cand
    if first:
        added = [{hk: k, "last_updated": v[0], "dv_source": v[1], "start_date": v[0], "end_date": END,
                  "is_deleted": False} for k, v in s.items()]
        history.extend(added)
        return added
    latest = {}
    for h in history:
        k = h[hk]
        order = (h["last_updated"], bool(h["is_deleted"]))
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, h)
    added = []
    for k, v in s.items():
        p = latest.get(k)
        if p is None:
            added.append({hk: k, "last_updated": v[0], "dv_source": v[1], "start_date": v[0], "end_date": END,
                          "is_deleted": False})
        elif p[1]["is_deleted"]:
            ld = v[0] if v[0] > p[1]["last_updated"] else now
            added.append({hk: k, "last_updated": ld, "dv_source": v[1], "start_date": v[0], "end_date": END,
                          "is_deleted": False})
    for k, (_, p) in latest.items():
        if not p["is_deleted"] and k not in s:
            added.append({hk: k, "last_updated": now, "dv_source": p["dv_source"], "start_date": p["last_updated"],
                          "end_date": now, "is_deleted": True})
    history.extend(added)
    return added


def log(source_dir):
    return {(r["batch_no"], r["source_name"]): r for r in read(source_dir, "extract_log")}


TABLE = {
    "crm.customer": "crm_customer", "crm.phone": "crm_phone", "erp.account": "erp_account",
    "pim.product": "pim_product", "shop.order": "shop_order", "shop.order_line": "shop_order_line",
}


def batches_of(source_dir, source):
    rows = read(source_dir, TABLE[source])
    by = {}
    for r in rows:
        by.setdefault(r["batch_no"], []).append(r)
    return by


KEYS = {
    "hk_customer": ("cust_no",),
    "hk_order": ("order_id",),
    "hk_product": ("product_code",),
    "hk_account": ("account_no",),
    "hk_order_customer": ("order_id", "cust_no"),
    "hk_order_line": ("order_id", "line_no", "product_code"),
    "hk_account_customer": ("account_no", "cust_no"),
}

# name: (kind, sources, key, carried or payload, hashdiff, member)
SPECS = {
    "customer_hub": ("hub", ["crm.customer", "erp.account"], "hk_customer", ["cust_no"]),
    "order_hub": ("hub", ["shop.order", "shop.order_line"], "hk_order", ["order_id"]),
    "product_hub": ("hub", ["pim.product", "shop.order_line"], "hk_product", ["product_code"]),
    "account_hub": ("hub", ["erp.account"], "hk_account", ["account_no"]),
    "order_customer_link": ("hub", ["shop.order"], "hk_order_customer", ["hk_order", "hk_customer"]),
    "order_line_link": ("hub", ["shop.order_line"], "hk_order_line", ["hk_order", "hk_product"]),
    "account_customer_link": ("hub", ["erp.account"], "hk_account_customer", ["hk_account", "hk_customer"]),
    "customer_sat_history": ("sat", ["crm.customer"], "hk_customer",
                             ["full_name", "email", "segment", "credit_limit", "birth_date"], "hd_customer"),
    "order_status_sat_history": ("sat", ["shop.order"], "hk_order", ["status", "total_amount", "currency"], "hd_order"),
    "order_line_sat_history": ("sat", ["shop.order_line"], "hk_order_line",
                               ["quantity", "unit_price", "discount_pct"], "hd_order_line"),
    "product_sat_history": ("sat", ["pim.product"], "hk_product",
                            ["product_name", "brand", "category", "unit_price", "weight_kg", "active"], "hd_product"),
    "account_sat_history": ("sat", ["erp.account"], "hk_account",
                            ["currency", "payment_terms", "blocked", "balance"], "hd_account"),
    "phone_msat_history": ("msat", ["crm.phone"], "hk_customer", ["phone"], "hd_phone", "phone_type"),
    "customer_esat_history": ("esat", ["crm.customer", "erp.account"], "hk_customer"),
    "order_esat_history": ("esat", ["shop.order"], "hk_order"),
    "order_customer_link_esat_history": ("esat", ["shop.order"], "hk_order_customer"),
    "order_line_link_esat_history": ("esat", ["shop.order_line"], "hk_order_line"),
    "product_esat_history": ("esat", ["pim.product"], "hk_product"),
    "account_esat_history": ("esat", ["erp.account"], "hk_account"),
    "account_customer_link_esat_history": ("esat", ["erp.account"], "hk_account_customer"),
}


def replay_rows(source_dir, name, mark=True, clocks=None):
    spec = SPECS[name]
    kind, sources, hk = spec[0], spec[1], spec[2]
    needed = {hk: KEYS[hk]}
    if kind == "hub":
        for c in spec[3]:
            if c.startswith("hk_"):
                needed[c] = KEYS[c]
    lg = log(source_dir)
    per_source = {s: batches_of(source_dir, s) for s in sources}
    stored, history = {}, []
    cols = None
    loads = {}
    for b in range(1, 9):
        if kind == "msat" and any(lg[(b, s)]["status"] != "complete" for s in sources):
            continue
        stages = []
        for s in sources:
            stages += stage(per_source[s].get(b, []), needed)
        now = clocks[b] if clocks else lg[(b, sources[0])]["loaded_at"]
        first = b == 1
        if kind == "hub":
            added = hub_load(stored, stages, hk, spec[3])
            cols = [hk, *spec[3], "last_updated", "dv_source"]
        elif kind == "sat":
            added = sat_load(history, stages, hk, spec[4], spec[3], first, mark)
            cols = [hk, spec[4], "last_updated", "dv_source", *spec[3]]
        elif kind == "msat":
            added = msat_load(history, stages, hk, spec[5], spec[4], spec[3], first, now)
            cols = [hk, spec[5], spec[4], "last_updated", "dv_source", *spec[3], "is_deleted"]
        else:
            added = esat_load(history, stages, hk, first, now)
            cols = [hk, "last_updated", "dv_source", "start_date", "end_date", "is_deleted"]
        for r in added:
            loads[id(r)] = b
    rows = list(stored.values()) if kind == "hub" else history
    return [dict(r, _load=loads[id(r)]) for r in rows], cols


def replay(source_dir, name, mark=True):
    rows, cols = replay_rows(source_dir, name, mark)
    return Counter(tuple(r.get(c) for c in cols) for r in rows), cols
