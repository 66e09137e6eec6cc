"""A plain-Python model of the ingest rules, row by row, used as the
expected result for the Spark jobs on small tables. It shares no code with
the library: JSON comes from the json module, entities from html, and
whitespace from Python's own notion of it."""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

WRAPPERS = ("data", "item", "record", "value", "payload", "page", "result")


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if hasattr(v, "tzinfo") and v is not None and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    return rows


def truthy(x) -> bool:
    if x is None or x is False:
        return False
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return x != 0
    if isinstance(x, str):
        return x != ""
    return True


def has_id(o) -> bool:
    return isinstance(o, dict) and truthy(o.get("id"))


def parse(payload):
    try:
        return True, json.loads(payload)
    except (TypeError, ValueError):
        return False, None


def unwrap(obj):
    if not isinstance(obj, dict):
        return None
    if "id" in obj:
        return obj
    for k in WRAPPERS:
        if has_id(obj.get(k)):
            return obj[k]
    for v in obj.values():
        if has_id(v):
            return v
        if isinstance(v, list):
            for e in v:
                if has_id(e):
                    return e
    return None


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def at(page, keys, default):
    cur = page
    for k in keys[:-1]:
        cur = cur.get(k) if isinstance(cur, dict) else None
        if cur is None:
            return default
    if not isinstance(cur, dict) or keys[-1] not in cur:
        return default
    return cur[keys[-1]]


def clean(v) -> str:
    if not v:
        return ""
    t = re.sub(r"(?i)<br\s*/?>|</(?:p|div|h[1-6]|li|tr|table|blockquote|td|th)>", " ", v)
    t = re.sub(r"(?i)<li[^>]*>", "- ", t)
    t = re.sub(r"<[^>]+>", " ", t)
    t = html.unescape(t)
    t = re.sub(r"\s{2,}|[\t\n\xa0]", " ", t)
    return re.sub(r"^\s|\s\Z", "", t)


def page_of(row):
    ok, obj = parse(row["payload"])
    return unwrap(obj) if ok else None


def record(page, space_key):
    anc = page.get("ancestors")
    anc = anc if isinstance(anc, list) else []
    kept = [(text(a["id"]), text(a["title"])) for a in anc
            if isinstance(a, dict) and truthy(a.get("id")) and truthy(a.get("title"))]
    labels = at(page, ["metadata", "labels", "results"], [])
    labels = [text(x["name"]) for x in (labels if isinstance(labels, list) else [])
              if isinstance(x, dict) and truthy(x.get("name"))]
    body = at(page, ["body", "storage", "value"], "")
    when = text(at(page, ["version", "when"], ""))
    version = at(page, ["version", "number"], 0)
    return {
        "id": text(page["id"]), "title": text(page.get("title")), "content": clean(body),
        "content_html": text(body), "ancestors": kept,
        "parent_id": kept[-1][0] if kept else None, "space_key": space_key,
        "space_name": text(at(page, ["space", "name"], "")), "labels": labels,
        "version": None if version is None else int(version), "created": when, "updated": when,
    }


def edges(page):
    anc = page.get("ancestors")
    anc = anc if isinstance(anc, list) else []
    return [(text(a["id"]), i + 1) for i, a in enumerate(anc) if has_id(a)]


def is_record(page):
    return page is not None and page.get("id") is not None and "title" in page


def distinct_items(feed):
    seen = {}
    for r in feed:
        seen.setdefault(r["item_id"], r)
    return list(seen.values())


def crawls(log):
    out = {}
    for r in log:
        c = out.setdefault(r["crawl_id"], {"crawl_id": r["crawl_id"], "space_key": r["space_key"],
                                           "started_at": r["requested_at"], "complete": False,
                                           "completed_at": None})
        c["started_at"] = min(c["started_at"], r["requested_at"])
        if r["http_status"] == 200 and r["result_count"] == 0:
            c["complete"] = True
            if c["completed_at"] is None or r["requested_at"] < c["completed_at"]:
                c["completed_at"] = r["requested_at"]
    return out


def _vkey(rec, row):
    v = rec["version"]
    return (v is not None, v if v is not None else 0, row["fetched_at"], row["item_id"])


def chosen(feed, log, crawl_filter=None):
    """{(id, crawl_id): (record, row, edges)} over complete crawls."""
    cs = crawls(log)
    best = {}
    for row in distinct_items(feed):
        c = cs.get(row["crawl_id"])
        if not c or not c["complete"] or (crawl_filter and not crawl_filter(c)):
            continue
        page = page_of(row)
        if not is_record(page):
            continue
        rec = record(page, row["space_key"])
        key = (rec["id"], row["crawl_id"])
        if key not in best or _vkey(rec, row) > _vkey(best[key][0], best[key][1]):
            best[key] = (rec, row, edges(page))
    return best, cs


def apply(best, cs):
    pages, cur = {}, {}
    for (pid, cid), val in best.items():
        order = (cs[cid]["started_at"], cid)
        if pid not in pages or order > pages[pid][0]:
            pages[pid] = (order, val)
    return {pid: v[1] for pid, v in pages.items()}


def ingest_pages(feed, log, crawl_filter=None):
    best, cs = chosen(feed, log, crawl_filter)
    return {pid: v[0] for pid, v in apply(best, cs).items()}


def ingest_hierarchy(feed, log, crawl_filter=None):
    best, cs = chosen(feed, log, crawl_filter)
    out = {}
    for (pid, cid), (_, _, es) in best.items():
        order = (cs[cid]["started_at"], cid)
        for anc, level in es:
            k = (pid, anc)
            cand = (order, level)
            if k not in out or cand > out[k]:
                out[k] = cand
    return {k: v[1] for k, v in out.items()}


def quarantine(feed, log):
    cs = crawls(log)
    out = {}
    for row in distinct_items(feed):
        c = cs.get(row["crawl_id"])
        if not c or not c["complete"]:
            continue
        ok, obj = parse(row["payload"])
        page = unwrap(obj) if ok else None
        if not ok:
            reason = "not_json"
        elif page is None or page.get("id") is None:
            reason = "no_page"
        elif "title" not in page:
            reason = "no_title"
        else:
            continue
        out[row["item_id"]] = (row["crawl_id"], reason)
    return out


def latest_per_space(cs):
    out = {}
    for c in cs.values():
        if c["complete"]:
            k = (c["started_at"], c["crawl_id"])
            if c["space_key"] not in out or k > out[c["space_key"]][0]:
                out[c["space_key"]] = (k, c["crawl_id"])
    return {s: v[1] for s, v in out.items()}


def moved_pages(feed, log):
    best, cs = chosen(feed, log)
    per = defaultdict(list)
    for (pid, cid), (_, _, es) in best.items():
        parent = max(es, key=lambda e: e[1])[0] if es else None
        per[pid].append(((cs[cid]["started_at"], cid), parent))
    out = {}
    for pid, seq in per.items():
        seq.sort()
        for (o1, p1), (o2, p2) in zip(seq, seq[1:]):
            if p1 != p2:
                out[(pid, o2[1])] = (p1, p2)
    return out


def closure(pages):
    parent = {pid: r["parent_id"] for pid, r in pages.items()}
    out = {}
    for p in pages:
        seen = {p}
        cur, d = parent[p], 1
        while cur is not None and cur not in seen:
            out[(p, d)] = cur
            seen.add(cur)
            if cur not in parent:
                break
            cur, d = parent[cur], d + 1
    return out


def chosen_ordered(feed, log):
    best, cs = chosen(feed, log)
    return best, cs, {cid: (c["started_at"], cid) for cid, c in cs.items()}


def version_history(feed, log):
    best, _, _ = chosen_ordered(feed, log)
    out = {}
    for (pid, cid), (rec, row, _) in best.items():
        k = (pid, rec["version"])
        lo, hi, crawls_seen = out.get(k, (row["fetched_at"], row["fetched_at"], set()))
        crawls_seen.add(cid)
        out[k] = (min(lo, row["fetched_at"]), max(hi, row["fetched_at"]), crawls_seen)
    return {k: (a, b, len(c)) for k, (a, b, c) in out.items()}


def deleted_pages(feed, log):
    best, cs, order = chosen_ordered(feed, log)
    latest = latest_per_space(cs)
    last = {}
    for (pid, cid), (rec, row, _) in best.items():
        k = (pid, row["space_key"])
        if k not in last or order[cid] > order[last[k][0]]:
            last[k] = (cid, rec["version"])
    return {k: v for k, v in last.items() if latest.get(k[1]) != v[0]}


def changed_pages(feed, log):
    best, cs, order = chosen_ordered(feed, log)
    per_space = {}
    for c in cs.values():
        if c["complete"]:
            per_space.setdefault(c["space_key"], []).append(order[c["crawl_id"]])
    out = {}
    for space, crawls_ in per_space.items():
        if len(crawls_) < 2:
            continue
        crawls_.sort()
        last, prev = crawls_[-1][1], crawls_[-2][1]
        new = {pid: rec["version"] for (pid, cid), (rec, _, _) in best.items() if cid == last}
        old = {pid: rec["version"] for (pid, cid), (rec, _, _) in best.items() if cid == prev}
        for pid in new.keys() | old.keys():
            if pid not in old:
                out[(pid, space)] = ("new", None, new[pid])
            elif pid not in new:
                out[(pid, space)] = ("removed", old[pid], None)
            elif old[pid] != new[pid]:
                out[(pid, space)] = ("updated", old[pid], new[pid])
    return out


def stale_edges(feed, log):
    best, cs = chosen(feed, log)
    current = apply(best, cs)
    stated = {(pid, anc) for pid, (_, _, es) in current.items() for anc, _ in es}
    return {k: v for k, v in ingest_hierarchy(feed, log).items() if k not in stated}


def crawl_status(feed, log):
    out = {}
    for r in log:
        c = out.setdefault(r["crawl_id"], {"space_key": r["space_key"], "started": r["requested_at"],
                                           "last": r["requested_at"], "requests": 0, "failed": 0,
                                           "items": set(), "pages": set(), "complete": False})
        c["started"] = min(c["started"], r["requested_at"])
        c["last"] = max(c["last"], r["requested_at"])
        c["requests"] += 1
        c["failed"] += r["http_status"] != 200
        c["complete"] |= r["http_status"] == 200 and r["result_count"] == 0
    for row in feed:
        c = out.get(row["crawl_id"])
        if c is None:
            continue
        c["items"].add(row["item_id"])
        page = page_of(row)
        if page is not None and page.get("id") is not None:
            c["pages"].add(text(page["id"]))
    return {k: (c["space_key"], c["started"], c["last"], c["requests"], c["failed"],
                len(c["items"]), len(c["pages"]), c["complete"]) for k, c in out.items()}


def crawl_duplicates(feed):
    seen = {}
    for row in distinct_items(feed):
        page = page_of(row)
        if page is not None and page.get("id") is not None:
            seen.setdefault((row["crawl_id"], text(page["id"])), set()).add(row["item_id"])
    return {k: len(v) for k, v in seen.items() if len(v) >= 2}


def flatten(feed):
    out = {}
    for row in distinct_items(feed):
        ok, obj = parse(row["payload"])
        if not ok:
            continue
        elements = obj if isinstance(obj, list) else [obj]
        for seq, e in enumerate(elements):
            page = unwrap(e)
            if page is not None:
                out[(row["item_id"], seq)] = text(page.get("id"))
    return out


def space_freshness(spaces, feed, log):
    cs = crawls(log)
    latest = latest_per_space(cs)
    out = {}
    for s in spaces:
        key = s["space_key"]
        mine = [c for c in cs.values() if c["space_key"] == key]
        done = [r["requested_at"] for r in log if r["space_key"] == key
                and r["http_status"] == 200 and r["result_count"] == 0]
        pages = set()
        if key in latest:
            for row in feed:
                if row["crawl_id"] == latest[key]:
                    page = page_of(row)
                    if page is not None and page.get("id") is not None:
                        pages.add(text(page["id"]))
        out[key] = (sum(c["complete"] for c in mine), sum(not c["complete"] for c in mine),
                    max(done) if done else None, len(pages))
    return out
