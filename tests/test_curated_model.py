"""Curated tables against plain-Python results over the modelled ingest."""

import re

import pytest

import brute
from conftest import data_dir
from wikiloom.plans import curate, vectors

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def model(request):
    folder = data_dir(request.param)
    feed, log = brute.load(folder, "page_feed"), brute.load(folder, "crawl_log")
    pages = brute.ingest_pages(feed, log)
    edges = brute.ingest_hierarchy(feed, log)
    return folder, pages, edges


def _n_words(text):
    return len(re.findall(r"[^ \t\r\n]+", text or ""))


def test_dim_documents(spark, model):
    folder, pages, edges = model
    depth = {}
    for (pid, _), _ in edges.items():
        depth[pid] = depth.get(pid, 0) + 1
    want = {pid: (rec["title"] or None, rec["content"] or None, rec["space_key"], rec["parent_id"],
                  [t for _, t in rec["ancestors"]], depth.get(pid, 0), _n_words(rec["content"]))
            for pid, rec in pages.items()}
    got = {r.page_id: (r.title, r.content, r.space_key, r.parent_id, r.breadcrumb, r.depth, r.n_words)
           for r in curate.dim_documents(spark, folder).collect()}
    assert got == want


def test_subtree_sizes(spark, model):
    folder, pages, _ = model
    want = {}
    for pid in pages:
        children = sum(1 for q, r in pages.items() if q != pid and r["parent_id"] == pid)
        below = sum(1 for q, r in pages.items() if q != pid and any(a == pid for a, _ in r["ancestors"]))
        want[pid] = (children, below)
    got = {r.page_id: (r.children, r.descendants) for r in curate.subtree_sizes(spark, folder).collect()}
    assert got == want


def test_ancestor_path_mismatch(spark, model):
    folder, pages, _ = model
    chains = brute.closure(pages)
    want = {}
    for pid, rec in pages.items():
        stored = [a for a, _ in rec["ancestors"]]
        steps = sorted((d, a) for (p, d), a in chains.items() if p == pid)
        pointer = [a for _, a in reversed(steps)]
        if stored != pointer:
            want[pid] = (stored, pointer)
    got = {r.page_id: (r.stored_path, r.pointer_path)
           for r in curate.ancestor_path_mismatch(spark, folder).collect()}
    assert got == want


def test_fct_chunks_cover_documents(spark, model):
    folder, pages, _ = model
    got = {}
    for r in curate.fct_chunks(spark, folder).collect():
        got.setdefault(r.page_id, []).append((r.chunk_index, r.chunk_id, r.title, r.chunk_text))
    for pid, rec in pages.items():
        words = re.findall(r"[^ \t\r\n]+", rec["content"] or "")
        rows = sorted(got.get(pid, []))
        starts = list(range(0, max(len(words) - 41, 0) + 1, 160)) if words else []
        assert [i for i, *_ in rows] == list(range(len(starts)))
        for (i, cid, title, text), s in zip(rows, starts):
            assert cid == f"{pid}:{i}" and title == (rec["title"] or "")
            assert text == " ".join(words[s:s + 200])


def test_data_checks(spark, model):
    folder, pages, edges = model
    got = {r.check: r.violations for r in curate.data_checks(spark, folder).collect()}
    ids = set(pages)
    chunk_ids = {r.chunk_id for r in curate.chunks_frame(spark, folder).collect()}
    vecs = brute.load(folder, "chunk_vectors")
    assert got["pages_id_unique"] == 0
    assert got["pages_title_not_null"] == sum(r["title"] is None for r in pages.values())
    assert got["parent_exists"] == sum(r["parent_id"] is not None and r["parent_id"] not in ids
                                       for r in pages.values())
    assert got["hierarchy_page_exists"] == sum(p not in ids for p, _ in edges)
    assert got["hierarchy_ancestor_exists"] == sum(a not in ids for _, a in edges)
    assert got["chunks_id_unique"] == 0 and got["chunks_page_exists"] == 0
    assert got["vectors_chunk_exists"] == sum(v["chunk_id"] not in chunk_ids for v in vecs)


def test_embedding_coverage(spark, model):
    folder, pages, _ = model
    import datetime as dt
    vecs = brute.load(folder, "chunk_vectors")
    latest = {}
    for v in vecs:
        k = (v["embedded_at"], v["vector_id"])
        if v["chunk_id"] not in latest or k > (latest[v["chunk_id"]]["embedded_at"], latest[v["chunk_id"]]["vector_id"]):
            latest[v["chunk_id"]] = v

    def updated(rec):
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})", rec["updated"] or "")
        if not m:
            return None
        t = dt.datetime.fromisoformat(m.group(1) + (m.group(2) or "")[:7] + ("+00:00" if m.group(3) == "Z" else m.group(3)))
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    got = {r.chunk_id: (r.vector_id, r.status) for r in vectors.embedding_coverage(spark, folder).collect()}
    for cid, (vid, status) in got.items():
        v = latest.get(cid)
        if v is None:
            assert (vid, status) == (None, "missing")
            continue
        e = v["embedding"]
        bad = e is None or len(e) != v["dims"] or len(e) != 64 or any(x is None or x != x for x in e) or all(x == 0 for x in e)
        up = updated(pages[cid.split(":")[0]])
        want = "invalid" if bad else ("stale" if up is not None and v["embedded_at"] < up else "ok")
        assert (vid, status) == (v["vector_id"], want), cid
