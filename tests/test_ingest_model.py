"""The ingest jobs against a row-by-row Python model, on the small and the
odd tables (nulls, repeated rows, repeated keys)."""

import datetime as dt

import pytest

import brute
from conftest import data_dir
from wikiloom.plans import curate, ingest

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = data_dir(request.param)
    return folder, brute.load(folder, "page_feed"), brute.load(folder, "crawl_log")


def _rec_tuple(r):
    anc = tuple((a["id"], a["title"]) if isinstance(a, dict) else (a.id, a.title)
                for a in r["ancestors"])
    return (r["id"], r["title"], r["content"], r["content_html"], anc, r["parent_id"],
            r["space_key"], r["space_name"], tuple(r["labels"]), r["version"],
            r["created"], r["updated"])


def _spark_records(df):
    return {r["id"]: _rec_tuple(r.asDict()) for r in df.collect()}


def test_unwrap_envelope(spark, tables):
    folder, feed, _ = tables
    got = {r.item_id: (r.page_id, r.found) for r in ingest.unwrap_envelope(spark, folder).collect()}
    want = {}
    for row in brute.distinct_items(feed):
        page = brute.page_of(row)
        want[row["item_id"]] = (None if page is None else brute.text(page.get("id")), page is not None)
    assert got == want


def test_page_records(spark, tables):
    folder, feed, _ = tables
    got = {r.item_id: _rec_tuple(r.asDict()) for r in ingest.page_records(spark, folder).collect()}
    want = {}
    for row in brute.distinct_items(feed):
        page = brute.page_of(row)
        if brute.is_record(page):
            rec = brute.record(page, row["space_key"])
            rec["ancestors"] = [{"id": a, "title": t} for a, t in rec["ancestors"]]
            want[row["item_id"]] = _rec_tuple(rec)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_page_edges(spark, tables):
    folder, feed, _ = tables
    got = {(r.item_id, r.level): (r.page_id, r.ancestor_id)
           for r in ingest.page_edges(spark, folder).collect()}
    want = {}
    for row in brute.distinct_items(feed):
        page = brute.page_of(row)
        if page is not None and page.get("id") is not None:
            for anc, level in brute.edges(page):
                want[(row["item_id"], level)] = (brute.text(page["id"]), anc)
    assert got == want


def _pages_want(feed, log, crawl_filter=None):
    out = {}
    for pid, rec in brute.ingest_pages(feed, log, crawl_filter).items():
        rec = dict(rec, ancestors=[{"id": a, "title": t} for a, t in rec["ancestors"]])
        out[pid] = _rec_tuple(rec)
    return out


def test_ingest_pages_job(spark, tables):
    folder, feed, log = tables
    assert _spark_records(ingest.ingest_pages(spark, folder)) == _pages_want(feed, log)


def test_ingest_hierarchy(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.ancestor_id): r.level for r in ingest.hierarchy_frame(spark, folder).collect()}
    assert got == brute.ingest_hierarchy(feed, log)


def test_quarantine(spark, tables):
    folder, feed, log = tables
    got = {r.item_id: (r.crawl_id, r.reason) for r in ingest.quarantine_feed_items(spark, folder).collect()}
    assert got == brute.quarantine(feed, log)


def test_full_refresh(spark, tables):
    folder, feed, log = tables
    latest = set(brute.latest_per_space(brute.crawls(log)).values())
    want = _pages_want(feed, log, lambda c: c["crawl_id"] in latest)
    assert _spark_records(ingest.full_refresh_pages(spark, folder)) == want
    got_edges = {(r.page_id, r.ancestor_id): r.level
                 for r in ingest.full_refresh_hierarchy(spark, folder).collect()}
    assert got_edges == brute.ingest_hierarchy(feed, log, lambda c: c["crawl_id"] in latest)


def test_snapshot_as_of(spark, tables):
    folder, feed, log = tables
    moment = dt.datetime(2024, 7, 1)
    want = _pages_want(feed, log, lambda c: c["completed_at"] <= moment)
    got = _spark_records(ingest.page_snapshot_as_of(spark, folder, "2024-07-01T00:00:00Z"))
    assert got == want


def test_moved_pages(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.crawl_id): (r.old_parent_id, r.new_parent_id)
           for r in ingest.moved_pages(spark, folder).collect()}
    assert got == brute.moved_pages(feed, log)


def test_closure_from_parents(spark, tables):
    folder, feed, log = tables
    pages = brute.ingest_pages(feed, log)
    got = {(r.page_id, r.distance): r.ancestor_id
           for r in curate.hierarchy_closure_from_parents(spark, folder).collect()}
    assert got == brute.closure(pages)


def test_rerun_changes_nothing(spark, tables, scratch):
    folder, _, _ = tables
    from wikiloom.sources import snapshots
    from wikiloom.sources.tables import read_table
    feed, log = read_table(spark, folder, "page_feed"), read_table(spark, folder, "crawl_log")
    roots = ingest.run_ingest(spark, feed, log, scratch)
    first = _spark_records(snapshots.read_latest(spark, roots["pages"]))
    ingest.run_ingest(spark, feed, log, scratch)
    again = _spark_records(snapshots.read_latest(spark, roots["pages"]))
    assert first == again
    assert len(snapshots.committed_versions(spark, roots["pages"])) == 2


def test_page_version_history(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.version): (r.first_seen_at, r.last_seen_at, r.n_crawls)
           for r in ingest.page_version_history(spark, folder).collect()}
    assert got == brute.version_history(feed, log)


def test_deleted_pages(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.space_key): (r.last_crawl_id, r.last_version)
           for r in ingest.deleted_pages(spark, folder).collect()}
    assert got == brute.deleted_pages(feed, log)


def test_changed_pages(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.space_key): (r.change, r.old_version, r.new_version)
           for r in ingest.changed_pages(spark, folder).collect()}
    assert got == brute.changed_pages(feed, log)


def test_stale_hierarchy_edges(spark, tables):
    folder, feed, log = tables
    got = {(r.page_id, r.ancestor_id): r.level for r in ingest.stale_hierarchy_edges(spark, folder).collect()}
    assert got == brute.stale_edges(feed, log)


def test_crawl_status(spark, tables):
    folder, feed, log = tables
    got = {r.crawl_id: (r.space_key, r.started_at, r.last_request_at, r.requests, r.failed_requests,
                        r.items, r.pages, r.complete)
           for r in ingest.crawl_status(spark, folder).collect()}
    assert got == brute.crawl_status(feed, log)


def test_crawl_duplicate_items(spark, tables):
    folder, feed, _ = tables
    got = {(r.crawl_id, r.page_id): r.items for r in ingest.crawl_duplicate_items(spark, folder).collect()}
    assert got == brute.crawl_duplicates(feed)


def test_flatten_batches(spark, tables):
    folder, feed, _ = tables
    got = {(r.item_id, r.seq): r.page_id for r in ingest.flatten_batches(spark, folder).collect()}
    assert got == brute.flatten(feed)


def test_rest_page_scan_counts_match_requests(spark, tables):
    folder, feed, log = tables
    rows = ingest.rest_page_scan(spark, folder).collect()
    per_request = {}
    for r in brute.distinct_items(feed):
        per_request[r["request_id"]] = per_request.get(r["request_id"], 0) + 1
    ok = {r["request_id"]: r["result_count"] for r in log if r["http_status"] == 200}
    assert len(rows) == sum(n for req, n in per_request.items() if req in ok)
    assert all(per_request.get(req, 0) == n for req, n in ok.items() if n is not None)


def test_space_freshness(spark, tables):
    folder, feed, log = tables
    got = {r.space_key: (r.complete_crawls, r.incomplete_crawls, r.last_complete_at, r.pages_in_last)
           for r in ingest.space_freshness(spark, folder).collect()}
    assert got == brute.space_freshness(brute.load(folder, "spaces"), feed, log)


def test_job_writes_all_three_tables_from_one_pass(spark, tables, scratch):
    folder, feed, log = tables
    from wikiloom.sources import snapshots
    from wikiloom.sources.tables import read_table
    roots = ingest.run_ingest(spark, read_table(spark, folder, "page_feed"),
                              read_table(spark, folder, "crawl_log"), scratch)
    quarantine = {r.item_id: (r.crawl_id, r.reason)
                  for r in snapshots.read_latest(spark, roots["quarantine"]).collect()}
    assert quarantine == brute.quarantine(feed, log)
    edges = {(r.page_id, r.ancestor_id): r.level
             for r in snapshots.read_latest(spark, roots["hierarchy"]).collect()}
    assert edges == brute.ingest_hierarchy(feed, log)
    assert _spark_records(snapshots.read_latest(spark, roots["pages"])) == _pages_want(feed, log)
