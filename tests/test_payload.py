"""Envelope unwrapping and page records on hand-made payloads."""

import json

import pytest
from pyspark.sql import functions as F

from wikiloom.functions import payload as P
from wikiloom.operators import pages as PG

# Made-up wiki payloads for the test.
PAGE = {"id": "9", "title": "Runbook",
        "body": {"storage": {"value": "<p>Restart &amp; wait</p>"}},
        "ancestors": [{"id": "1", "title": "Root"}, "junk", {"id": "2"},
                      {"id": "3", "title": "Team"}, {"id": "4", "title": ""}],
        "metadata": {"labels": {"results": [{"name": "ops"}, {"name": ""}, 5, {"name": "ops"}]}},
        "space": {"name": "Engineering"},
        "version": {"number": 3, "when": "2024-03-01T10:00:00.000+02:00"}}


def _feed(spark, payloads):
    rows = [(i, 1, 1, "ENG", 0, None, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "item_id bigint, request_id bigint, crawl_id bigint, space_key string, "
              "position int, fetched_at timestamp, landed_at timestamp, payload string")


@pytest.mark.parametrize("payload,found", [
    ('{"id": "1", "data": {"id": "2"}}', "1"),
    ('{"page": {"id": "1"}, "data": {"id": "2"}}', "2"),
    ('{"data": {"id": ""}, "item": {"id": "2"}}', "2"),
    ('{"z": {"id": "1"}, "a": {"id": "2"}}', "1"),
    ('{"rows": [3, {"id": "1"}, {"id": "2"}]}', "1"),
    ('{"size": 0}', None),
    ('{"id": null}', None),
    ('[{"id": "1"}]', None),
    ("5", None),
    ("not json", None),
    ('{"id": "1"},"end":5', None),
    ('{"id": "1"},"payload":{"id": "2"}', None),
    ('{"id": "1"},{"id": "2"}', None),
    ('{"id": "1"},"x"],["y"', None),
    ('{"id": "1"} {"id": "2"}', None),
])
def test_unwrap(spark, payload, found):
    row = PG.unwrap_envelope(_feed(spark, [payload])).first()
    assert row.page_id == found
    if payload == '{"id": null}':
        assert row.found


def test_flatten_batches(spark):
    rows = PG.flatten_batches(_feed(spark, ['[{"id": "1"}, 7, {"data": {"id": "2"}}]',
                                            '{"rows": [{"id": "3"}, {"id": "4"}]}', "[]"])).collect()
    assert sorted((r.item_id, r.seq, r.page_id) for r in rows) == [(0, 0, "1"), (0, 2, "2"), (1, 0, "3")]


def test_page_record(spark):
    rec = PG.page_records(_feed(spark, [json.dumps(PAGE)])).first()
    assert rec.content == "Restart & wait"
    assert [(a.id, a.title) for a in rec.ancestors] == [("1", "Root"), ("3", "Team")]
    assert rec.parent_id == "3"
    assert rec.labels == ["ops", "ops"]
    assert rec.created == rec.updated == "2024-03-01T10:00:00.000+02:00"
    assert rec.version == 3 and rec.space_name == "Engineering" and rec.space_key == "ENG"
    edges = PG.page_edges(_feed(spark, [json.dumps(PAGE)])).collect()
    assert sorted((e.ancestor_id, e.level) for e in edges) == [("1", 1), ("2", 3), ("3", 4), ("4", 5)]


def test_minimal_record_defaults(spark):
    rec = PG.page_records(_feed(spark, ['{"id": "1", "title": "Root"}'])).first()
    assert (rec.content, rec.content_html, rec.ancestors, rec.parent_id, rec.space_name,
            rec.labels, rec.version, rec.created) == ("", "", [], None, "", [], 0, "")


def test_null_leaves_and_containers(spark):
    rec = PG.page_records(_feed(spark, [
        '{"id": "1", "title": null, "body": {"storage": {"value": null}}, "version": null,'
        ' "space": {"name": null}}'])).first()
    assert rec.title is None and rec.content_html is None and rec.content == ""
    assert rec.version == 0 and rec.space_name is None


def test_reject_reasons(spark):
    df = _feed(spark, ["{bad", '{"size": 0}', '{"id": "1"}', '{"id": "1", "title": null}'])
    got = [r.reason for r in df.select(PG.reject_reason(F.col("payload")).alias("reason"))
           .orderBy(F.monotonically_increasing_id()).collect()]
    assert got == ["not_json", "no_page", "no_title", None]


def test_truthy_ids(spark):
    df = spark.createDataFrame([(p,) for p in ['{"id": 0}', '{"id": false}', '{"id": ""}',
                                               '{"id": "0"}', '{"id": 12}', '{"id": null}']], "p string")
    got = [r.t for r in df.select(P.has_id(P.parse("p")).alias("t")).collect()]
    assert got == [False, False, False, True, True, False]
