"""Physical plans keep the shapes that make the jobs scale."""

import contextlib
import io

import pytest

from conftest import data_dir
from wikiloom.plans import answers, curate, ingest, retrieval, text, vectors

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

LAZY = {
    "page_records": ingest.page_records, "crawl_status": ingest.crawl_status,
    "pages": ingest.pages_frame, "hierarchy": ingest.hierarchy_frame,
    "changed_pages": ingest.changed_pages, "moved_pages": ingest.moved_pages,
    "storage_to_text": text.storage_to_text, "chunks": curate.chunks_frame,
    "subtree_sizes": curate.subtree_sizes, "label_counts": curate.label_counts,
    "vector_quality": vectors.vector_quality, "embed_chunks": vectors.embed_chunks,
    "top_k_per_question": retrieval.top_k_per_question,
    "related_chunks": retrieval.related_chunks, "question_prompts": answers.question_prompts,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_pairwise_or_row_at_a_time_nodes(spark, name):
    plan = _plan(LAZY[name](spark, data_dir("sf0.01")))
    assert not [w for w in FORBIDDEN if w in plan]


def test_ingest_shuffles_by_page_id_once(spark):
    plan = _plan(ingest.pages_frame(spark, data_dir("sf0.01")))
    assert plan.count("hashpartitioning(id#") == 1
    assert "ArrowEvalPython" in plan


def test_top_k_is_blocked_and_group_limited(spark):
    plan = _plan(retrieval.top_k_per_question(spark, data_dir("sf0.01")))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "WindowGroupLimit" in plan


def test_generation_has_one_python_worker_per_task(spark):
    plan = _plan(answers.generate_answers(spark, data_dir("sf0.01")))
    assert plan.split("\n\n")[0].count("ArrowEvalPython") == 1


def test_scans_read_only_needed_columns(spark):
    plan = _plan(vectors.vector_quality(spark, data_dir("sf0.01")))
    assert "embedded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_crawl_summary_join_is_broadcast(spark):
    plan = _plan(ingest.pages_frame(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
