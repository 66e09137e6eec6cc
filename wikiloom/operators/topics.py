"""Topics of questions: k-means over their vectors, and how well retrieval serves each."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikiloom.functions.vectors import norm
from wikiloom.session import staged

TOPICS = 20
# k-means ends in a local optimum; the best of several starts is kept.
STARTS = 6
ITERATIONS = 40


def _clusters(distinct: DataFrame, topics: int) -> DataFrame:
    """(unit, cluster) of distinct vectors (unit, n), n being how often each occurs."""
    if distinct.count() <= topics:
        return distinct.select("unit", F.monotonically_increasing_id().alias("cluster"))
    points = distinct.withColumn("features", array_to_vector("unit"))
    best = None
    for seed in range(STARTS):
        model = KMeans(k=topics, weightCol="n", seed=seed, maxIter=ITERATIONS).fit(points)
        empty = topics - sum(size > 0 for size in model.summary.clusterSizes)
        if best is None or (empty, model.summary.trainingCost) < best[0]:
            best = (empty, model.summary.trainingCost), model
    return best[1].transform(points).select("unit", F.col("prediction").cast("long").alias("cluster"))


def question_topics(vectors: DataFrame, hits: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(question_id, topic, top_score, topic_score) per row of ``vectors``
    (question_id, embedding), whose elements are finite and not all zero.

    Vectors are compared by direction. Topic 1 has the most questions; ties go by
    smallest question_id. With fewer than ``topics`` distinct vectors, each is a
    topic. ``top_score`` is the score of the question's first row in ``hits``
    (question_id, rank, score), ``topic_score`` its mean over the topic.
    """
    # Written with its length first: Spark would compute the length again for every element.
    measured = staged(vectors.select("question_id", "embedding", norm("embedding").alias("_norm")), "question-vectors")
    units = staged(measured.select("question_id", F.transform("embedding", lambda x: x / F.col("_norm")).alias("unit")),
                   "unit-vectors")
    clusters = staged(_clusters(staged(units.groupBy("unit").agg(F.count("question_id").cast("double").alias("n")),
                                       "distinct-vectors"), topics), "clusters")
    first = hits.where("rank = 1").select("question_id", F.col("score").alias("top_score"))
    rows = staged(units.join(clusters, "unit").select("question_id", "cluster").join(first, "question_id", "left"), "topics")
    # One row per topic.
    order = Window.orderBy(F.col("n").desc(), "smallest")
    numbered = (rows.groupBy("cluster").agg(F.count("question_id").alias("n"), F.min("question_id").alias("smallest"),
                                            F.avg("top_score").alias("topic_score"))
                .select("cluster", F.row_number().over(order).alias("topic"), "topic_score"))
    return rows.join(numbered, "cluster").select("question_id", "topic", "top_score", "topic_score")
