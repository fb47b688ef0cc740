"""Document clustering with spherical k-means on TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from wordspan.functions import text
from wordspan.operators.weighting import unit_vectors
from wordspan.scaling.joins import Lookup, join_skewed
from wordspan.scaling.workspace import materialize, stage

_HASHED_DIMENSIONS = 1 << 15
_MAX_PASSES = 100
_SEED = 17


def cluster_documents(
    documents: DataFrame, cluster_count: int = 12, max_unsettled: float = 0.04
) -> DataFrame:
    """Return ``doc_id, cluster_id`` and the ``similarity`` of each document's TF-IDF vector to its centroid.

    Spark ML first clusters fixed-width hashed vectors, which keeps the centroids small. The assignments are
    then checked, and refined if necessary, with joins on the full vocabulary, until the fraction of documents
    closer to another cluster is at most ``max_unsettled`` and no empty cluster can be reseeded.
    Documents with a zero vector are excluded.
    """
    vectors = materialize(unit_vectors(documents))
    assignments = _run_hashed_k_means(documents, cluster_count)
    for _ in range(_MAX_PASSES):
        scored = stage(_compare_with_centroids(vectors, assignments, cluster_count))
        summary = scored.groupBy("cluster_id").agg(
            expr("count(*) AS size"),
            expr("count_if(nearest != cluster_id) AS unsettled"),
            expr("min(struct(similarity, doc_id)) AS outlier"),
        )
        cluster_stats = summary.collect()
        if sum(row.unsettled for row in cluster_stats) > max_unsettled * sum(
            row.size for row in cluster_stats
        ):
            assignments = scored.selectExpr("doc_id", "nearest AS cluster_id")
            continue
        empty_ids = sorted(
            set(range(cluster_count)) - {row.cluster_id for row in cluster_stats}
        )
        outliers = sorted(
            row.outlier for row in cluster_stats if row.outlier.similarity < 1 - 1e-12
        )
        if not (empty_ids and outliers):
            return scored.drop("nearest")
        reseed_exprs = [
            when(col("doc_id") == outlier.doc_id, empty_id)
            for outlier, empty_id in zip(outliers, empty_ids)
        ]
        assignments = scored.select(
            "doc_id", coalesce(*reseed_exprs, "cluster_id").alias("cluster_id")
        )
    raise RuntimeError(
        f"The clusters did not settle in {_MAX_PASSES} passes; allow a larger max_unsettled."
    )


def _run_hashed_k_means(documents: DataFrame, cluster_count: int) -> DataFrame:
    """Run k-means on hashed TF-IDF vectors and return ``doc_id, cluster_id``."""
    terms = documents.filter(text.has_terms("body")).select(
        "doc_id", text.terms("body").alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_HASHED_DIMENSIONS
    )
    counts = materialize(hashing_tf.transform(terms).drop("terms"))
    if counts.isEmpty():
        return counts.selectExpr("doc_id", "0 AS cluster_id")
    # Add an empty document to keep every IDF weight positive; cosine distance is undefined for a zero vector.
    empty_doc = hashing_tf.transform(
        documents.sparkSession.sql("SELECT CAST(array() AS array<string>) AS terms")
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        counts.select("counts").union(empty_doc.select("counts"))
    )
    features = idf_model.transform(counts)
    k_means = KMeans(
        k=cluster_count,
        distanceMeasure="cosine",
        maxIter=12,
        predictionCol="cluster_id",
        seed=_SEED,
    )
    return k_means.fit(features).transform(features).select("doc_id", "cluster_id")


def _compare_with_centroids(
    vectors: DataFrame, assignments: DataFrame, cluster_count: int
) -> DataFrame:
    """Return ``doc_id, cluster_id, similarity`` and the ``nearest`` cluster. Ties go to the current cluster."""
    cluster_ids = range(cluster_count)
    members = Lookup.of(assignments).join(vectors, "doc_id")
    sums_sql = ", ".join(f"sum(IF(cluster_id = {i}, weight, 0))" for i in cluster_ids)
    centroids = Lookup.of(
        members.groupBy("word").agg(
            expr("count(*) AS uses"), expr(f"array({sums_sql}) AS sums")
        )
    )
    norms = centroids.rows.selectExpr(
        *(f"sqrt(sum(sums[{i}] * sums[{i}]))" for i in cluster_ids)
    ).first()
    cosines_sql = ", ".join(
        f"sum(weight * sums[{i}]) / {norms[i] or 1.0}D" for i in cluster_ids
    )
    return (
        join_skewed(members, centroids, "word", weight="uses", spread_by="doc_id")
        .groupBy("doc_id", "cluster_id")
        .agg(expr(f"array({cosines_sql}) AS cosines"))
        .selectExpr(
            "doc_id",
            "cluster_id",
            "least(cosines[cluster_id], 1) AS similarity",
            """IF(array_max(cosines) > cosines[cluster_id] + 1e-12,
                  int(array_position(cosines, array_max(cosines))) - 1,
                  cluster_id) AS nearest""",
        )
    )
