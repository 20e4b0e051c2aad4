"""Cluster vectors around centroids with whole-number arithmetic in SQL expressions.

Components become whole numbers once. Every pass then compares each vector with the
centroids, which are literals of the expression, and adds up the columns of each
cluster. Only those sums, one row per cluster, come back to be divided, so the
result does not depend on how the rows are spread.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

CLUSTERS, PASSES, DIMENSIONS, SCALE, SEED = 40, 5, 64, 256, 2
#: Scaled components beyond this are set to it, so that squared distances fit 64 bits.
MOST = float(1 << 27)
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``components``, each ``floor(scale * x)``, of the usable vectors.

    Vectors of another length, and those with a null or non-finite component, are left out.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x.cast("double") * scale)))

    return vectors.where(usable).select("vec_id", F.transform("embedding", whole).alias("components"))


def nearest_centroid(centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number; ties to the smaller."""
    literal = ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids)
    return F.expr(f"""array_min(transform(array({literal}), (centroid, number) -> struct(
        aggregate(zip_with(components, centroid, (x, y) -> x - y), 0L, (sum, d) -> sum + d * d) AS distance,
        number AS cluster)))""")


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes under ``seed``; ids that are null come last."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [r[0] for r in points.orderBy(mark.asc_nulls_last(), "components").select("components").limit(clusters).collect()]


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid after one pass: its vectors' mean, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("components")[i]) for i in range(len(centroids[0]))]
    own = points.select("components", nearest_centroid(centroids).alias("near"))
    moved = list(centroids)
    for cluster, count, *total in own.groupBy("near.cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [x // count for x in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, passes: int = PASSES,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster of every usable vector after ``passes`` passes, with its squared distance.

    ``cluster_inertia`` and ``inertia`` add the distances up over the cluster and over
    all, up to the largest long; ``centroid_sha256`` is a digest of the final centroid.
    Repeated rows each count. No usable vector gives no row.
    """
    spark = vectors.sparkSession
    points = stored(whole_vectors(vectors, dimensions), "vectors")
    centroids = first_centroids(points, clusters)
    if not centroids:
        return spark.createDataFrame([], RESULT)
    for _ in range(passes):
        centroids = moved_centroids(points, centroids)
    near = points.select("vec_id", nearest_centroid(centroids).alias("near"))
    near = stored(near.select("vec_id", "near.cluster", "near.distance"), "clusters")
    spread = dict(near.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    most, total = (1 << 63) - 1, int(sum(spread.values()))
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(k, min(most, int(n)), min(most, total), digests[k]) for k, n in spread.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return near.join(F.broadcast(facts), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])
