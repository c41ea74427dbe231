"""K-means clustering of violation coordinates.

Points are (Latitude, Longitude) in raw degrees with Euclidean distance.
The first centres are drawn as in k-means||: in a few rounds over the data,
many points at a time, the likelier the worse the points drawn so far
represent them. Chance comes from a hash of each point, so the same rows give
the same clusters however they are split over partitions. Then every centre
moves to the mean of its points, for at most 20 rounds or until none moves
more than 1e-4. Cluster labels are renumbered 0, 1, ... by centre latitude
then longitude. Only candidates and centres ever reach the driver: a few per k.

Scoring against stored centres is done with plain column expressions: the
squared distance to every centre, the least of them, and the first label
that attains it, so ties go to the smaller label.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.cleaning import filter_geocoded
from roadwatch.schema import CLEAN_COLUMNS

K = 5
SEED = 1
WEIGHT = "weight"
#: Rounds that draw candidates for the first centres, and how many each draws per cluster.
SEEDING_ROUNDS = 2
OVERSAMPLING = 2
#: Ways to choose the first centres from the candidates that are compared.
SEEDING_TRIES = 20
MAX_ROUNDS = 20
TOLERANCE = 1e-4

Centres = list[tuple[float, float]]


def has_at_least(df: DataFrame, n: int) -> bool:
    """Whether ``df`` has ``n`` rows, reading no more than ``n`` of them."""
    return df.limit(n).count() >= n


def weighted_points(geocoded: DataFrame) -> DataFrame:
    """The different points with their number of rows."""
    return geocoded.groupBy("Latitude", "Longitude").agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def _draw(points: DataFrame, drawn: Centres, n: int, seed: int) -> Centres:
    """``n`` more points, drawn with chances in proportion to their weighted squared distance from those ``drawn``.

    Every point gets an exponential waiting time from its hash, and the first
    ones win. That needs no total, and no more than ``n`` rows of any task.
    """
    costs = _nearest_of_each_fit(points, {0: drawn}) if drawn else points.withColumn("cost", F.lit(1.0))
    share = F.col(WEIGHT) * F.col("cost")
    chance = (F.shiftrightunsigned(F.xxhash64("Latitude", "Longitude", F.lit(seed), F.lit(len(drawn))), 11) + 1) / F.lit(float(1 << 53))
    waiting = costs.select("Latitude", "Longitude", share.alias("share"), (-F.ln(chance)).alias("time")).where("share > 0")
    first = waiting.orderBy(F.col("time") / F.col("share"), "Latitude", "Longitude").limit(n)
    return [(r.Latitude, r.Longitude) for r in first.collect()]


def _choose(candidates: Sequence[tuple[float, float, float]], k: int, seed: int) -> Centres:
    """Up to ``k`` different candidates that represent all of them well: the best of several k-means++ draws."""
    rng = random.Random(seed)
    best_cost, best = float("inf"), []
    for _ in range(SEEDING_TRIES):
        chosen, costs = [], [weight for _, _, weight in candidates]
        while len(chosen) < k and any(cost > 0 for cost in costs):
            lat, lon, _ = rng.choices(candidates, costs)[0]
            away = [w * ((a - lat) ** 2 + (b - lon) ** 2) for a, b, w in candidates]
            costs = [min(c, d) for c, d in zip(costs, away)] if chosen else away
            chosen.append((lat, lon))
        if sum(costs) < best_cost or not best:
            best_cost, best = sum(costs), chosen
    return best


def _nearest_of_each_fit(points: DataFrame, fits: dict[int, Centres]) -> DataFrame:
    """The points once per fit, with the label and squared distance of their nearest centre, ties to the smaller label.

    The centres come in by a join, as one row per fit. The plan is then the
    same in every round and is compiled only once.
    """
    slots = range(max(map(len, fits.values())))
    rows = [[str(k), *(f"{x!r}D" for centre in fits[k] for x in centre)] for k in fits]
    values = ", ".join(f"({', '.join(row + ['null'] * (1 + 2 * len(slots) - len(row)))})" for row in rows)
    centres = points.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t(k, {', '.join(f'lat_{i}, lon_{i}' for i in slots)})")
    each = points.selectExpr("*", f"explode(array({', '.join(map(str, fits))})) AS k").join(F.broadcast(centres), "k")
    distances = [f"(Latitude - lat_{i}) * (Latitude - lat_{i}) + (Longitude - lon_{i}) * (Longitude - lon_{i}) AS d_{i}" for i in slots]
    least = f"least({', '.join(f'd_{i}' for i in slots)})" if len(slots) > 1 else "d_0"
    label = f"CASE {' '.join(f'WHEN d_{i} = cost THEN {i}' for i in slots)} END AS label"
    kept = ["k", *points.columns]
    return each.selectExpr(*kept, *distances).selectExpr("*", f"{least} AS cost").selectExpr(*kept, "cost", label)


def fit_centres(points: DataFrame, ks: Sequence[int], seed: int = SEED) -> dict[int, Centres]:
    """The centres of one k-means fit per ``k``, in label order; all fits share each pass over the weighted points.

    A fit has ``k`` clusters with rows if there are as many different points:
    a cluster that loses its last point starts again at the point that its
    centre represents worst.
    """
    if not ks:
        return {}
    candidates = _draw(points, [], 1, seed)
    for _ in range(SEEDING_ROUNDS):
        candidates += _draw(points, candidates, OVERSAMPLING * max(ks), seed)
    if not candidates:
        return {k: [] for k in ks}
    weights = _nearest_of_each_fit(points, {0: candidates}).groupBy("label").agg(F.sum(WEIGHT).alias(WEIGHT)).collect()
    weighted = [(*candidates[r.label], r.weight) for r in sorted(weights)]
    fits = {k: _choose(weighted, k, seed) for k in ks}

    sums = [(F.sum(F.col(c) * F.col(WEIGHT)) / F.sum(WEIGHT)).alias(c) for c in ("Latitude", "Longitude")]
    moving = list(ks)
    for _ in range(MAX_ROUNDS):
        if not moving:
            break
        nearest = _nearest_of_each_fit(points, {k: fits[k] for k in moving})
        means = {(r.k, r.label): (r.Latitude, r.Longitude) for r in nearest.groupBy("k", "label").agg(*sums).collect()}
        for k in list(moving):
            lost = [label for label in range(len(fits[k])) if (k, label) not in means]
            if lost:
                misfits = nearest.where(F.col("k") == k).orderBy(F.desc(F.col("cost") * F.col(WEIGHT)), "Latitude", "Longitude").limit(len(lost))
                means |= {(k, label): (r.Latitude, r.Longitude) for label, r in zip(lost, misfits.collect())}
            new = [means[k, label] for label in range(len(fits[k]))]
            moved = max((a - c) ** 2 + (b - d) ** 2 for (a, b), (c, d) in zip(fits[k], new))
            fits[k] = new
            if moved <= TOLERANCE**2:
                moving.remove(k)
    return {k: sorted(centres) for k, centres in fits.items()}


def fit_kmeans(geocoded: DataFrame, k: int = K, seed: int = SEED) -> Centres:
    """The k-means centres of geocoded rows, sorted by latitude then longitude: index = label.

    The points are persisted for the fit, since every round passes over them.
    A lost copy is recomputed from its lineage.
    """
    points = weighted_points(geocoded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_centres(points, [k], seed)[k]
    finally:
        points.unpersist()


def save_model(spark: SparkSession, centres: Centres, path: str) -> None:
    """Stores the centres as a small table with their labels."""
    rows = [(label, *centre) for label, centre in enumerate(centres)]
    spark.createDataFrame(rows, "prediction int, Latitude double, Longitude double").coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> Centres:
    """The centres stored at ``path`` in label order."""
    return [(r.Latitude, r.Longitude) for r in sorted(spark.read.parquet(path).collect())]


def _squared_distances(centres: Sequence[tuple[float, float]]) -> list[Column]:
    lat, lon = F.col("Latitude"), F.col("Longitude")
    return [(lat - F.lit(a)) * (lat - F.lit(a)) + (lon - F.lit(b)) * (lon - F.lit(b)) for a, b in centres]


def nearest_centre(centres: Sequence[tuple[float, float]]) -> tuple[Column, Column]:
    """Columns (label, squared distance) of the nearest centre, ties to the smaller label."""
    dists = _squared_distances(centres)
    best = dists[0] if len(dists) == 1 else F.least(*dists)
    label = F.lit(len(dists) - 1)
    for i in range(len(dists) - 2, -1, -1):
        label = F.when(dists[i] == best, F.lit(i)).otherwise(label)
    return label.cast("int"), best


def score_records(geocoded: DataFrame, centres: Sequence[tuple[float, float]]) -> DataFrame:
    """Labels each row with its nearest centre and the Euclidean distance to it."""
    label, best = nearest_centre(centres)
    return geocoded.withColumns({"prediction": label, "Distance": F.sqrt(best)})


def score_with_model(geocoded: DataFrame, model_path: str) -> DataFrame:
    """Scores rows against a stored k-means model without refitting it."""
    return score_records(geocoded, load_model(geocoded.sparkSession, model_path))


def assign_clusters(clean: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """Every geocoded row with its renumbered k-means label.

    Fewer than ``k`` geocoded rows give no rows.
    """
    geocoded = filter_geocoded(clean).select(CLEAN_COLUMNS)
    if not has_at_least(geocoded, k):
        return geocoded.withColumn("prediction", F.lit(None).cast("int")).limit(0)
    label, _ = nearest_centre(fit_kmeans(geocoded, k, seed))
    return geocoded.withColumn("prediction", label)


def kmeans_cluster_density(assigned: DataFrame) -> DataFrame:
    """Rows per cluster label, largest first, ties by label."""
    return (
        assigned.groupBy("prediction")
        .agg(F.count(F.lit(1)).alias("Violation_Count"))
        .orderBy(F.desc("Violation_Count"), F.asc("prediction"))
    )


def kmeans_centroids(assigned: DataFrame) -> DataFrame:
    """Per label: the mean coordinates of its rows and their number."""
    return assigned.groupBy("prediction").agg(
        F.avg("Latitude").alias("Center_Latitude"),
        F.avg("Longitude").alias("Center_Longitude"),
        F.count(F.lit(1)).alias("Violation_Count"),
    )


def fit_and_store(clean: DataFrame, model_path: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Fits the model, saves it at ``model_path`` and reports its clusters.

    Fewer than ``k`` geocoded rows store nothing and give no rows.
    """
    geocoded = filter_geocoded(clean).select(CLEAN_COLUMNS)
    empty = geocoded.select(
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("Center_Latitude"),
        F.lit(None).cast("double").alias("Center_Longitude"),
        F.lit(None).cast("bigint").alias("Violation_Count"),
    ).limit(0)
    if not has_at_least(geocoded, k):
        return empty
    centres = fit_kmeans(geocoded, k, seed)
    save_model(geocoded.sparkSession, centres, model_path)
    label, _ = nearest_centre(centres)
    return kmeans_centroids(geocoded.withColumn("prediction", label))


def kmeans_cost_by_k(clean: DataFrame, ks: Sequence[int] = range(2, 11), seed: int = SEED) -> DataFrame:
    """Cost and occupied clusters of one fit per k, to choose the cluster count; no row for a k above the number of rows.

    The points are persisted once for all fits, which share every pass, and one
    more gives the costs and clusters of every fit: one row, whatever the input.
    """
    points = weighted_points(filter_geocoded(clean)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = points.agg(F.sum(WEIGHT)).first()[0] or 0
        centres = fit_centres(points, [k for k in ks if rows >= k], seed)
        fits = {k: nearest_centre(found) for k, found in centres.items()}
        costs = [F.sum(best * F.col(WEIGHT)).alias(f"cost_{k}") for k, (_, best) in fits.items()]
        clusters = [F.size(F.collect_set(label)).alias(f"clusters_{k}") for k, (label, _) in fits.items()]
        found = points.agg(F.count(F.lit(1)), *costs, *clusters).first()
    finally:
        points.unpersist()
    costs_by_k = [(k, found[f"clusters_{k}"], found[f"cost_{k}"]) for k in fits]
    return clean.sparkSession.createDataFrame(costs_by_k, "K int, Clusters int, Cost double")
