import math

from roadwatch.operators import clustering
from roadwatch.schema import CLEAN_SCHEMA


def clean_points(spark, points):
    import datetime

    ts = datetime.datetime(2024, 1, 7, 10, 0, 0)
    rows = [(f"id{i}", ts, "A", "T", None, None, lat, lon) for i, (lat, lon) in enumerate(points)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_too_few_rows_give_no_clusters(spark):
    df = clean_points(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0)])
    assert clustering.assign_clusters(df).count() == 0
    assert clustering.kmeans_cluster_density(clustering.assign_clusters(df)).count() == 0


def test_repeated_points_give_one_cluster_per_point(spark):
    corners = [(0.0, 0.0), (0.0, 10.0), (10.0, 0.0), (10.0, 10.0)]
    df = clean_points(spark, [corners[i % 4] for i in range(500)])
    assigned = clustering.assign_clusters(df)
    density = clustering.kmeans_cluster_density(assigned).collect()
    assert sorted(r.Violation_Count for r in density) == [125, 125, 125, 125]
    labels = {(r.Latitude, r.Longitude): r.prediction for r in assigned.collect()}
    assert labels == {(0.0, 0.0): 0, (0.0, 10.0): 1, (10.0, 0.0): 2, (10.0, 10.0): 3}


def test_labels_have_nearest_mean_centre(spark, tmp_dir):
    pts = [(i * 0.37 % 5.0, (i * 0.91) % 7.0) for i in range(300)] + [(50.0 + i % 3, 50.0) for i in range(50)]
    df = clean_points(spark, pts)
    centroids = clustering.fit_and_store(df, f"{tmp_dir}/model").collect()
    centres = [(r.Center_Latitude, r.Center_Longitude) for r in sorted(centroids, key=lambda r: r.prediction)]
    assert sum(r.Violation_Count for r in centroids) == len(pts)
    scored = clustering.score_with_model(df, f"{tmp_dir}/model").collect()
    model_centres = clustering.load_model(spark, f"{tmp_dir}/model")
    for r in scored:
        dists = [math.dist((r.Latitude, r.Longitude), c) for c in model_centres]
        assert r.prediction == dists.index(min(dists))
        assert math.isclose(r.Distance, min(dists), rel_tol=1e-9, abs_tol=1e-12)
    assert len(centres) <= 5


def test_cost_by_k_is_a_brute_force_sum(spark):
    pts = [(float(i % 7), float(i % 11)) for i in range(200)]
    df = clean_points(spark, pts)
    rows = {r.K: r for r in clustering.kmeans_cost_by_k(df, ks=[2, 3]).collect()}
    assert set(rows) == {2, 3}
    for r in rows.values():
        centres = clustering.fit_kmeans(df, r.K)
        nearest = [min((math.dist(p, c), i) for i, c in enumerate(centres)) for p in pts]
        assert math.isclose(r.Cost, sum(d * d for d, _ in nearest), rel_tol=1e-9)
        assert r.Clusters == len({i for _, i in nearest})
    assert clustering.kmeans_cost_by_k(df.limit(2), ks=[3]).count() == 0


def test_clusters_do_not_depend_on_how_the_source_is_split(spark):
    pts = [((i * 0.37) % 5.0, (i * 0.91) % 7.0) for i in range(400)] + [(0.0, 0.0)] * 200
    df = clean_points(spark, pts)
    fits = [clustering.fit_kmeans(df.repartition(n)) for n in (2, 5, 64)]
    for other in fits[1:]:
        assert all(math.dist(a, b) < 1e-9 for a, b in zip(fits[0], other, strict=True))


def test_far_off_points_leave_room_for_every_cluster(spark):
    pts = [(40.0 + i % 30 / 1000, -74.0 + i // 30 / 1000) for i in range(600)] + [(0.0, 0.0)] * 40 + [(181.0, 500.0), (-99.0, 999.0)]
    df = clean_points(spark, pts)
    for k in (2, 5, 8):
        assert clustering.kmeans_cluster_density(clustering.assign_clusters(df, k)).count() == k


def test_a_cluster_for_each_of_few_points(spark):
    df = clean_points(spark, [(1.0, 1.0)] * 900 + [(1.0, 1.0001), (1.0, 1.0002), (2.0, 2.0), (50.0, 50.0)])
    assert sorted(r.Violation_Count for r in clustering.kmeans_cluster_density(clustering.assign_clusters(df)).collect()) == [1, 1, 1, 1, 900]
    assert clustering.kmeans_cluster_density(clustering.assign_clusters(df, 9)).count() == 5


def test_every_table_gives_five_clusters(spark, data_root):
    import os

    from roadwatch.operators import cleaning

    for size in ("sf0.001", "sf0.01"):
        clean = cleaning.clean(spark.read.parquet(os.path.join(data_root, size, "violation_records.parquet")))
        assert clustering.kmeans_cluster_density(clustering.assign_clusters(clean)).count() == 5


def test_laws_on_the_feed(spark, data_root, tmp_dir):
    import os

    from roadwatch.operators import cleaning

    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "violation_records.parquet"))
    clean = cleaning.clean(raw)
    geocoded = cleaning.filter_geocoded(clean).count()
    centroids = sorted(clustering.fit_and_store(clean, f"{tmp_dir}/model").collect(), key=lambda r: r.prediction)
    model_centres = clustering.load_model(spark, f"{tmp_dir}/model")
    assert sum(r.Violation_Count for r in centroids) == geocoded
    assert [r.prediction for r in centroids] == list(range(len(centroids))) and len(centroids) <= 5
    for r in centroids:
        c = model_centres[r.prediction]
        assert math.dist((r.Center_Latitude, r.Center_Longitude), c) < 1e-3
    assigned = clustering.assign_clusters(clean)
    assert assigned.count() == geocoded
    density = clustering.kmeans_cluster_density(assigned).collect()
    assert [r.Violation_Count for r in density] == sorted((r.Violation_Count for r in density), reverse=True)
