"""Restarts with other parameters, and late first deliveries, on small rows
made up for the tests."""

import datetime

from tessera.operators import clustering, traversal
from tessera.session import work_dir


def test_a_run_returns_no_more_rounds_than_asked_for(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    seeds = spark.createDataFrame([(0,)], "id long")
    folder = work_dir(spark, "test-rounds")
    assert traversal.bfs(edges, seeds, folder, rounds=4).count() == 5
    assert sorted(r.depth for r in traversal.bfs(edges, seeds, folder, rounds=2).collect()) == [0, 1, 2]
    points = spark.createDataFrame([(float(i), 0.0) for i in range(20)], "x double, y double")
    cents, folder = [(0, (0.0, 0.0)), (1, (1.0, 0.0))], work_dir(spark, "test-kmeans-rounds")
    two = clustering.kmeans(points, cents, 2)
    clustering.kmeans(points, cents, 4, state_dir=folder)
    again = clustering.kmeans(points, cents, 2, state_dir=folder)
    assert again.rounds == 2 and again.centroids == two.centroids
