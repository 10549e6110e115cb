"""Physical plans: the work stays JVM-side, scans read only what they need,
and a k-means step shuffles cluster sums, never points."""

from __future__ import annotations

import contextlib
import io
import os

from tessera.operators import clustering as C
from tessera.operators import degrees as D
from tessera.sources.tables import read_table


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_kmeans_step_exchanges_only_cluster_sums(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pts = read_table(spark, folder, "plane_points").select("x", "y")
    cents = C.collect_centroids(C.centroid_set(read_table(spark, folder, "centroid_sets"), "grid"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(C.step(pts, cents))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_in_degree_scan_is_pruned_and_filtered(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    edges = read_table(spark, folder, "link_edges")
    plan = plan_of(D.in_degree(edges))
    assert "ReadSchema: struct<node:bigint,link:bigint>" in plan
    assert "IsNotNull(link)" in plan
    assert "partial_count" in plan


def test_jobs_have_no_python_evaluation(spark, data_root):
    from tessera.plans import degree_jobs, relational_jobs, text_jobs

    folder = os.path.join(data_root, "sf0.001")
    for df in (
        degree_jobs.edge_triplets(spark, folder),
        relational_jobs.department_cogroup(spark, folder),
        text_jobs.landed_lines_validation_report(spark, folder),
    ):
        assert "EvalPython" not in plan_of(df)
