"""Every job that has a SQL statement of its result is run on Spark and the
SQL is run in DuckDB over the same Parquet tables; the rows must agree."""

from __future__ import annotations

import os

import pytest

from tessera.plans import cluster_jobs as CJ
from tessera.plans import daily_jobs as YJ
from tessera.plans import degree_jobs as DJ
from tessera.plans import file_jobs as FJ
from tessera.plans import graph_jobs as GJ
from tessera.plans import network_jobs as NJ
from tessera.plans import relational_jobs as RJ
from tessera.plans import text_jobs as TJ
from tests.compare import assert_same, duck

CASES = {
    "in_degree_ranking": (DJ.in_degree_ranking, DJ.IN_DEGREE_RANKING_SQL),
    "in_degree_table": (DJ.in_degree_table, DJ.IN_DEGREE_TABLE_SQL),
    "out_degree_ranking": (DJ.out_degree_ranking, DJ.OUT_DEGREE_RANKING_SQL),
    "in_degree_distribution": (DJ.in_degree_distribution, DJ.IN_DEGREE_DISTRIBUTION_SQL),
    "top_k_in_degree": (DJ.top_k_in_degree, DJ.TOP_K_IN_DEGREE_SQL),
    "ranked_in_degree_lines": (DJ.ranked_in_degree_lines, DJ.RANKED_IN_DEGREE_LINES_SQL),
    "vertex_set_from_edges": (DJ.vertex_set_from_edges, DJ.VERTEX_SET_FROM_EDGES_SQL),
    "edge_triplets": (DJ.edge_triplets, DJ.EDGE_TRIPLETS_SQL),
    "partition_initial_state": (GJ.partition_initial_state, GJ.PARTITION_INITIAL_STATE_SQL),
    "bfs_partition": (GJ.bfs_partition, GJ.BFS_PARTITION_SIZES_SQL),
    "bfs_partition_vertices": (GJ.bfs_partition_vertices, GJ.BFS_PARTITION_VERTICES_SQL),
    "bfs_partition_restart": (GJ.bfs_partition_restart, GJ.BFS_PARTITION_VERTICES_SQL),
    "label_partition": (GJ.label_partition, GJ.LABEL_PARTITION_SIZES_SQL),
    "vertex_program_partition": (GJ.vertex_program_partition, GJ.VERTEX_PROGRAM_PARTITION_SIZES_SQL),
    "max_label_propagation": (GJ.max_label_propagation, GJ.MAX_LABEL_PROPAGATION_SQL),
    "partition_edge_cut": (GJ.partition_edge_cut, GJ.PARTITION_EDGE_CUT_SQL),
    "partition_growth": (GJ.partition_growth, GJ.PARTITION_GROWTH_SQL),
    "shortest_paths": (GJ.shortest_paths, GJ.SHORTEST_PATHS_SQL),
    "bounded_weighted_shortest_paths": (GJ.bounded_weighted_shortest_paths, GJ.BOUNDED_WEIGHTED_SHORTEST_PATHS_SQL),
    "adjacency_to_edges": (GJ.adjacency_to_edges, GJ.ADJACENCY_TO_EDGES_SQL),
    "adjacency_list_summary": (GJ.adjacency_list_summary, GJ.ADJACENCY_LIST_SUMMARY_SQL),
    "edges_to_adjacency": (GJ.edges_to_adjacency, GJ.EDGES_TO_ADJACENCY_SQL),
    "kmeans_one_step": (CJ.kmeans_one_step, CJ.KMEANS_ONE_STEP_SQL),
    "kmeans_combined_step": (CJ.kmeans_combined_step, CJ.KMEANS_ONE_STEP_SQL),
    "kmeans_five_rounds": (CJ.kmeans_five_rounds, CJ.KMEANS_FIVE_ROUNDS_SQL),
    "kmeans_restart": (CJ.kmeans_restart, CJ.KMEANS_FIVE_ROUNDS_SQL),
    "kmeans_cluster_cost": (CJ.kmeans_cluster_cost, CJ.KMEANS_CLUSTER_COST_SQL),
    "point_cluster_assignment": (CJ.point_cluster_assignment, CJ.POINT_CLUSTER_ASSIGNMENT_SQL),
    "point_centroid_distances": (CJ.point_centroid_distances, CJ.POINT_CENTROID_DISTANCES_SQL),
    "cluster_sizes_by_batch": (CJ.cluster_sizes_by_batch, CJ.CLUSTER_SIZES_BY_BATCH_SQL),
    "point_quality_report": (CJ.point_quality_report, CJ.POINT_QUALITY_REPORT_SQL),
    "employee_department_join": (RJ.employee_department_join, RJ.EMPLOYEE_DEPARTMENT_PAIRS_SQL),
    "employee_department_join_with_address": (
        RJ.employee_department_join_with_address, RJ.EMPLOYEE_DEPARTMENT_ADDRESS_SQL),
    "employee_department_sql": (RJ.employee_department_sql, RJ.EMPLOYEE_DEPARTMENT_NAMES_SQL),
    "employee_department_tagged_union": (RJ.employee_department_tagged_union, RJ.TAGGED_UNION_SQL),
    "department_cogroup": (RJ.department_cogroup, RJ.DEPARTMENT_COGROUP_SQL),
    "department_headcount": (RJ.department_headcount, RJ.DEPARTMENT_HEADCOUNT_SQL),
    "orphan_employee_rows": (RJ.orphan_employee_rows, RJ.ORPHAN_EMPLOYEE_ROWS_SQL),
    "key_average": (RJ.key_average, RJ.KEY_AVERAGE_SQL),
    "key_batch_partials": (RJ.key_batch_partials, RJ.KEY_BATCH_PARTIALS_SQL),
    "key_average_merged": (RJ.key_average_merged, RJ.KEY_AVERAGE_MERGED_SQL),
    "key_summary": (RJ.key_summary, RJ.KEY_SUMMARY_SQL),
    "edge_lines_lenient": (TJ.edge_lines_lenient, TJ.EDGE_LINES_LENIENT_SQL),
    "employee_lines_lenient": (TJ.employee_lines_lenient, TJ.EMPLOYEE_LINES_LENIENT_SQL),
    "department_lines_lenient": (TJ.department_lines_lenient, TJ.DEPARTMENT_LINES_LENIENT_SQL),
    "pair_lines_strict": (TJ.pair_lines_strict, TJ.PAIR_LINES_STRICT_SQL),
    "point_lines": (TJ.point_lines, TJ.POINT_LINES_SQL),
    "centroid_lines": (TJ.centroid_lines, TJ.CENTROID_LINES_SQL),
    "adjacency_lines": (TJ.adjacency_lines, TJ.ADJACENCY_LINES_SQL),
    "landed_lines_quarantine": (TJ.landed_lines_quarantine, TJ.LANDED_LINES_QUARANTINE_SQL),
    "landed_lines_validation_report": (TJ.landed_lines_validation_report, TJ.LANDED_LINES_VALIDATION_REPORT_SQL),
    "in_degree_from_text": (TJ.in_degree_from_text, TJ.IN_DEGREE_FROM_TEXT_SQL),
    "key_average_from_text": (TJ.key_average_from_text, TJ.KEY_AVERAGE_FROM_TEXT_SQL),
    "employee_department_join_from_text": (
        TJ.employee_department_join_from_text, TJ.EMPLOYEE_DEPARTMENT_JOIN_FROM_TEXT_SQL),
    "kmeans_from_text": (TJ.kmeans_from_text, TJ.KMEANS_FROM_TEXT_SQL),
    "bfs_partition_from_text": (TJ.bfs_partition_from_text, TJ.BFS_PARTITION_FROM_TEXT_SQL),
    "adjacency_upsert": (TJ.adjacency_upsert, TJ.ADJACENCY_UPSERT_SQL),
    "triangle_counts": (NJ.triangle_counts, NJ.TRIANGLE_COUNTS_SQL),
    "partition_export": (NJ.partition_export, NJ.PARTITION_EXPORT_SQL),
    "partition_seeded_by_files": (FJ.partition_seeded_by_files, FJ.PARTITION_SEEDED_BY_FILES_SQL),
    "daily_in_degree_backfill": (YJ.daily_in_degree_backfill, YJ.DAILY_IN_DEGREE_SQL),
    "edge_table_incremental_load": (TJ.edge_table_incremental_load, TJ.EDGE_TABLE_INCREMENTAL_LOAD_SQL),
}

# The odd folder is a small copy of the tables with NULLs, copies and
# repeated keys; sf0.01 is a regular scale.
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)
