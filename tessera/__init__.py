"""tessera: batch and streaming analytics on Spark DataFrames.

Clustering (k-means from given centroids), graph jobs (seeded partitioning by
breadth-first search, vertex programs, shortest paths, components, degree
rankings), relational jobs (joins, cogroups, per-key averages) and readers for
comma-separated text that lands line by line.  Every operator takes and returns
DataFrames; iterative jobs keep their per-round state in folders under the
session's checkpoint directory so that they can resume after a stop.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
