"""DataFrame operators: relational, aggregates, degrees, adjacency, clustering,
traversal (iterative graph jobs), vertex programs and approximate summaries."""
