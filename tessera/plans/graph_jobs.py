"""Graph partitioning, propagation, paths and components.

Partitioning reads ``vertex_adjacency``: each row gives directed edges
``id -> element``; copies of a row count once; the vertex set is every id and
every list element.  Seeds are the ten smallest distinct ids.  A vertex within
R directed hops of a seed carries the largest of its nearest seeds; the size
reports add a ``-1`` row for unassigned vertices when there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.formatting import joined
from tessera.operators import adjacency as A
from tessera.operators import pregel as P
from tessera.operators import traversal as T
from tessera.session import join_path, work_dir
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table


class AdjacencyGraph:
    """Edges, vertex set and seeds of an adjacency table."""

    def __init__(self, adjacency: DataFrame, n_seeds: int = 10):
        rows = A.distinct_rows(adjacency.select("id", "adjacent"))
        self.rows = rows
        self.edges = A.to_edges(rows)
        self.vertices = A.vertex_set(rows)
        self.seeds = T.smallest_ids(rows.select("id"), n_seeds)


def _graph(spark: SparkSession, sf_dir: str, n_seeds: int = 10) -> AdjacencyGraph:
    return AdjacencyGraph(read_table(spark, sf_dir, "vertex_adjacency"), n_seeds)


def partition_initial_state(spark: SparkSession, sf_dir: str, n_seeds: int = 10) -> DataFrame:
    """Seeds labelled with their own id at depth 0, all other vertices NULL."""
    g = _graph(spark, sf_dir, n_seeds)
    return T.seed_state(g.vertices, g.seeds).select("id", "label", F.col("depth").cast("int"))


def bfs_partition(
    spark: SparkSession, sf_dir: str, rounds: int = 8, n_seeds: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Partition sizes after ``rounds`` rounds of multi-source breadth-first
    search; every round's assignments are saved under ``<out>/state`` and the
    sizes written as ``label<TAB>size`` lines under ``<out>/sizes``."""
    out_dir = out_dir or work_dir(spark, "bfs_partition")
    g = _graph(spark, sf_dir, n_seeds)
    reached = T.bfs(g.edges, g.seeds, join_path(out_dir, "state"), rounds)
    sizes = materialize(T.partition_sizes(g.vertices, reached))
    write_lines(sizes, join_path(out_dir, "sizes"), joined("\t", F.col("label"), F.col("size")))
    return sizes


def bfs_partition_vertices(
    spark: SparkSession, sf_dir: str, rounds: int | None = 8, n_seeds: int = 10, state_dir: str | None = None
) -> DataFrame:
    """Per vertex: nearest seed label and hop depth (NULL when unreached)."""
    state_dir = state_dir or work_dir(spark, "bfs_partition_vertices")
    g = _graph(spark, sf_dir, n_seeds)
    reached = T.bfs(g.edges, g.seeds, state_dir, rounds)
    return T.per_vertex(g.vertices, reached).select("id", "label", F.col("depth").cast("int"))


def bfs_partition_unbounded(spark: SparkSession, sf_dir: str, n_seeds: int = 10) -> DataFrame:
    """The breadth-first partition run until the frontier is empty."""
    return bfs_partition_vertices(spark, sf_dir, rounds=None, n_seeds=n_seeds)


def bfs_partition_restart(
    spark: SparkSession, sf_dir: str, rounds: int = 8, stop_after: int = 3, state_dir: str | None = None
) -> DataFrame:
    """Run the eight-round partition, stop after ``stop_after`` rounds, then
    start again on the same state folder: the second run detects the last
    committed round and continues from it to round ``rounds``."""
    state_dir = state_dir or work_dir(spark, "bfs_partition_restart")
    g = _graph(spark, sf_dir)
    T.bfs(g.edges, g.seeds, state_dir, rounds, stop_after=stop_after)
    reached = T.bfs(g.edges, g.seeds, state_dir, rounds)
    return T.per_vertex(g.vertices, reached).select("id", "label", F.col("depth").cast("int"))


def label_partition(
    spark: SparkSession, sf_dir: str, rounds: int = 12, n_seeds: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Seeded label spreading where the first label to arrive stays (the
    largest offered in its round), reported as (label, size) and written as
    ``label<TAB>size`` lines.  Spreading from every labelled vertex each round
    offers an unlabelled vertex exactly the labels of its in-neighbours
    labelled in the previous round, so this is the breadth-first frontier loop."""
    out_dir = out_dir or work_dir(spark, "label_partition")
    g = _graph(spark, sf_dir, n_seeds)
    reached = T.bfs(g.edges, g.seeds, join_path(out_dir, "state"), rounds)
    sizes = materialize(T.partition_sizes(g.vertices, reached))
    write_lines(sizes, join_path(out_dir, "sizes"), joined("\t", F.col("label"), F.col("size")))
    return sizes


def vertex_program_partition(spark: SparkSession, sf_dir: str, max_iter: int = 5, n_seeds: int = 10) -> DataFrame:
    """Seeded partitioning written as a vertex program with at most
    ``max_iter`` supersteps; (label, size) ordered by label."""
    g = _graph(spark, sf_dir, n_seeds)
    labels = P.seeded_partition_program(g.vertices, T.simple_edges(g.edges), g.seeds, max_iter)
    return T.partition_sizes(g.vertices, labels).orderBy("label")


def max_label_propagation(spark: SparkSession, sf_dir: str, max_iter: int = 5) -> DataFrame:
    """Per vertex, the largest id that reaches it in at most ``max_iter`` edges."""
    g = _graph(spark, sf_dir)
    return P.max_label_program(g.vertices, T.simple_edges(g.edges), max_iter)


def partition_edge_cut(spark: SparkSession, sf_dir: str, rounds: int = 8) -> DataFrame:
    """Per source label of the eight-round partition (-1 = unassigned): edges
    staying inside the partition and edges leaving it.  Every list element of
    every distinct row is an edge, repeats included."""
    g = _graph(spark, sf_dir)
    reached = T.bfs(g.edges, g.seeds, work_dir(spark, "partition_edge_cut"), rounds)
    labels = T.per_vertex(g.vertices, reached).select("id", F.coalesce("label", F.lit(-1)).alias("label"))
    return T.edge_cut(g.edges, labels)


def _link_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "link_edges").select("node", "link", "weight")


def shortest_paths(spark: SparkSession, sf_dir: str, source: int | None = None, max_edges: int = 5) -> DataFrame:
    """Hop distances from ``source`` (default: the most active source) over
    at most ``max_edges`` edges; unreached vertices are absent."""
    edges = _link_edges(spark, sf_dir)
    src = T.most_active_source(edges) if source is None else source
    seeds = spark.createDataFrame([(src,)], "id bigint")
    reached = T.bfs(
        edges.select(F.col("node").alias("src"), F.col("link").alias("dst")),
        seeds,
        work_dir(spark, "shortest_paths"),
        max_edges,
    )
    return reached.select("id", F.col("depth").cast("bigint").alias("distance"))


def weighted_shortest_paths(spark: SparkSession, sf_dir: str, source: int | None = None) -> DataFrame:
    """Least total weight from ``source`` to every reachable vertex."""
    edges = _link_edges(spark, sf_dir)
    src = T.most_active_source(edges) if source is None else source
    return T.weighted_distances(edges, src)


def bounded_weighted_shortest_paths(
    spark: SparkSession, sf_dir: str, source: int | None = None, max_edges: int = 5
) -> DataFrame:
    """Least total weight from ``source`` over paths of at most ``max_edges``."""
    edges = _link_edges(spark, sf_dir)
    src = T.most_active_source(edges) if source is None else source
    return T.weighted_distances(edges, src, max_edges)


def weakly_connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected components of the undirected edge list, labelled by the
    largest member id."""
    return T.connected_components(_link_edges(spark, sf_dir))


def vertex_program_hop_distances(spark: SparkSession, sf_dir: str, max_iter: int | None = None) -> DataFrame:
    """A user-defined vertex program on the edge list: hop distances from the
    most active source, sent along edges and merged by minimum until no vertex
    improves, or for at most ``max_iter`` supersteps.  Returns (id, distance) for every
    vertex, NULL where not reached."""
    edges = _link_edges(spark, sf_dir).where(F.col("node").isNotNull() & F.col("link").isNotNull())
    src = T.most_active_source(edges)
    e = T.simple_edges(edges, "node", "link")
    vertices = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return P.hop_distance_program(vertices, e, src, max_iter)


def adjacency_to_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One (src, dst, pos) row per list element of each distinct row."""
    rows = A.distinct_rows(read_table(spark, sf_dir, "vertex_adjacency"))
    return A.to_edges(rows, with_position=True)


def adjacency_list_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vertex row: first neighbour, list length, self-loops, distinct targets."""
    return A.list_summary(read_table(spark, sf_dir, "vertex_adjacency"))


def edges_to_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each source with all its targets (sorted, repeats kept) and their count."""
    return A.from_edges(_link_edges(spark, sf_dir))


# ---------------------------------------------------------------------------
# The same results as plain SQL over the tables (DuckDB dialect), used by the
# tests to check the jobs above.  Breadth-first search is a depth-bounded
# recursive query; the propagation jobs unroll one common table expression
# per round.

_ADJACENCY_EDGES = """
rows AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency),
edges AS (SELECT DISTINCT id AS src, unnest(adjacent) AS dst FROM rows),
vertices AS (SELECT id FROM rows UNION SELECT dst FROM edges),
seeds AS (SELECT DISTINCT id FROM rows ORDER BY id LIMIT 10)
"""


def _bfs_vertices_sql(rounds: int) -> str:
    return f"""
WITH RECURSIVE {_ADJACENCY_EDGES.strip()},
walk(id, label, depth) AS (
  SELECT id, id, 0 FROM seeds
  UNION
  SELECT e.dst, w.label, w.depth + 1 FROM walk w JOIN edges e ON w.id = e.src WHERE w.depth < {rounds}
),
best AS (
  SELECT id, max(label) FILTER (WHERE depth = md) AS label, md AS depth
  FROM (SELECT id, label, depth, min(depth) OVER (PARTITION BY id) AS md FROM walk)
  GROUP BY id, md
)
SELECT v.id, b.label, b.depth::INTEGER AS depth FROM vertices v LEFT JOIN best b ON v.id = b.id
"""


def _sizes_sql(rounds: int) -> str:
    return f"""
SELECT coalesce(label, -1)::BIGINT AS label, count(*) AS size
FROM ({_bfs_vertices_sql(rounds)}) GROUP BY 1
"""


BFS_PARTITION_VERTICES_SQL = _bfs_vertices_sql(8)
BFS_PARTITION_SIZES_SQL = _sizes_sql(8)
LABEL_PARTITION_SIZES_SQL = _sizes_sql(12)
VERTEX_PROGRAM_PARTITION_SIZES_SQL = _sizes_sql(5)

PARTITION_INITIAL_STATE_SQL = f"""
WITH {_ADJACENCY_EDGES.strip()}
SELECT v.id, s.id AS label, CASE WHEN s.id IS NOT NULL THEN 0 END::INTEGER AS depth
FROM vertices v LEFT JOIN seeds s ON v.id = s.id
"""

PARTITION_EDGE_CUT_SQL = f"""
WITH labels AS (SELECT id, coalesce(label, -1) AS label FROM ({BFS_PARTITION_VERTICES_SQL})),
rows AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency),
all_edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM rows)
SELECT a.label, count(*) FILTER (WHERE a.label = b.label) AS internal,
       count(*) FILTER (WHERE a.label <> b.label) AS leaving
FROM all_edges e JOIN labels a ON a.id = e.src JOIN labels b ON b.id = e.dst
GROUP BY a.label
"""


def _max_label_sql(rounds: int) -> str:
    steps = [f"l0 AS (SELECT id, id AS label FROM vertices)"]
    for r in range(1, rounds + 1):
        steps.append(
            f"l{r} AS (SELECT v.id, greatest(v.label, coalesce(max(u.label), v.label)) AS label "
            f"FROM l{r - 1} v LEFT JOIN edges e ON e.dst = v.id LEFT JOIN l{r - 1} u ON u.id = e.src "
            f"GROUP BY v.id, v.label)"
        )
    return f"WITH {_ADJACENCY_EDGES.strip()},\n" + ",\n".join(steps) + f"\nSELECT id, label FROM l{rounds}"


MAX_LABEL_PROPAGATION_SQL = _max_label_sql(5)

_LINK_SOURCE = """
e AS (SELECT node AS src, link AS dst, weight FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL),
source AS (SELECT src AS id FROM e GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
"""

SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE {_LINK_SOURCE.strip()},
hops AS (SELECT DISTINCT src, dst FROM e),
walk(id, depth) AS (
  SELECT id, 0 FROM source
  UNION
  SELECT h.dst, w.depth + 1 FROM walk w JOIN hops h ON w.id = h.src WHERE w.depth < 5
)
SELECT id, min(depth)::BIGINT AS distance FROM walk GROUP BY id
"""


def _bounded_weighted_sql(k: int) -> str:
    steps = ["d0 AS (SELECT id, 0::BIGINT AS distance FROM source)"]
    for r in range(1, k + 1):
        steps.append(
            f"d{r} AS (SELECT id, min(distance) AS distance FROM ("
            f"SELECT id, distance FROM d{r - 1} UNION ALL "
            f"SELECT w.dst, d.distance + w.weight FROM d{r - 1} d JOIN w ON w.src = d.id) GROUP BY id)"
        )
    return (
        f"WITH {_LINK_SOURCE.strip()},\n"
        "w AS (SELECT src, dst, min(weight) AS weight FROM e WHERE weight IS NOT NULL GROUP BY src, dst),\n"
        + ",\n".join(steps)
        + f"\nSELECT id, distance FROM d{k}"
    )


BOUNDED_WEIGHTED_SHORTEST_PATHS_SQL = _bounded_weighted_sql(5)

ADJACENCY_TO_EDGES_SQL = """
WITH rows AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency)
SELECT id AS src, adjacent[i] AS dst, (i - 1)::INTEGER AS pos
FROM (SELECT id, adjacent, generate_subscripts(adjacent, 1) AS i FROM rows)
"""

ADJACENCY_LIST_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT ON (id) id, adjacent FROM vertex_adjacency)
SELECT id, adjacent[1] AS head, len(adjacent)::INTEGER AS size,
       len(list_filter(adjacent, lambda x: x = id))::INTEGER AS self_loops,
       len(list_distinct(adjacent))::INTEGER AS distinct_targets
FROM rows
"""

EDGES_TO_ADJACENCY_SQL = """
SELECT node AS id, list(link ORDER BY link) AS adjacent, count(*) AS n
FROM link_edges WHERE node IS NOT NULL AND link IS NOT NULL GROUP BY node
"""


def partition_growth(spark: SparkSession, sf_dir: str, rounds: int = 8, n_seeds: int = 10) -> DataFrame:
    """How each seed's partition grows: per (label, depth), the vertices the
    breadth-first partition assigned at that hop and the running total up to
    it.  Read from the per-round snapshots, so it shows where growth stalls."""
    g = _graph(spark, sf_dir, n_seeds)
    reached = T.bfs(g.edges, g.seeds, work_dir(spark, "partition_growth"), rounds)
    per_round = reached.groupBy("label", "depth").agg(F.count(F.lit(1)).alias("vertices"))
    running = Window.partitionBy("label").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        "label", F.col("depth").cast("int").alias("depth"), "vertices",
        F.sum("vertices").over(running).cast("bigint").alias("total"),
    )


PARTITION_GROWTH_SQL = f"""
SELECT label, depth, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY label ORDER BY depth)::BIGINT AS total
FROM ({BFS_PARTITION_VERTICES_SQL}) WHERE label IS NOT NULL GROUP BY label, depth
"""
