"""Components, partitions and paths stated in SQL.

Each is a SQL script with a loop that runs until a round changes nothing, so
there is no limit on path lengths.  A round adds its rows to a table, under its
own number.  The scripts share no code with the DataFrame jobs that return the
same rows, so each can serve as a check of the other on whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import join_path, work_dir
from tessera.sources.tables import read_table

#: Every vertex joins its largest neighbour, if that is larger, and then whatever that one has joined.  What has joined
#: counts as one vertex in the next round, until no edge is left between two.  At first only the edges to each vertex's
#: largest and smallest neighbour are followed.  They join nearly all, so few other edges are left to follow afterwards.
COMPONENTS_SCRIPT = """
BEGIN
  DECLARE n INT DEFAULT 0;
  DECLARE hop INT DEFAULT 0;
  DECLARE moved BIGINT DEFAULT 1;
  DECLARE remaining BIGINT DEFAULT 1;
  DECLARE complete BOOLEAN DEFAULT false;
  CREATE TABLE {pairs} (a BIGINT, b BIGINT, step INT) USING parquet PARTITIONED BY (step) LOCATION '{folder}/pairs';
  CREATE TABLE {joined} (id BIGINT, root BIGINT, earlier BIGINT, step INT, hops INT)
    USING parquet PARTITIONED BY (step, hops) LOCATION '{folder}/joined';
  CREATE TABLE {rounds} (id BIGINT, component BIGINT, step INT) USING parquet PARTITIONED BY (step) LOCATION '{folder}/rounds';
  INSERT INTO {pairs}
    WITH ends AS (SELECT inline(array(struct(node AS a, link AS b), struct(link AS a, node AS b)))
                  FROM {input} WHERE node IS NOT NULL AND link IS NOT NULL),
    outer_ones AS (SELECT a, max(b) AS largest, min(b) AS smallest FROM ends GROUP BY a)
    SELECT a, explode(array(largest, smallest)), 0 FROM outer_ones;
  INSERT INTO {rounds} SELECT DISTINCT a, a, 0 FROM {pairs};
  WHILE remaining > 0 DO
    INSERT INTO {joined}
      WITH ends AS (SELECT inline(array(struct(a AS id, b AS other), struct(b AS id, a AS other))) FROM {pairs} WHERE step = n)
      SELECT id, greatest(id, max(other)), id, n, 0 FROM ends GROUP BY id;
    SET hop = 0;
    SET moved = 1;
    WHILE moved > 0 DO
      INSERT INTO {joined}
        SELECT x.id, y.root, x.root, n, hop + 1 FROM {joined} AS x JOIN {joined} AS y ON y.id = x.root
        WHERE x.step = n AND x.hops = hop AND y.step = n AND y.hops = hop;
      SET hop = hop + 1;
      SET moved = (SELECT count(*) FROM {joined} WHERE step = n AND hops = hop AND root <> earlier);
    END WHILE;
    INSERT INTO {rounds}
      WITH latest AS (SELECT id, root FROM {joined} WHERE step = n AND hops = hop)
      SELECT r.id, coalesce(latest.root, r.component), n + 1 FROM {rounds} AS r LEFT JOIN latest ON latest.id = r.component WHERE r.step = n;
    INSERT INTO {pairs}
      WITH latest AS (SELECT id, root FROM {joined} WHERE step = n AND hops = hop)
      SELECT DISTINCT x.root, y.root, n + 1 FROM {pairs} JOIN latest AS x ON x.id = a JOIN latest AS y ON y.id = b
      WHERE step = n AND x.root <> y.root;
    SET n = n + 1;
    SET remaining = (SELECT count(*) FROM {pairs} WHERE step = n);
    IF remaining = 0 AND NOT complete THEN
      INSERT INTO {pairs}
        WITH now AS (SELECT id, component FROM {rounds} WHERE step = n)
        SELECT DISTINCT x.component, y.component, n FROM {input} JOIN now AS x ON x.id = node JOIN now AS y ON y.id = link
        WHERE x.component <> y.component;
      SET complete = true;
      SET remaining = (SELECT count(*) FROM {pairs} WHERE step = n);
    END IF;
  END WHILE;
  SELECT id, component FROM {rounds} WHERE step = n;
END
"""

#: Each round reaches the vertices one edge further from the ten smallest ids.
PARTITION_SCRIPT = """
BEGIN
  DECLARE n INT DEFAULT 0;
  DECLARE reached BIGINT DEFAULT 1;
  CREATE TABLE {pairs} USING parquet LOCATION '{folder}/pairs' AS
    SELECT DISTINCT id AS a, b FROM {input} LATERAL VIEW explode(adjacent) AS b;
  CREATE TABLE {rounds} (id BIGINT, label BIGINT, step INT) USING parquet PARTITIONED BY (step) LOCATION '{folder}/rounds';
  INSERT INTO {rounds} SELECT id, id, 0 FROM (SELECT DISTINCT id FROM {input} ORDER BY id LIMIT 10);
  WHILE reached > 0 DO
    INSERT INTO {rounds}
      SELECT b, max(label), n + 1 FROM {rounds} JOIN {pairs} ON id = a
      WHERE step = n AND NOT EXISTS (SELECT 1 FROM {rounds} AS known WHERE known.id = b) GROUP BY b;
    SET n = n + 1;
    SET reached = (SELECT count(*) FROM {rounds} WHERE step = n);
  END WHILE;
  SELECT v.id, r.label, r.step AS depth
  FROM (SELECT id FROM {input} UNION SELECT b FROM {pairs}) AS v LEFT JOIN {rounds} AS r ON r.id = v.id;
END
"""

#: Each round follows the edges of the vertices that came closer in the round before.
PATHS_SCRIPT = """
BEGIN
  DECLARE n INT DEFAULT 0;
  DECLARE closer BIGINT DEFAULT 1;
  CREATE TABLE {pairs} USING parquet LOCATION '{folder}/pairs' AS
    SELECT node AS a, link AS b, min(weight) AS w FROM {input}
    WHERE node IS NOT NULL AND link IS NOT NULL AND weight IS NOT NULL GROUP BY node, link;
  CREATE TABLE {rounds} (id BIGINT, distance BIGINT, step INT) USING parquet PARTITIONED BY (step) LOCATION '{folder}/rounds';
  INSERT INTO {rounds} {start};
  WHILE closer > 0 DO
    INSERT INTO {rounds}
      WITH best AS (SELECT id, min(distance) AS distance FROM {rounds} GROUP BY id),
      offered AS (SELECT b AS id, min(distance + w) AS distance FROM {rounds} JOIN {pairs} ON id = a WHERE step = n GROUP BY b)
      SELECT offered.id, offered.distance, n + 1 FROM offered LEFT JOIN best ON best.id = offered.id
      WHERE best.distance IS NULL OR offered.distance < best.distance;
    SET n = n + 1;
    SET closer = (SELECT count(*) FROM {rounds} WHERE step = n);
  END WHILE;
  SELECT id, min(distance) AS distance FROM {rounds} GROUP BY id;
END
"""

MOST_ACTIVE_SOURCE = """
SELECT node, 0, 0 FROM {input} WHERE node IS NOT NULL AND link IS NOT NULL GROUP BY node ORDER BY count(*) DESC, node LIMIT 1
"""


def _run(spark: SparkSession, script: str, table: DataFrame) -> DataFrame:
    """The result of ``script`` over ``table``.  Its own tables have new names
    and lie in a new folder; only their names are dropped afterwards."""
    mark = uuid.uuid4().hex[:12]
    names = {"input": f"input_{mark}", "pairs": f"pairs_{mark}", "rounds": f"rounds_{mark}", "joined": f"joined_{mark}"}
    table.createOrReplaceTempView(names["input"])
    folder = work_dir(spark, "sql-script")
    try:
        result = join_path(folder, "result")
        spark.sql(script.format(folder=folder, **names)).write.parquet(result)
        return spark.read.parquet(result)
    finally:
        spark.catalog.dropTempView(names["input"])
        for name in (names["pairs"], names["rounds"], names["joined"]):
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, component): the largest id that each vertex of the edge list is
    joined to by any path, directions ignored."""
    return _run(spark, COMPONENTS_SCRIPT, read_table(spark, sf_dir, "link_edges").select("node", "link"))


def unbounded_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, label, depth): each vertex's nearest of the ten smallest ids, the
    largest on a tie, and the edges between them; NULL where none leads there."""
    return _run(spark, PARTITION_SCRIPT, read_table(spark, sf_dir, "vertex_adjacency").select("id", "adjacent"))


def weighted_paths(spark: SparkSession, sf_dir: str, source: int | None = None) -> DataFrame:
    """(id, distance): the least total weight from ``source``, by default the
    most active one, to every vertex that it reaches."""
    start = MOST_ACTIVE_SOURCE if source is None else f"VALUES ({int(source)}, 0, 0)"
    return _run(spark, PATHS_SCRIPT.replace("{start}", start), read_table(spark, sf_dir, "link_edges").select("node", "link", "weight"))
