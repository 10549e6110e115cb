"""Employee/department joins and per-key measurement jobs.

``employees`` (ename, dno, address) and ``departments`` (dname, dno): names are
copied exactly as stored, a NULL number matches nothing, and repeated rows or
departments sharing a number multiply join rows.  ``key_values`` (key, value,
batch) holds measurements per integer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import joined
from tessera.operators import aggregates as AG
from tessera.operators import relational as R
from tessera.session import work_dir
from tessera.sources.catalog import load_overwrite, read_text_table, recreate_text_table
from tessera.sources.sinks import materialize, write_lines
from tessera.sources.tables import read_table

# The employee/department join in SQL over two catalog tables given as parameters.
EMPLOYEE_DEPARTMENT_SQL = """
SELECT e.ename, d.dname
FROM {employees} e
JOIN {departments} d ON e.dno = d.dno
"""


def _emp(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "employees").select("ename", "dno", "address")


def _dep(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "departments").select("dname", "dno")


def employee_department_join(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """(dno, ename, dname) for every matching pair, written as
    ``dno<TAB>ename dname`` lines."""
    out_dir = out_dir or work_dir(spark, "employee_department_join")
    pairs = materialize(
        R.employee_department_pairs(_emp(spark, sf_dir), _dep(spark, sf_dir)).select("dno", "ename", "dname")
    )
    line = F.concat(joined("\t", F.col("dno"), F.col("ename")), F.lit(" "), F.coalesce("dname", F.lit("")))
    write_lines(pairs, out_dir, line)
    return pairs


def employee_department_join_with_address(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """(ename, dname, address) for every matching pair, written as
    ``ename,dname,address`` lines (fields as stored, NULL as empty)."""
    out_dir = out_dir or work_dir(spark, "employee_department_join_with_address")
    pairs = materialize(
        R.employee_department_pairs(_emp(spark, sf_dir), _dep(spark, sf_dir)).select("ename", "dname", "address")
    )
    write_lines(pairs, out_dir, joined(",", F.col("ename"), F.col("dname"), F.col("address")))
    return pairs


def employee_department_sql(
    spark: SparkSession,
    sf_dir: str,
    employee_table: str = "employee_text",
    department_table: str = "department_text",
    folder: str | None = None,
) -> DataFrame:
    """Recreate two text catalog tables, load them with overwrite, and answer
    the join with one SQL query.  Running it twice gives the same rows."""
    folder = folder or work_dir(spark, "employee_department_sql")
    recreate_text_table(spark, employee_table, "ename STRING, dno INT, address STRING", folder)
    recreate_text_table(spark, department_table, "dname STRING, dno INT", folder)
    load_overwrite(spark, employee_table, _emp(spark, sf_dir))
    load_overwrite(spark, department_table, _dep(spark, sf_dir))
    return spark.sql(
        EMPLOYEE_DEPARTMENT_SQL,
        employees=read_text_table(spark, employee_table),
        departments=read_text_table(spark, department_table),
    )


def employee_department_tagged_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employee ('E') and department ('D') rows stacked into one relation."""
    return R.tagged_union(_emp(spark, sf_dir), _dep(spark, sf_dir))


def department_cogroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per department number: its employees and its department names."""
    return R.department_cogroup(_emp(spark, sf_dir), _dep(spark, sf_dir))


def department_headcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees per department row, departments without employees included."""
    return R.department_headcount(_emp(spark, sf_dir), _dep(spark, sf_dir))


def orphan_employee_rows(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employee rows with a NULL or unknown department number, written to a
    Parquet quarantine table."""
    out_dir = out_dir or work_dir(spark, "orphan_employee_rows")
    orphans = R.orphan_employees(_emp(spark, sf_dir), _dep(spark, sf_dir))
    orphans.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def _kv(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "key_values")


def key_average(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean value per key, written as ``key<TAB>avg`` lines."""
    out_dir = out_dir or work_dir(spark, "key_average")
    avg = materialize(AG.key_average(_kv(spark, sf_dir).select("key", "value")))
    write_lines(avg, out_dir, joined("\t", F.col("key"), F.col("avg")))
    return avg


def key_batch_partials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (key, batch): sum and count of non-NULL values, and rows."""
    return AG.key_batch_partials(_kv(spark, sf_dir))


def key_average_merged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per key: merged per-batch sums and counts, divided once."""
    return AG.merge_partials(AG.key_batch_partials(_kv(spark, sf_dir)))


def key_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per key: rows, NULLs, NaNs, and sum/min/max of the clean values."""
    return AG.key_summary(_kv(spark, sf_dir).select("key", "value"))


# ---------------------------------------------------------------------------
# The same results as plain SQL over the tables (DuckDB dialect), used by the
# tests to check the jobs above.

EMPLOYEE_DEPARTMENT_PAIRS_SQL = """
SELECT e.dno, e.ename, d.dname FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEE_DEPARTMENT_ADDRESS_SQL = """
SELECT e.ename, d.dname, e.address FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEE_DEPARTMENT_NAMES_SQL = """
SELECT e.ename, d.dname FROM employees e JOIN departments d ON e.dno = d.dno
"""

TAGGED_UNION_SQL = """
SELECT 'E' AS tag, ename AS name, dno, address FROM employees
UNION ALL
SELECT 'D', dname, dno, NULL FROM departments
"""

DEPARTMENT_COGROUP_SQL = """
WITH e AS (SELECT dno, list({'ename': ename, 'address': address} ORDER BY ename, address NULLS FIRST) AS employees
           FROM employees WHERE dno IS NOT NULL GROUP BY dno),
d AS (SELECT dno, list(dname ORDER BY dname) AS dnames FROM departments WHERE dno IS NOT NULL GROUP BY dno)
SELECT coalesce(e.dno, d.dno) AS dno, coalesce(e.employees, []) AS employees, coalesce(d.dnames, []) AS dnames
FROM e FULL JOIN d ON e.dno = d.dno
"""

DEPARTMENT_HEADCOUNT_SQL = """
WITH d AS (SELECT DISTINCT dname, dno FROM departments),
c AS (SELECT dno, count(*) AS n FROM employees WHERE dno IS NOT NULL GROUP BY dno)
SELECT d.dname, d.dno, coalesce(c.n, 0) AS employees FROM d LEFT JOIN c ON c.dno = d.dno
"""

ORPHAN_EMPLOYEE_ROWS_SQL = """
SELECT ename, dno, address, CASE WHEN dno IS NULL THEN 'null_dno' ELSE 'unknown_dno' END AS reason
FROM employees e
WHERE dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""

KEY_AVERAGE_SQL = "SELECT key, avg(value) AS avg FROM key_values GROUP BY key"

KEY_BATCH_PARTIALS_SQL = """
SELECT key, batch, sum(value) AS total, count(value) AS n, count(*) AS rows FROM key_values GROUP BY key, batch
"""

KEY_AVERAGE_MERGED_SQL = """
SELECT key, sum(value) AS total, count(value) AS n,
       CASE WHEN count(value) > 0 THEN sum(value) / count(value) END AS avg
FROM key_values GROUP BY key
"""

KEY_SUMMARY_SQL = """
SELECT key, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       sum(value) FILTER (WHERE NOT isnan(value)) AS total,
       min(value) FILTER (WHERE NOT isnan(value)) AS low,
       max(value) FILTER (WHERE NOT isnan(value)) AS high
FROM key_values GROUP BY key
"""
