"""Employee/department relations: equi-joins, cogroup, tagged union, headcount
and orphan detection.

Joins are plain equi-joins so that Catalyst picks the strategy: a broadcast
hash join when adaptive execution measures one side as small at run time,
otherwise a sort-merge join whose skewed partitions (one department may hold a
large share of employees) adaptive execution splits.  NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def employee_department_pairs(employees: DataFrame, departments: DataFrame, key: str = "dno") -> DataFrame:
    """Inner many-to-many join on ``key``: one row per matching pair, with
    ``key, ename, address, dname``."""
    e = employees.select(key, "ename", "address").where(F.col(key).isNotNull())
    d = departments.select(key, "dname").where(F.col(key).isNotNull())
    return e.join(d, key, "inner")


def department_cogroup(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per non-NULL ``dno`` of either side: its employees as sorted (ename,
    address) structs and its department names, sorted; an empty array when a
    side has none.  Each side is grouped before the join, so only one row per
    number and side crosses the join."""
    emp = (
        employees.where(F.col("dno").isNotNull())
        .groupBy("dno")
        .agg(F.sort_array(F.collect_list(F.struct("ename", "address"))).alias("employees"))
    )
    dep = (
        departments.where(F.col("dno").isNotNull())
        .groupBy("dno")
        .agg(F.sort_array(F.collect_list("dname")).alias("dnames"))
    )
    empty_emp = F.array().cast("array<struct<ename:string,address:string>>")
    return emp.join(dep, "dno", "full").select(
        "dno",
        F.coalesce("employees", empty_emp).alias("employees"),
        F.coalesce("dnames", F.array().cast("array<string>")).alias("dnames"),
    )


def tagged_union(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """UNION ALL of both relations with a tag ('E' or 'D') marking the origin."""
    e = employees.select(F.lit("E").alias("tag"), F.col("ename").alias("name"), "dno", "address")
    d = departments.select(F.lit("D").alias("tag"), F.col("dname").alias("name"), "dno")
    return e.unionByName(d, allowMissingColumns=True).select("tag", "name", "dno", "address")


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows per distinct department row; 0 for none or a NULL number.
    Employees are counted per number first (partial aggregation absorbs a hot
    department), then the small counts are joined to the departments."""
    counts = employees.where(F.col("dno").isNotNull()).groupBy("dno").agg(F.count(F.lit(1)).alias("employees"))
    deps = departments.select("dname", "dno").distinct()
    return deps.join(counts, "dno", "left").select(
        "dname", "dno", F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees")
    )


def orphan_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows that the inner join drops: a NULL number ('null_dno') or a
    number that no department carries ('unknown_dno')."""
    known = departments.where(F.col("dno").isNotNull()).select("dno").distinct()
    nulls = employees.where(F.col("dno").isNull()).withColumn("reason", F.lit("null_dno"))
    unknown = employees.where(F.col("dno").isNotNull()).join(known, "dno", "left_anti").withColumn(
        "reason", F.lit("unknown_dno")
    )
    return nulls.unionByName(unknown).select("ename", "dno", "address", "reason")
