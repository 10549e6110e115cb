"""Landed-line rules and catalog tables on lines built here.  The lines are
made up for the test and include deliberately malformed ones."""

from __future__ import annotations

import pytest

from tessera.session import work_dir
from tessera.sources import landed as L
from tessera.sources.catalog import incremental_load, load_overwrite, read_text_table, recreate_text_table


def landed(spark, dataset, lines):
    rows = [(dataset, f"{dataset}/part-0.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset string, file_name string, line_no bigint, line string")


def test_lenient_edges_turn_bad_fields_into_null(spark):
    lines = ["x,2", "1", "3,4,extra", " 12,5", "12\r,6", '"7",8', "１２,9", "", "-4,9223372036854775808"]
    got = [(r.node, r.link) for r in L.read_edges_lenient(landed(spark, "edges", lines)).orderBy("line_no").collect()]
    assert got == [(None, 2), (1, None), (3, 4), (None, 5), (None, 6), (None, 8), (None, 9), (None, None), (-4, None)]


def test_strict_pairs_quarantine_with_reasons(spark):
    lines = ["1,2.5", "x,2", "1", "", "2,1.", "3,.5", "4,1e5", "5,-2.5E-3", "6,1.2.3", "7,e5", "8,+1", "9,1 ", "10,3,"]
    read = L.read_pairs_strict(landed(spark, "pairs", lines))
    ok = {r.key: r.value for r in read.rows.collect()}
    assert ok == {1: 2.5, 2: 1.0, 3: 0.5, 4: 1e5, 5: -2.5e-3, 10: 3.0}
    reasons = {r.line_no: r.reason for r in read.rejected.collect()}
    assert reasons == {2: "bad_value", 3: "missing_field", 4: "blank", 9: "bad_value", 10: "bad_value",
                       11: "bad_value", 12: "bad_value"}
    with pytest.raises(ValueError):
        read.fail_if_rejected()


def test_ragged_adjacency_lines(spark):
    lines = ["7", "8,9,", ",,,", "", "1,,2", "3,4,5,4", "6, 7"]
    read = L.read_adjacency_strict(landed(spark, "adjacency", lines))
    assert {r.id: r.adjacent for r in read.rows.collect()} == {7: [], 8: [9], 3: [4, 5, 4]}
    assert {r.line_no: r.reason for r in read.rejected.collect()} == {
        3: "missing_field", 4: "blank", 5: "bad_value", 7: "bad_value"}


def test_untyped_employee_fields_keep_text(spark):
    rows = L.read_employees_lenient(landed(spark, "employees", ["Ann,01,1 Main St, Apt 2", " Bo , 7", "Cy"])).orderBy("line_no").collect()
    assert [(r.ename, r.dno, r.address) for r in rows] == [("Ann", "01", "1 Main St"), (" Bo ", " 7", None), ("Cy", None, None)]


def test_text_table_round_trips_values_exactly(spark):
    folder = work_dir(spark, "test-catalog")
    recreate_text_table(spark, "t_emp", "ename STRING, dno INT, address STRING", folder)
    rows = [(" lead space", 1, "a, b"), ("trail ", None, None), ('q"uote', 2, ""), ("Ünïcode", 3, "x"), ("two\nlines\r", 4, "\\N"), ("\\n", 5, "\\s\\")]
    df = spark.createDataFrame(rows, "ename string, dno int, address string")
    load_overwrite(spark, "t_emp", df)
    load_overwrite(spark, "t_emp", df)
    back = sorted(tuple(r) for r in read_text_table(spark, "t_emp").collect())
    assert back == sorted(rows)
    recreate_text_table(spark, "t_emp", "ename STRING, dno INT, address STRING", folder)
    assert spark.table("t_emp").count() == 0


def test_incremental_load_is_exactly_once_across_restarts(spark):
    rows = [(i % 7, i, i // 10) for i in range(100)] + [(1, 1, 0), (1, 1, 0)]
    src = spark.createDataFrame(rows, "node bigint, link bigint, batch_no int")
    table = work_dir(spark, "test-load")
    incremental_load(spark, src, table, loads_per_commit=2, stop_after_commits=2)
    incremental_load(spark, src, table, loads_per_commit=2, stop_after_commits=1)
    final = incremental_load(spark, src, table, loads_per_commit=2)
    got = sorted(tuple(r) for r in final.select("node", "link", "batch_no").collect())
    assert got == sorted(rows)


def test_text_files_round_trip_line_numbers(spark):
    from pyspark.sql import functions as F

    from tessera.session import join_path
    from tessera.sources.sinks import write_delimited

    folder = join_path(work_dir(spark, "test-text"), "pairs")
    rows = [(i, float(i) / 4) for i in range(50)]
    write_delimited(spark.createDataFrame(rows, "key int, value double").coalesce(1), folder)
    lines = L.read_text_files(spark, folder, "pairs")
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 51))
    back = L.read_pairs_strict(lines).rows.select("key", "value")
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert lines.where(F.col("line") == "").count() == 0
