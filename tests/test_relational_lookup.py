import pytest

from batchlens.plans import lookup as L
from batchlens.plans import relational as P
from tests.conftest import rows, write_tables

EMP = "name string, year int, salary double"


@pytest.fixture(scope="module")
def tables(spark):
    # made-up people; the queries ask for two names and the years 23, 24 and below 30
    emp = [
        ("Ida Krone", 24, 11.25), ("Mira Solden", 30, 72.5), (None, 23, 13.0), ("Tomas Feld", 24, 64.0), ("Leo Anders", 24, 14.75),
        ("Mira Solden", 29, 71.5), ("Tomas Feld", 24, 64.0), ("Ida Krone", 23, 10.5), (None, 24, 12.0), ("nobody", None, None),
    ]
    directory = [("S1", "Ann"), ("S2", None), ("s3", " Bo")]
    requests = [(1, "S1"), (2, "S2"), (3, "S3"), (4, None), (5, ""), (6, "S1 "), (7, "s3")]
    cells = [("1", "info", "student_id", "S1"), ("2", "info", "student_id", "S9"), ("1", "name", "name", "S1")]
    return write_tables(spark, {
        "employees": (emp, EMP),
        "student_directory": (directory, "student_no string, name string"),
        "lookup_requests": (requests, "request_id bigint, student_no string"),
        "cells": (cells, "rowkey string, family string, qualifier string, value string"),
    })


def test_filters(spark, tables):
    assert rows(P.filter_nested(spark, tables)) == [("Mira Solden",)]
    assert len(P.filter_in(spark, tables).collect()) == 7
    assert rows(P.project_computed(spark, tables), "year_plus_5").count((None,)) == 1


def test_except_and_distinct(spark, tables):
    # the pairs of 24-year-olds stay, a missing name included
    assert rows(P.except_rows(spark, tables)) == sorted([(29, name) for name in ("Ida Krone", "Leo Anders", "Tomas Feld", None)], key=repr)
    assert rows(P.except_distinct_ordered(spark, tables)) == [("Tomas Feld", "A")]
    assert P.distinct_rows(spark, tables).count() == 9


def test_lookup_with_default(spark, tables):
    got = {r.request_id: (r.found, r.name) for r in L.lookup_with_default(spark, tables).collect()}
    assert got == {1: (True, "Ann"), 2: (True, "null"), 3: (False, "null"), 4: (False, "null"),
                   5: (False, "null"), 6: (False, "null"), 7: (True, " Bo")}
    names = rows(L.cells_student_names(spark, tables))
    assert names == [("1", "S1", "Ann"), ("2", "S9", "null")]
