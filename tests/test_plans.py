"""The physical plans chosen for the queries: pruned scans, bounded top-k, no Python in the hot path."""

import contextlib
import io
import re
import tempfile

import pytest

from nestframe import jobs
from nestframe.plans import documents as d
from nestframe.plans import queries as q
from nestframe.plans.university import University
from nestframe.sources.documents import read_collection, write_collection


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, odd):
    u = University.read(spark, odd)
    base = tempfile.mkdtemp(prefix="plans-")
    paths = {}
    for name, build in (("students", d.student_documents), ("courses", d.course_documents)):
        paths[name] = f"{base}/{name}"
        write_collection(build(u), paths[name], name)
    return {n: read_collection(spark, p, n) for n, p in paths.items()}


def test_containment_reads_only_the_code_path(stored):
    plan = plan_of(q.students_in_course_from_documents(stored["students"], "GEN100"))
    schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "course_code" in schema
    assert "course_name" not in schema and "semester" not in schema and "department" not in schema


def test_filters_reach_the_scan(spark, odd):
    plan = plan_of(jobs.department_courses(spark, odd, "CS"))
    assert "EqualTo(department_code,CS)" in plan
    plan = plan_of(jobs.course_roster(spark, odd))
    assert "EqualTo(course_code,GEN100)" in plan and "EqualTo(semester,Fall)" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = [
    "students_in_course", "instructor_average_class_size", "department_courses", "department_student_totals",
    "instructors_covering_core", "top_courses", "build_student_documents", "build_instructor_documents",
    "constraint_violation_summary", "late_recorded_enrollments", "top_courses_per_department", "approx_top_courses",
    "class_size_histogram", "course_retakes", "flatten_instructor_terms",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, odd, name):
    plan = plan_of(getattr(jobs, name)(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES)
