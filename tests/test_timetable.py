from itertools import combinations

import pytest

from nestframe import jobs
from nestframe.plans.timetable import exam_timetable
from nestframe.plans.university import University


def _takers(tables, semester, year):
    """Students by course, from the rows themselves."""
    students, courses = ({r[0] for r in tables[t].collect()} for t in ("students", "courses"))
    takers = {}
    for e in tables["enrollments"].collect():
        if e.semester == semester and e.year == year and e.student_id in students and e.course_id in courses:
            takers.setdefault(e.course_id, set()).add(e.student_id)
    return takers


def _check(rows, takers, slots):
    slot = {r.course_id: r.slot for r in rows}
    assert {r.course_id: r.students for r in rows} == {c: len(s) for c, s in takers.items()} and len(rows) == len(takers)
    assert all(1 <= s <= slots for s in slot.values())
    shared = {frozenset(p): len(takers[p[0]] & takers[p[1]]) for p in combinations(takers, 2)}
    for course in takers:
        clashes = {s: sum(shared[frozenset((course, o))] for o in takers if o != course and slot[o] == s) for s in range(1, slots + 1)}
        assert clashes[slot[course]] == min(clashes.values()), course


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("slots", [20, 3])
def test_no_single_move_lowers_the_clashes(spark, request, dataset, slots):
    source = request.getfixturevalue(dataset)
    takers = _takers(University.read(spark, source).tables(), "Fall", 2025)
    assert takers
    _check(jobs.exam_timetable(spark, source, year=2025, slots=slots).collect(), takers, slots)


def test_few_students_with_many_courses(spark, odd):
    """Made-up enrollments in which every student takes most courses, so that all courses are in conflict."""
    u = University.read(spark, odd)
    courses, students = ([r[0] for r in t.limit(n).collect()] for t, n in ((u.courses.select("course_id"), 30), (u.students.select("student_id"), 12)))
    rows = [(i, s, c, "Fall", 2026) for i, (s, c) in enumerate((s, c) for s in students for c in courses if (s * 7 + c) % 5)]
    v = u.with_enrollments(spark.createDataFrame(rows + rows[:9], u.enrollments.schema))
    _check(exam_timetable(v, "Fall", 2026, 4).collect(), _takers(v.tables(), "Fall", 2026), 4)


def test_term_without_enrollments(spark, odd):
    assert jobs.exam_timetable(spark, odd, year=1900).collect() == []
