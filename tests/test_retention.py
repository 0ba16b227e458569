import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans.retention import predict_returning_students
from nestframe.plans.university import University
from tests.oracle import duck_rows

ACTIVE = """SELECT DISTINCT student_id, year FROM enrollments WHERE year BETWEEN 1000 AND 9999
            AND student_id IN (SELECT student_id FROM students) AND course_id IN (SELECT course_id FROM courses)"""


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("year", [2026, 2024])
def test_predictions_beat_the_same_chance_for_all(spark, request, dataset, year):
    source = request.getfixturevalue(dataset)
    active = {}
    for student, y in duck_rows(source, ACTIVE)[1]:
        active.setdefault(y, set()).add(student)
    got = {r.student_id: r.return_probability for r in jobs.predict_returning_students(spark, source, year).collect()}
    assert set(got) == active[year - 1] and all(0 <= p <= 1 for p in got.values())
    same = len(active[year - 2] & active[year - 1]) / len(active[year - 2])
    error = lambda chance: sum((chance(s) - (s in active[year])) ** 2 for s in got)
    assert error(got.get) <= 0.6 * error(lambda s: same)


def test_nothing_is_learned_from_the_predicted_year(spark, odd):
    u = University.read(spark, odd)
    past = u.with_enrollments(u.enrollments.where(F.col("year") < 2025))
    assert sorted(predict_returning_students(u, 2025).collect()) == sorted(predict_returning_students(past, 2025).collect())
    assert predict_returning_students(u, 1990).count() == 0
