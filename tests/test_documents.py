import pytest

from nestframe import jobs
from nestframe.plans import documents as d
from tests.oracle import assert_same

NAMES = ["build_department_documents", "build_course_documents", "build_student_documents", "build_instructor_documents", "migrate_university"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_documents_match_reference_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(d, name.upper() + "_SQL"))
