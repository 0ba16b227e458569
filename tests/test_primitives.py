import pytest

from nestframe import jobs
from nestframe.plans import documents as d
from nestframe.plans import primitives as prim
from tests.oracle import assert_same

NAMES = ["scan_query", "join_course_department", "join_student_department", "join_instructor_department",
         "join_enrollment_course", "embed_struct", "nest", "nest_two_level", "count_by_element", "count_by_nested_key",
         "count_by_composite_key", "first_row", "full_name", "filter_elements", "array_length"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_primitive_matches_reference_sql(spark, request, dataset, name):
    source = request.getfixturevalue(dataset)
    assert_same(getattr(jobs, name)(spark, source), source, getattr(prim, name.upper() + "_SQL"))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_keyed_update_gives_final_course_documents(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_same(jobs.update_set(spark, source), source, d.BUILD_COURSE_DOCUMENTS_SQL)
