import tempfile

import pytest

from nestframe.plans import documents as d
from nestframe.plans.university import University
from nestframe.schemas import COLLECTIONS
from nestframe.sources.documents import conform, read_collection, write_collection
from tests.oracle import normalize

BUILDERS = {
    "departments": d.department_documents,
    "courses": d.course_documents,
    "students": d.student_documents,
    "instructors": d.instructor_documents,
}


@pytest.mark.parametrize("fmt", ["parquet", "json"])
@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_collections_round_trip_losslessly(spark, odd, fmt, name):
    u = University.read(spark, odd)
    docs = conform(BUILDERS[name](u), name)
    path = tempfile.mkdtemp(prefix=f"roundtrip-{name}-") + "/c"
    write_collection(docs, path, name, fmt=fmt)
    back = read_collection(spark, path, name, fmt=fmt)
    assert back.schema.simpleString() == COLLECTIONS[name].simpleString()
    assert normalize(back.collect()) == normalize(docs.collect())
    # An overwriting rerun leaves exactly one copy of every document.
    write_collection(docs, path, name, fmt=fmt)
    assert read_collection(spark, path, name, fmt=fmt).count() == docs.count()


def test_empty_collection_is_written_with_its_schema(spark, odd):
    u = University.read(spark, odd)
    empty = d.course_documents(u).limit(0)
    path = tempfile.mkdtemp(prefix="roundtrip-empty-") + "/c"
    write_collection(empty, path, "courses")
    back = read_collection(spark, path, "courses")
    assert back.count() == 0 and back.schema.simpleString() == COLLECTIONS["courses"].simpleString()


def test_inferred_read_is_opt_in(spark, odd):
    u = University.read(spark, odd)
    path = tempfile.mkdtemp(prefix="infer-") + "/c"
    write_collection(d.course_documents(u), path, "courses", fmt="json")
    inferred = read_collection(spark, path, "courses", fmt="json", infer=True)
    declared = read_collection(spark, path, "courses", fmt="json")
    assert declared.schema.simpleString() == COLLECTIONS["courses"].simpleString()
    assert inferred.count() == declared.count()
