import json
from collections import Counter

import pytest

from nestframe import jobs
from nestframe.plans import documents as d
from nestframe.plans.fields import profile_fields, read_lines, read_variants
from nestframe.plans.university import University
from nestframe.session import output_dir, scratch_dir


def _fields(lines):
    """Types by path, from parsed documents."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    values, documents = Counter(), Counter()

    def walk(value, path, seen):
        for below, v in [(f"{path}[]", x) for x in value] if isinstance(value, list) else [(f"{path}.{k}" if path is not None else k, x) for k, x in value.items()] if isinstance(value, dict) else []:
            seen[below, kinds[type(v)]] += 1
            walk(v, below, seen)

    for line in lines:
        seen = Counter()
        walk(json.loads(line), None, seen)
        values.update(seen)
        documents.update(seen.keys())
    return sorted((p, t, documents[p, t], n) for (p, t), n in values.items())


def test_undeclared_fields_are_found(spark):
    """Made-up documents with mixed types, strings that hold brackets, empty containers and names that differ in case."""
    docs = [
        {"a": 1, "A": "x", "b": {"c": [1, "2", None, {"d": [[], [True]]}]}}, {"a": None, "b": "]}\\\"[{", "e f": {}, "": 0}, {}, {"a": 1.5, "b": [], "z.y": {"": {"": 1e300}}},
        {"a": [{"k<v>": 12345678901234567890123}, 5], "b": {"c": {"d": False}}}, {"quote\"{": "\\"},
    ]
    lines = [json.dumps(x) for x in [*docs, docs[0]]]
    path = scratch_dir(spark, "fields-test")
    spark.createDataFrame([(x,) for x in [*lines, "", " "]], "value string").write.text(path)
    assert sorted(map(tuple, profile_fields(read_variants(spark, path)).collect())) == _fields(lines)
    found = profile_fields(read_lines(spark, path))
    assert sorted(map(tuple, found.collect())) == _fields(lines)
    assert "Generate" not in found._jdf.queryExecution().toString(), "values are counted where they are, not as rows"


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_fields_of_exported_collections(spark, request, dataset):
    source, lines = request.getfixturevalue(dataset), {}
    for r in jobs.export_document_collections(spark, source).collect():
        lines.setdefault(r.collection, []).append(r.document)
    want = sorted((name, *row) for name, found in lines.items() for row in _fields(found))
    got = jobs.profile_document_fields(spark, source)
    assert got.columns == ["collection", "path", "type", "documents", "value_count"]
    assert sorted(map(tuple, got.collect())) == want


def test_exports_and_student_documents_move_little(spark, sf001):
    u = University.read(spark, sf001)
    jobs.export_document_collections(spark, sf001)
    for name in d.migrate(u, scratch_dir(spark, "export-test")):
        files = spark.read.text(f"{output_dir(spark, 'export')}/{name}").inputFiles()
        assert files and all(f.endswith(".gz") for f in files)
    arrays = d.student_enrollment_arrays(d.enrollments_by_student(u, u.enrollments.distinct()), distinct=False)
    joined, below = arrays._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin", 1)
    assert "Exchange" not in joined and "hashpartitioning(student_id" in below, "names of courses are joined in after the shuffle"
