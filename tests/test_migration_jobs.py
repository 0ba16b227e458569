import json

import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.plans import reconcile, repair
from nestframe.plans.university import University
from nestframe.schemas import TABLES
from nestframe.session import output_dir
from nestframe.sources.documents import read_collections
from tests.oracle import assert_same


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_repairs_match_reference_sql_and_settle(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_same(jobs.repair_registry_tables(spark, source), source, repair.REPAIR_REGISTRY_TABLES_SQL)
    written = University.of({t: spark.read.parquet(f"{output_dir(spark, 'repaired')}/{t}") for t in TABLES})
    assert repair.repair_counts(written).where("repaired_rows > 0").count() == 0
    for table, rows in University.read(spark, source).tables().items():
        assert written.table(table).count() == rows.distinct().count()


def test_every_source_row_is_accounted_for(spark, sf001):
    found = jobs.reconcile_migration(spark, sf001)
    assert_same(found, sf001, reconcile.RECONCILE_MIGRATION_SQL)
    assert found.where("source_rows != in_documents + missing_parent + parent_left_out").count() == 0


def test_exported_lines_give_the_stored_documents_back(spark, odd):
    lines = jobs.export_document_collections(spark, odd)
    for name, docs in read_collections(spark, output_dir(spark, "migration")).items():
        rows = lines.where(F.col("collection") == name).collect()
        stored = [row.asDict(recursive=True) for row in docs.collect()]
        parsed = [json.loads(row["document"]) for row in rows]
        assert sorted(map(repr, parsed)) == sorted(map(repr, stored))
        assert all(row["_id"] == doc["_id"] and row["document"] == json.dumps(doc, ensure_ascii=False, separators=(",", ":")) for row, doc in zip(rows, parsed))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_recommendations_beat_the_most_popular_courses(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    u = University.read(spark, source)
    valid = {(r.student_id, r.course_id, r.year) for r in u.enrollments_valid().collect()}
    taken, later, popular = {}, set(), {}
    for row in u.enrollments_valid().where("year BETWEEN 1000 AND 2025").collect():
        taken.setdefault(row.student_id, set()).add(row.course_id)
        popular[row.course_id] = popular.get(row.course_id, 0) + 1
    later = {(s, c) for s, c, year in valid if year == 2026}
    catalog = sorted((r.course_id for r in u.course_ids().distinct().collect()), key=lambda c: (-popular.get(c, 0), c))
    base = sum((s, c) in later for s, mine in taken.items() for c in [c for c in catalog if c not in mine][:5])

    given = {}
    for row in jobs.recommend_courses(spark, source).collect():
        given.setdefault(row.student_id, {})[row.rank] = row.course_id
    assert given.keys() == taken.keys()
    for student, picks in given.items():
        free = len(catalog) - len(taken[student])
        assert sorted(picks) == list(range(1, min(5, free) + 1)) and len(set(picks.values())) == len(picks)
        assert not taken[student] & set(picks.values())
    hits = sum((s, c) in later for s, picks in given.items() for c in picks.values())
    assert hits >= 1.1 * base, (hits, base)
