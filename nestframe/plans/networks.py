"""Who is linked to whom: teaching communities and courses taken together.

Neither job pairs the members of a large group.  Teaching communities are the
connected components of instructors through shared (course, term) hubs,
found by label propagation.  Course co-enrollment is a sparse matrix
product computed per block of students, so its work does not depend on how many
students one course has.  Most students take few of the courses, and their pairs
are listed; the others are multiplied in numpy tiles.  The per-block counts are
summed by a grouped aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.operators.graph import connected_components
from nestframe.operators.ranking import top_k
from nestframe.plans.university import University
from nestframe.session import materialize

# Target number of (student, course) rows per block of the co-enrollment product.
BLOCK_ROWS = 500_000
# Courses per tile of a block's product: a tile pair is at most TILE x TILE counts.
TILE = 2048
# Students per chunk when building a block's dense incidence rows.
CHUNK = 1024
# Students with up to this many courses always have their pairs listed.
LISTED = 32
# Listed pairs that a block holds before it counts them.
PAIRS_AT_ONCE = 4_000_000


def co_teaching_groups(u: University) -> DataFrame:
    """(instructor_id, group_id, group_size): instructors linked by teaching the same course in the same exact term."""
    considered = u.teaching_assignments.select("instructor_id").join(
        u.instructors.select("instructor_id").where(F.col("instructor_id").isNotNull()), "instructor_id", "left_semi"
    )
    hubs = (
        u.teaching_assignments.where(F.col("semester").isNotNull() & F.col("year").isNotNull())
        .join(u.course_ids(), "course_id", "left_semi")
        .select("instructor_id", "course_id", "semester", "year")
    )
    members = considered.distinct().join(hubs, "instructor_id", "left")
    labels = connected_components(members, "instructor_id", ["course_id", "semester", "year"], label="group_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("instructor_id", "group_id", "group_size")


def _listed_pairs(student: np.ndarray, course: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Course pairs as ``a * n + b`` (a < b) with their shared students, listed student by student; rows are sorted by both."""
    found, waiting, size, at = [], [], 0, np.arange(len(student))
    count = lambda parts: np.unique(np.concatenate(parts or [at[:0]]), return_counts=True)
    for step in range(1, len(student)):
        at = at[at + step < len(student)]
        at = at[student[at] == student[at + step]]
        if not len(at):
            break
        waiting.append(course[at].astype(np.int64) * n + course[at + step])
        size += len(at)
        if size >= PAIRS_AT_ONCE:
            found.append(count(waiting))
            waiting, size = [], 0
    found.append(count(waiting))
    codes, where = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([f[1] for f in found]), len(codes)).astype(np.int64)


def _block_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Shared-student counts of every course pair (a < b) within one block of distinct (student_id, course_id) rows.

    Pairs of students with few courses are listed, which costs no more than the
    pairs there are.  Students who take a large part of the block's courses are
    multiplied in dense tiles.
    """
    if rows.empty:
        return pd.DataFrame({"course_a": [], "course_b": [], "shared": []})
    courses, cidx = np.unique(rows["course_id"].to_numpy(), return_inverse=True)
    _, sidx, taken = np.unique(rows["student_id"].to_numpy(), return_inverse=True, return_counts=True)
    nc = len(courses)
    many = taken > max(LISTED, nc // 16)
    order = np.lexsort((cidx, sidx))
    order = order[~many[sidx[order]]]
    codes, shared = _listed_pairs(sidx[order], cidx[order], nc)
    out = [pd.DataFrame({"course_a": courses[codes // nc], "course_b": courses[codes % nc], "shared": shared})]
    dense, nd = many[sidx], int(many.sum())
    sidx, cidx = (np.cumsum(many) - 1)[sidx[dense]], cidx[dense]
    for a0 in range(0, nc if nd else 0, TILE):
        for b0 in range(a0, nc, TILE):
            acc = np.zeros((min(TILE, nc - a0), min(TILE, nc - b0)), dtype=np.float64)
            for s0 in range(0, nd, CHUNK):
                sel = (sidx >= s0) & (sidx < s0 + CHUNK)
                si, ci = sidx[sel] - s0, cidx[sel]
                m = np.zeros((min(CHUNK, nd - s0), nc), dtype=np.float32)
                m[si, ci] = 1.0
                acc += m[:, a0 : a0 + acc.shape[0]].T @ m[:, b0 : b0 + acc.shape[1]]
            ia, ib = np.nonzero(acc)
            ga, gb = ia + a0, ib + b0
            keep = ga < gb
            out.append(pd.DataFrame({"course_a": courses[ga[keep]], "course_b": courses[gb[keep]], "shared": acc[ia[keep], ib[keep]].astype(np.int64)}))
    return pd.concat(out, ignore_index=True).groupby(["course_a", "course_b"], as_index=False)["shared"].sum() if nd else out[0]


def courses_taken(u: University) -> DataFrame:
    """Distinct (student_id, course_id) rows whose student and course exist."""
    return (
        u.enrollments.select("student_id", "course_id")
        .join(u.student_ids(), "student_id", "left_semi")
        .join(u.course_ids(), "course_id", "left_semi")
        .distinct()
    )


def course_pair_counts(taken: DataFrame) -> DataFrame:
    """(course_a, course_b, shared_students) for every pair of courses in ``taken`` with a student in common."""
    rows = taken.count()
    blocks = max(taken.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK_ROWS))
    blocked = taken.withColumn("__block", F.pmod(F.xxhash64("student_id"), F.lit(blocks)))

    def per_block(key, pdf):
        return _block_pairs(pdf)

    partial = blocked.groupBy("__block").applyInPandas(per_block, "course_a long, course_b long, shared long")
    return partial.groupBy("course_a", "course_b").agg(F.sum("shared").alias("shared_students"))


def top_course_pairs(taken: DataFrame, k: int) -> DataFrame:
    """The k course pairs of ``taken`` with the most students in common, ties by smaller course_a, then course_b.

    A pair shares at most as many students as its smaller course has.  The
    pairs among the largest courses are counted first; the k-th best of them is
    a number that every pair of the result reaches, so courses with fewer
    students than that cannot take part.  ``taken`` is read several times.
    """
    order = [F.col("shared_students").desc(), F.col("course_a").asc(), F.col("course_b").asc()]
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    largest = top_k(sizes, [F.col("students").desc(), F.col("course_id").asc()], 2 * k + 10).select("course_id")
    reached = top_k(course_pair_counts(taken.join(largest, "course_id", "left_semi")), order, k)
    pairs, least = reached.agg(F.count(F.lit(1)), F.min("shared_students")).first()
    able = sizes.where(F.col("students") >= (least if pairs == k else 0)).select("course_id")
    return top_k(course_pair_counts(taken.join(able, "course_id", "left_semi")), order, k)


def course_pair_co_enrollment_top(u: University, k: int = 20) -> DataFrame:
    """The k course pairs with the most students in common, ties by smaller course_a, then course_b."""
    return top_course_pairs(materialize(courses_taken(u), "courses-taken"), k)


COURSE_PAIR_CO_ENROLLMENT_TOP_SQL = """
WITH t AS (SELECT DISTINCT student_id, course_id FROM enrollments
           WHERE student_id IN (SELECT student_id FROM students) AND course_id IN (SELECT course_id FROM courses))
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*)::BIGINT AS shared_students
FROM t a JOIN t b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY ALL ORDER BY shared_students DESC, course_a, course_b LIMIT 20
"""
