"""Exam timetables: local search on the graph of courses that share students.

Two courses are linked by the number of students they share.  In each round every
course looks for the slot where it shares the fewest students with the exams
there.  Courses that would gain move together, unless those that gain more and
move at the same time could use up their gain.  So each round lowers the number
of clashes, and the search ends when no course gains by moving alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.plans.networks import course_pair_counts
from nestframe.plans.university import University
from nestframe.session import materialize


def students_by_course(u: University, semester: str, year: int) -> DataFrame:
    """Distinct (student_id, course_id) of the term whose student and course exist."""
    term = u.enrollments.where((F.col("semester") == semester) & (F.col("year") == year)).select("student_id", "course_id")
    return term.join(u.student_ids(), "student_id", "left_semi").join(u.course_ids(), "course_id", "left_semi").distinct()


def _clashes(links: DataFrame, slots: DataFrame) -> DataFrame:
    """(course_id, at, n): students that a course shares with the exams in each slot, given (other, at, sign) of those exams."""
    return links.join(slots, "other").groupBy("course_id", "at").agg(F.sum(F.col("shared") * F.col("sign")).alias("n"))


def _moves(links: DataFrame, placed: DataFrame, clashes: DataFrame, slots: int) -> DataFrame:
    """(course_id, slot, target) of courses that move to another slot, such that all their moves together lower the clashes."""
    costs = clashes.groupBy("course_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("costs"))
    cost = lambda slot: F.coalesce(F.try_element_at("costs", slot), F.lit(0))
    # Among equally good slots courses choose by hash, so that they do not all crowd into the first one.
    choice = lambda s: F.struct(cost(s).alias("n"), F.xxhash64("course_id", s), s.alias("slot"))
    best = F.array_min(F.transform(F.sequence(F.lit(1), F.lit(slots)), choice))
    wishes = costs.join(placed, "course_id").withColumn("best", best)
    gain = (cost(F.col("slot")) - F.col("best.n")).alias("gain")
    wishes = materialize(wishes.select("course_id", "slot", F.col("best.slot").alias("target"), gain).where("gain > 0"), "exam-wishes")

    # Two courses that leave the same slot count their clash twice, and two that enter the same slot do not see each other.
    first = wishes.select(F.col("course_id").alias("other"), F.struct("gain", "course_id", "slot", "target").alias("o"))
    rank = F.struct("gain", "course_id")
    lost = F.col("shared") * ((F.col("o.slot") == F.col("slot")).cast("int") + (F.col("o.target") == F.col("target")).cast("int"))
    ahead = links.join(wishes, "course_id").join(first, "other").where(F.struct("o.gain", "o.course_id") > rank)
    held = ahead.groupBy("course_id").agg(F.sum(lost).alias("lost"))
    return wishes.join(held, "course_id", "left").where(F.col("gain") > F.coalesce("lost", F.lit(0))).select("course_id", "slot", "target")


def exam_timetable(u: University, semester: str, year: int, slots: int = 20) -> DataFrame:
    """(course_id, slot, students): a slot from 1 to ``slots`` for the exam of every course with students in the term.

    Moving any single course to another slot does not lower the number of
    clashes, which are the students with two exams at once, counted for each
    pair of their courses.  The same tables give the same timetable.
    """
    if slots < 1:
        raise ValueError("slots is at least 1")
    taken = materialize(students_by_course(u, semester, year), "exam-students")
    pairs = course_pair_counts(taken).select("course_a", "course_b", F.col("shared_students").alias("shared"))
    both = pairs.select(F.col("course_a").alias("course_id"), F.col("course_b").alias("other"), "shared").union(pairs.select("course_b", "course_a", "shared"))
    links = materialize(both, "exam-conflicts")
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    start = (F.pmod(F.xxhash64("course_id"), F.lit(slots)) + 1).cast("int")
    placed = materialize(sizes.select("course_id", start.alias("slot"), "students"), "exam-slots")
    clashes = materialize(_clashes(links, placed.select(F.col("course_id").alias("other"), F.col("slot").alias("at"), F.lit(1).alias("sign"))), "exam-clashes")
    while (moves := materialize(_moves(links, placed, clashes, slots), "exam-moves")).limit(1).count():
        # Only the courses that moved change what their neighbours count.
        left = moves.select(F.col("course_id").alias("other"), F.col("slot").alias("at"), F.lit(-1).alias("sign"))
        entered = moves.select(F.col("course_id").alias("other"), F.col("target").alias("at"), F.lit(1).alias("sign"))
        changed = clashes.union(_clashes(links, left.union(entered)))
        clashes = materialize(changed.groupBy("course_id", "at").agg(F.sum("n").alias("n")), "exam-clashes")
        after = placed.join(moves.select("course_id", "target"), "course_id", "left")
        placed = materialize(after.select("course_id", F.coalesce("target", "slot").alias("slot"), "students"), "exam-slots")
    return placed
