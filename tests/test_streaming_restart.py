import os
import tempfile

from pyspark.sql import functions as F

from nestframe.sources.tables import read_table
from nestframe.streaming import enrollments as s


def test_totals_survive_restart_and_cross_batch_copies(spark, odd):
    enrollments = read_table(spark, odd, "enrollments")
    cut = enrollments.agg(F.percentile_approx("enrollment_id", 0.5)).first()[0]
    work = tempfile.mkdtemp(prefix="stream-restart-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    # First delivery: rows up to the cut.  Second delivery: the rest, plus copies
    # of a slice of the first delivery re-sent in a later batch.
    enrollments.where(F.col("enrollment_id") <= cut).repartition(3).write.parquet(feed)
    first = s.stream_course_enrollment_totals(spark, feed, odd, out)
    assert first.count() > 0
    resent = enrollments.where((F.col("enrollment_id") <= cut) & (F.pmod("enrollment_id", F.lit(7)) == 0))
    enrollments.where(F.col("enrollment_id") > cut).unionByName(resent).repartition(2).write.mode("append").parquet(feed)
    final = {r.course_id: r.total_enrollments for r in s.stream_course_enrollment_totals(spark, feed, odd, out).collect()}
    courses = read_table(spark, odd, "courses").select("course_id")
    batch = (
        enrollments.where(F.col("course_id").isNotNull())
        .join(courses, "course_id", "left_semi")
        .groupBy("course_id")
        .agg(F.countDistinct("enrollment_id").alias("n"))
    )
    assert final == {r.course_id: r.n for r in batch.collect()}
