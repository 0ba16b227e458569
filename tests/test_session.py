import os

import pytest

from nestframe.plans.university import University
from nestframe.session import materialize, scratch_dir, scratch_scope, shuffle_partitions, size_tasks


def test_intermediate_tables_go_and_results_stay(spark):
    result, local = scratch_dir(spark, "scope-test"), lambda df: df.inputFiles()[0].removeprefix("file://")
    with scratch_scope(spark):
        first = materialize(spark.range(5), "scope-first")
        with pytest.raises(ZeroDivisionError), scratch_scope(spark):
            inner = local(materialize(first, "scope-inner"))
            raise ZeroDivisionError
        assert not os.path.exists(inner) and os.path.exists(local(first))
        first.write.parquet(result)
        gone = local(first)
    assert not os.path.exists(gone)
    assert spark.read.parquet(result).count() == 5


def test_tasks_read_less_unless_the_session_says_how_much(spark, odd):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    University.read(session, odd)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


def test_shuffles_start_with_more_partitions_as_tables_grow(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    for table_bytes, partitions in ((1 << 30, 512), (6 << 30, 3072), (1 << 20, 8)):
        size_tasks(session, table_bytes)
        assert shuffle_partitions(session) == partitions
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "20")
    size_tasks(session, 1 << 30)
    assert shuffle_partitions(session) == 20
