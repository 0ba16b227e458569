import os
import subprocess
import sys
from pathlib import Path

from nestframe.plans import documents as d
from tests.oracle import assert_same


def test_a_rerun_in_a_new_application_replaces_the_output(spark, odd, tmp_path):
    settings = f"--master local[2] --conf spark.checkpoint.dir={tmp_path} --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    for _ in range(2):
        command = [sys.executable, "-m", "nestframe.jobs", "build_department_documents", odd]
        subprocess.run(command, env=os.environ | {"PYSPARK_SUBMIT_ARGS": settings}, cwd=Path(__file__).parents[1], check=True, capture_output=True, timeout=300)
    folders = {f.parent for f in tmp_path.rglob("*.parquet")}
    assert len(folders) == 1
    assert_same(spark.read.parquet(str(folders.pop())), odd, d.BUILD_DEPARTMENT_DOCUMENTS_SQL)
