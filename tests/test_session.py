"""A session that nobody has prepared."""

from __future__ import annotations

import os
import subprocess
import sys

PLAIN_JOB = """
from pyspark.sql import SparkSession, functions as F
from cragcast.operators.dense_keys import with_dense_key
from cragcast.session import checkpoint_root
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = checkpoint_root(spark)
keys = with_dense_key(spark.range(9), [F.col("id").desc()], "key").collect()
assert sorted(row["key"] for row in keys) == list(range(1, 10))
assert checkpoint_root(spark) == first
"""


def test_first_job_of_a_plain_local_session(tmp_path):
    known = {**os.environ, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p), "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PLAIN_JOB], env=known, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
