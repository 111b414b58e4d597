"""Scratch folders work in local mode even when no checkpoint folder is configured."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyspark

from tests.support import data_dir

SCRIPT = """
from pyspark.sql import SparkSession
from reviewlens.session import scratch_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
first, second = scratch_path(spark, "a"), scratch_path(spark, "a")
assert first != second and first.rsplit("/", 1)[0] == second.rsplit("/", 1)[0]
assert spark.range(3).checkpoint().count() == 3
print("ok")
"""


def test_local_fallback_without_checkpoint_setting():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-conf-", dir="/tmp"),
               PYTHONPATH=str(Path(__file__).resolve().parents[1]))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("ok"), done.stderr[-2000:]


def test_submitted_settings_are_kept(tmp_path):
    root = Path(__file__).resolve().parents[1]
    script = tmp_path / "job.py"
    script.write_text(
        "import sys\nfrom reviewlens.cli import main\nfrom pyspark.sql import SparkSession\n"
        "main(sys.argv[1:])\ns = SparkSession.active()\n"
        "print('kept', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))\n")
    submit = Path(pyspark.__file__).parent / "bin" / "spark-submit"
    done = subprocess.run(
        [submit, "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=3", "--conf", "spark.ui.enabled=false",
         script, "monthly_review_volume", data_dir("sf0.001"), tmp_path / "out"],
        env=dict(os.environ, PYTHONPATH=str(root), PYSPARK_PYTHON=sys.executable), capture_output=True, text=True, timeout=300)
    assert "kept local[2] 3" in done.stdout, done.stderr[-2000:]
    listed = subprocess.run([submit, "--conf", "spark.ui.enabled=false", root / "reviewlens" / "__main__.py", "list"],
                            env=dict(os.environ, PYTHONPATH=str(root)), capture_output=True, text=True, timeout=300)
    assert "similar_users:" in listed.stdout, listed.stderr[-2000:]
