import json
import os
import subprocess
import sys
import textwrap

ROOT = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))

# Runs in a fresh process, since one process holds one Spark context.
SCRIPT = textwrap.dedent("""
    import json, sys
    from pyspark.sql import SparkSession, functions as F
    from targetflow.functions.ranking import positions_within
    from targetflow.session import scratch_root
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert not spark.conf.get("spark.checkpoint.dir", None)
    first, second = scratch_root(spark), scratch_root(spark)
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5)], "g string, v int")
    ranked = positions_within(df, ["g"], [F.col("v").asc()], partitions=2)
    print(json.dumps({"same": first == second, "root": first,
                      "positions": sorted((r.g, r.v, r.position) for r in ranked.collect())}))
""")


def test_local_session_without_checkpoint_setting(tmp_path):
    # An empty configuration folder: no Spark defaults name a checkpoint folder.
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""),
               SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, env=env,
                         timeout=300, check=True).stdout.strip().splitlines()[-1]
    result = json.loads(out)
    assert result["same"] and os.path.isdir(result["root"])
    assert result["positions"] == [["a", 1, 1], ["a", 2, 2], ["b", 5, 1]]
