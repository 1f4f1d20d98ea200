"""Each record reaches the receiver once, through failures, retried tasks and restarts."""

import os
import subprocess
import sys
import textwrap

# Made up for the test: a receiver that keeps a file per batch and loses some answers. It
# fails once after taking batch 1, and once before taking batch 3.
SCRIPT = """
import os, sys
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from strata.operators.delivery import cut_batches, deliver

folder = sys.argv[1]
conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": folder + "/work"}
spark = SparkSession.builder.master("local[2,4]").config(map=conf).getOrCreate()
spark.sparkContext.setLogLevel("OFF")

class Log:
    def holds(self, batch):
        return os.path.exists(f"{folder}/log/{batch}")

    def take(self, batch, rows):
        failed = f"{folder}/failed-{batch}"
        fails = int(batch) in (1, 3) and not os.path.exists(failed)
        if fails:
            open(failed, "w").close()
        if fails and int(batch) == 3:
            raise ConnectionError("not taken")
        assert not self.holds(batch)
        pq.write_table(rows, f"{folder}/log/{batch}")
        if fails:
            os._exit(1)  # the whole worker is lost, after the batch was taken

os.makedirs(folder + "/log")
rows = spark.range(95).selectExpr("id", "if(id % 9 = 0, null, id) AS v").repartition(3)
cut_batches(rows, folder + "/job", "id", batch_rows=10)
first = deliver(spark, folder + "/job", Log(), attempts=1)
cut_batches(rows.limit(5), folder + "/job", "id", batch_rows=10)
print("OPEN", first, deliver(spark, folder + "/job", Log()))
"""


def test_retried_tasks_and_restarts_repeat_nothing(tmp_path):
    import pyarrow.parquet as pq

    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "PYSPARK_PYTHON": sys.executable}
    run = subprocess.run([sys.executable, "-c", textwrap.dedent(SCRIPT), str(tmp_path)], env=env, capture_output=True, text=True, timeout=300)
    assert "OPEN 10 0" in run.stdout, run.stderr[-2000:]
    assert {p.name for p in tmp_path.glob("failed-*")} == {f"failed-{1:012d}", f"failed-{3:012d}"}
    rows = [r for p in (tmp_path / "log").iterdir() for r in pq.read_table(p).to_pylist()]
    assert sorted((r["id"], r["v"]) for r in rows if r["v"] is not None) == [(i, i) for i in range(95) if i % 9]
    assert sorted(r["id"] for r in rows) == list(range(95))
