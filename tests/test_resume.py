"""A stopped build resumes in a new Spark session from the stored tables and the load log."""

import os
import subprocess
import sys
import uuid

from pitwall.operators.merge import drop_partition_values
from pitwall.plans.warehouse import attach_table
from tests.golden import write_drops

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SESSION = """
import sys
from pyspark.sql import SparkSession
from pitwall.plans.pipeline import completed_drops, load_all_drops, load_drop
from pitwall.plans.warehouse import Warehouse, open_warehouse
from pitwall.sources.landing import DeliveredFiles
from tests.golden import DROPS

root, step = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2")
         .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
wh = Warehouse(root=root + "/wh", name="resumed", race_bucket_width=2)
source = DeliveredFiles(root + "/raw", list(DROPS))
if step == "stop":
    open_warehouse(spark, wh)
    for day in DROPS[:2]:
        load_drop(spark, wh, source, day)
else:
    counts = {r.table_name: r.row_count for r in load_all_drops(spark, wh, source).collect()}
    print("COUNTS", counts["results"], counts["race_results"], counts["calculated_race_results"])
    print("DONE", ",".join(sorted(completed_drops(spark, wh))))
"""


def _session(root, step):
    out = subprocess.run(
        [sys.executable, "-c", SESSION, root, step], cwd=REPO, capture_output=True, text=True, timeout=900,
        env={**os.environ, "PYTHONPATH": REPO},
    )
    assert out.returncode == 0, out.stderr[-2000:]
    return out.stdout


def test_build_resumes_in_a_new_session(scratch):
    write_drops(os.path.join(scratch, "raw"))
    _session(scratch, "stop")
    lines = _session(scratch, "resume").splitlines()
    assert "COUNTS 11 9 8" in lines
    assert "DONE 2021-03-21,2021-03-28,2021-04-18" in lines


def test_partitions_of_an_attached_table_are_removed_with_their_files(spark, scratch):
    path = os.path.join(scratch, "attached")
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, "c", 2)], "k BIGINT, v STRING, p BIGINT")
    rows.write.partitionBy("p").parquet(path)
    db = f"attach_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    attach_table(spark, f"{db}.t", "k BIGINT, v STRING, p BIGINT", ("p",), path)
    drop_partition_values(spark, f"{db}.t", ["p"], [(0,), (2,)])
    assert sorted(tuple(r) for r in spark.table(f"{db}.t").collect()) == [(2, "b", 1)]
    spark.sql(f"DROP TABLE {db}.t")
    attach_table(spark, f"{db}.t2", "k BIGINT, v STRING, p BIGINT", ("p",), path)
    assert sorted(tuple(r) for r in spark.table(f"{db}.t2").collect()) == [(2, "b", 1)]
