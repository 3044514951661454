"""Round trips through real files: landing CSV, period splits, JDBC and the warehouse."""

import os
import uuid

import pytest

from cardledger.feeds import MCC
from cardledger.plans import loads
from cardledger.sources.csv import MissingColumnError, scan_csv
from cardledger.sources.files import LISTING_TASKS, FileSystem, for_each
from cardledger.sources.warehouse import ParquetWarehouse


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_csv_binds_by_header_name(spark, scratch):
    # Landing files made up for the test, with their columns in different orders.
    _write(f"{scratch}/a.csv", "id,amount,extra\n1,$5.00,x\n2,\"$1,200\",y\n")
    _write(f"{scratch}/b.csv", "amount,id\n\" $7 \",3\n,4\n")
    got = scan_csv(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], ["id", "amount"])
    rows = sorted((r.id, r.amount, r.file_name) for r in got.collect())
    assert rows == [("1", "$5.00", "a.csv"), ("2", "$1,200", "a.csv"),
                    ("3", " $7 ", "b.csv"), ("4", None, "b.csv")]
    with pytest.raises(MissingColumnError):
        scan_csv(spark, [f"{scratch}/b.csv"], ["id", "amount", "zip"])


def test_snapshot_replace_is_versioned(spark, scratch):
    wh = ParquetWarehouse(spark, f"{scratch}/wh")
    wh.create_snapshot_table(MCC, "mcc")
    assert wh.read("mcc").count() == 0
    one = spark.createDataFrame([(1, "a"), (2, "b")], "mcc_code int, mcc_desc string")
    two = spark.createDataFrame([(3, "c")], "mcc_code int, mcc_desc string")
    wh.replace(one, "mcc")
    before = wh.read("mcc")
    wh.replace(two, "mcc")
    assert sorted(r.mcc_code for r in before.collect()) == [1, 2]
    assert [r.mcc_code for r in wh.read("mcc").collect()] == [3]
    with pytest.raises(ValueError):
        wh.replace(one.withColumnRenamed("mcc_desc", "text"), "mcc")
    with pytest.raises(Exception, match="NULL in mcc.mcc_code"):
        wh.replace(spark.createDataFrame([(None, "d")], "mcc_code int, mcc_desc string"), "mcc")
    assert [r.mcc_code for r in wh.read("mcc").collect()] == [3]


def test_a_file_operation_takes_few_calls_to_the_jvm(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("made up for the test\n")
    fs = FileSystem(spark, str(tmp_path))
    client, sent = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kw: sent.append(args[0]) or send(*args, **kw))
    assert fs.exists(f"{tmp_path}/a.csv")
    fs.rename(f"{tmp_path}/a.csv", f"{tmp_path}/b.csv")
    assert len(sent) <= 5
    assert fs.exists(f"{tmp_path}/b.csv") and not fs.exists(f"{tmp_path}/a.csv")


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    sc = spark.sparkContext
    most = 2 * sc.defaultParallelism
    paths = [f"{scratch}/{i}.csv" for i in range(most + 40)]
    for path in paths:
        _write(path, "id\n1\n")  # made up for the test
    setting = spark.conf.get(LISTING_TASKS)
    sc.setJobGroup(scratch, "listing")
    try:
        rows = scan_csv(spark, paths, ["id"], headers={path: ["id"] for path in paths})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(scratch) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= most
    assert spark.conf.get(LISTING_TASKS) == setting
    assert rows.count() == len(paths)


def test_an_error_in_one_of_many_file_operations_is_raised(spark, scratch):
    fs = FileSystem(spark, scratch)
    _write(f"{scratch}/a", "")
    with pytest.raises(Exception):
        for_each(fs.rename, [(f"{scratch}/a", f"{scratch}/b"), (f"{scratch}/missing", f"{scratch}/c")])
    assert os.path.exists(f"{scratch}/b")
