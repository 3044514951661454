"""The set-based replay against a file-by-file replay, and hand-made chains of files."""

import pytest
from pyspark.sql import functions as F

from cardledger.feeds import TRANSACTIONS, clean
from cardledger.operators.replay import replay_insert_only
from cardledger.plans import loads, reports
from tests import bruteforce


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("feed", ["transactions", "cards"])
def test_replay_matches_file_by_file(spark, data_dir, scale, feed):
    tables = data_dir / scale
    want = bruteforce.replay(tables, feed)
    key = "trans_id" if feed == "transactions" else "card_id"
    query = loads.load_transactions if feed == "transactions" else loads.load_cards
    got = query(spark, str(tables)).select(key, "file_name").collect()
    assert sorted((r[0], r[1]) for r in got) == sorted(
        (int(k), f) for k, f in zip(want[key], want["file_name"]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_adds_up_to_the_load(spark, data_dir, scale):
    tables = str(data_dir / scale)
    report = reports.transaction_load_report(spark, tables)
    appended = report.agg(F.sum("rows_appended")).first()[0] or 0
    assert appended == loads.load_transactions(spark, tables).count()
    bad = report.filter((F.col("bad_rows") > 0) != (F.col("status") == "rejected")).count()
    assert bad == 0


def _raw(spark, rows):
    # Rows made up for the test: (file_name, line_no, id, amount, merchant_id).
    data = [(f, n, i, "2015-01-02 03:04:05", 1, 2, amt, "Chip Read", m, "City", "ST", "501.0", 5411, None)
            for f, n, i, amt, m in rows]
    return spark.createDataFrame(data, "file_name string, line_no int, id bigint, date string, "
                                       "client_id bigint, card_id bigint, amount string, use_chip string, "
                                       "merchant_id bigint, merchant_city string, merchant_state string, "
                                       "zip string, mcc int, errors string")


def _run(spark, rows, order, loaded_keys=()):
    raw = _raw(spark, rows)
    files = spark.createDataFrame(list(enumerate(order, start=1)), "load_order int, file_name string")
    loaded = spark.createDataFrame([(k,) for k in loaded_keys], "trans_id bigint")
    replay = replay_insert_only(TRANSACTIONS, clean(TRANSACTIONS, raw), files, loaded)
    stored = {(r.trans_id, r.file_name, r.trans_amount) for r in replay.stored().collect()}
    states = dict((r.load_order, r.state) for r in replay.status.collect())
    return stored, [states[i] for i in range(1, len(order) + 1)]


def test_rows_of_keys_in_one_file_are_stored_without_another_join(spark):
    raw = _raw(spark, [("f1", 1, 1, "$1.00", 10), ("f1", 2, 2, "$2.00", 10), ("f2", 1, 2, "$3.00", 10)])
    files = spark.createDataFrame([(1, "f1"), (2, "f2")], "load_order int, file_name string")
    stored = replay_insert_only(TRANSACTIONS, clean(TRANSACTIONS, raw), files, None).stored()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        of_one_file = stored._jdf.queryExecution().sparkPlan().children().head().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in of_one_file
    assert {(r.trans_id, r.trans_amount) for r in stored.collect()} == {(1, 1.0), (2, 2.0)}


def test_chain_of_dependent_files(spark):
    # f1 stores key 1. f2 holds key 1 twice (harmless, stored already) and key 2.
    # f3 holds two versions of key 3 (rejected). f4 holds two versions of key 3
    # too: rejected, since f3 stored nothing. f5 stores key 3 once.
    rows = [("f1", 1, 1, "$1.00", 10),
            ("f2", 1, 1, "$9.00", 10), ("f2", 2, 1, "$8.00", 10), ("f2", 3, 2, "$2.00", 10),
            ("f3", 1, 3, "$3.00", 10), ("f3", 2, 3, "$4.00", 10),
            ("f4", 1, 3, "$5.00", 10), ("f4", 2, 3, "$6.00", 10),
            ("f5", 1, 3, "$7.00", 10), ("f5", 2, 3, "$7.0", 10)]
    stored, states = _run(spark, rows, ["f1", "f2", "f3", "f4", "f5"])
    assert states == ["A", "A", "R", "R", "A"]
    assert stored == {(1, "f1", 1.0), (2, "f2", 2.0), (3, "f5", 7.0)}


def test_rejected_file_does_not_protect_later_ones(spark):
    # f1 would store key 5 but breaks a rule elsewhere (merchant id beyond 32 bits);
    # f2 then holds key 5 twice with different amounts and must be rejected.
    rows = [("f1", 1, 5, "$1.00", 10), ("f1", 2, 6, "$1.00", 3_000_000_000),
            ("f2", 1, 5, "$1.00", 10), ("f2", 2, 5, "$2.00", 10),
            ("f3", 1, 5, "$3.00", 10)]
    stored, states = _run(spark, rows, ["f1", "f2", "f3"])
    assert states == ["R", "R", "A"]
    assert stored == {(5, "f3", 3.0)}


def test_loaded_keys_and_null_keys(spark):
    # Key 7 is loaded already, so f1's two versions of it are dropped; f2 has a row
    # without a key and is rejected whole.
    rows = [("f1", 1, 7, "$1.00", 10), ("f1", 2, 7, "$2.00", 10), ("f1", 3, 8, "$1.00", 10),
            ("f2", 1, None, "$1.00", 10), ("f2", 2, 9, "$1.00", 10)]
    stored, states = _run(spark, rows, ["f1", "f2"], loaded_keys=[7])
    assert states == ["A", "R"]
    assert stored == {(8, "f1", 1.0)}
