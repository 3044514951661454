"""The small table operators on rows made up for the test."""

from cardledger.operators import transforms as T


def test_period_operators(spark):
    df = spark.createDataFrame([("2010-1",), ("2010-1",), ("2010-10",), (None,)], "period string")
    counts = {r.period: r.row_count for r in T.period_counts(df, "period").collect()}
    assert counts == {"2010-1": 2, "2010-10": 1, None: 1}


def test_new_rows_and_preview(spark):
    batch = spark.createDataFrame([(3,), (1,), (2,), (None,)], "trans_id bigint")
    history = spark.createDataFrame([(1,), (1,)], "trans_id bigint")
    assert [r.trans_id for r in T.preview_table(batch, 2, "trans_id").collect()] == [1, 2]
    new = sorted((r.trans_id for r in T.new_rows(batch, history, "trans_id").collect()),
                 key=lambda v: (v is None, v))
    assert new == [2, 3, None]


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    rows = spark.createDataFrame([("f", 1, 2.5, 1), ("f", 1, 2.5, 2), ("f", None, 2.5, 3)],
                                 "file_name string, trans_id bigint, amount double, line_no int")
    distinct = T.dedupe_rows(rows, ["trans_id", "amount"])
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert {r.line_no for r in distinct.collect()} == {1, 3}
