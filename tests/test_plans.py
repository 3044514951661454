"""Physical-plan properties: built-in expressions only, one write per split."""

from cardledger.plans import cleaning, loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loads_use_no_python_udf(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    for df in (cleaning.clean_transactions(spark, tables), loads.new_transactions(spark, tables),
               loads.load_transactions(spark, tables), loads.load_users(spark, tables)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_runs_in_generated_code(spark, data_dir):
    df = cleaning.clean_cards(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().toString() or \
        "*(" in df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, group, fn):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))
