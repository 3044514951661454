"""Changes between consecutive accepted snapshot versions, on made-up versions."""

from cardledger.plans.diffs import version_changes


def test_added_removed_changed_and_empty_version(spark):
    # Snapshot versions made up for the test; version 3 is header-only (no rows).
    accepted = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.csv")],
                                     "load_order int, file_name string")
    rows = spark.createDataFrame(
        [(1, 10, "x", None), (1, 11, "y", 5.0),
         (2, 10, "x", None), (2, 11, "y", 6.0), (2, 12, "z", None)],
        "load_order int, client_id int, name string, income double")
    got = {(r.file_name, r.client_id, r.change) for r in
           version_changes(accepted, rows, "file_name", "client_id", ["name", "income"]).collect()}
    assert got == {("a.csv", 10, "added"), ("a.csv", 11, "added"),
                   ("b.csv", 11, "changed"), ("b.csv", 12, "added"),
                   ("c.csv", 10, "removed"), ("c.csv", 11, "removed"), ("c.csv", 12, "removed")}
