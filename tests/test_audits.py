"""Audit queries against plain pandas versions built from the load results."""

import pandas as pd
import pytest

from cardledger.plans import audits, loads, reports
from cardledger.plans.cleaning import CLEAN_CARDS_SQL, CLEAN_TRANSACTIONS_SQL
from tests.helpers import duck

SCALES = ["sf0.001", "odd"]
FEEDS = ["txn_feed", "card_feed", "user_feed", "txn_loaded", "card_loaded", "landing_events"]


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("feed", ["transactions", "cards"])
def test_ignored_corrections(spark, data_dir, scale, feed):
    root = data_dir / scale
    key = "trans_id" if feed == "transactions" else "card_id"
    sql = CLEAN_TRANSACTIONS_SQL if feed == "transactions" else CLEAN_CARDS_SQL
    query = audits.ignored_corrections if feed == "transactions" else audits.ignored_card_corrections
    load = loads.load_transactions if feed == "transactions" else loads.load_cards
    res = duck(sql, root, FEEDS)
    cleaned = pd.DataFrame(res.rows, columns=res.columns)
    stored = _pdf(load(spark, str(root)))
    cols = [c for c in stored.columns if c != "file_name"]
    by_key = {int(r[key]): r for _, r in stored.iterrows()}

    def same(a, b):
        return all((pd.isna(a[c]) and pd.isna(b[c])) or
                   (not pd.isna(a[c]) and not pd.isna(b[c]) and
                    (a[c] == b[c] or str(a[c]) == str(b[c]) or
                     (isinstance(a[c], float) and abs(a[c] - b[c]) < 1e-9)))
                   for c in cols)

    want = set()
    for _, r in cleaned[cleaned[key].notna()].iterrows():
        s = by_key.get(int(r[key]))
        if s is not None and not same(r, s):
            want.add((r["file_name"], int(r["line_no"]), int(r[key]), s["file_name"]))
    got = {(r.file_name, r.line_no, r[key], r.stored_file) for r in query(spark, str(root)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_month_reconciliation_adds_up(spark, data_dir, scale):
    root = str(data_dir / scale)
    rec = _pdf(audits.month_load_reconciliation(spark, root))
    raw = spark.read.parquet(f"{root}/txn_feed.parquet").count()
    assert rec.extract_rows.sum() == raw
    assert rec.stored_rows.sum() == loads.load_transactions(spark, root).count()
    assert (rec.loc[rec.period == "unknown", "stored_rows"] == 0).all()


@pytest.mark.parametrize("scale", SCALES)
def test_violations_agree_with_reports(spark, data_dir, scale):
    root = str(data_dir / scale)
    users = _pdf(reports.user_snapshot_report(spark, root))
    broken = {r.file_name for r in reports.user_violations(spark, root).collect()}
    assert set(users.loc[users.status == "rejected", "file_name"]) == broken


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_orphan_cards(spark, data_dir, scale):
    root = str(data_dir / scale)
    cards = _pdf(loads.load_cards(spark, root))
    clients = set(_pdf(loads.load_users(spark, root))["client_id"].dropna().astype(int))
    want = {(int(r.card_id), int(r.client_id)) for r in cards.itertuples()
            if int(r.client_id) not in clients}
    got = {(r.card_id, r.client_id) for r in audits.orphan_cards(spark, root).collect()}
    assert got == want
