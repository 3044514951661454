"""A file-by-file replay in plain pandas, used to check the set-based Spark replay."""

from __future__ import annotations

import duckdb
import pandas as pd

from cardledger.plans.cleaning import CLEAN_CARDS_SQL, CLEAN_TRANSACTIONS_SQL

TXN_REQUIRED = ["trans_id", "trans_date", "client_id", "card_id", "trans_amount", "payment_method",
                "trans_type", "merchant_id", "mcc"]
TXN_LIMITS = {"payment_method": 500, "trans_type": 100, "merchant_city": 50, "merchant_state": 50,
              "trans_errors": 2000}
CARD_REQUIRED = ["card_id", "client_id", "card_number", "expires", "acct_open_date", "cvv",
                 "has_chip", "num_cards_issued", "credit_limit"]
CARD_LIMITS = {"brand": 100, "type": 100, "has_chip": 1, "card_on_dark_web": 1}


def _con(tables_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ["txn_feed", "card_feed", "landing_events", "txn_loaded", "card_loaded"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def replay(tables_dir, feed: str) -> pd.DataFrame:
    con = _con(tables_dir)
    if feed == "transactions":
        sql, key, required, limits, loaded, raw_range = (
            CLEAN_TRANSACTIONS_SQL, "trans_id", TXN_REQUIRED, TXN_LIMITS, "txn_loaded",
            "SELECT file_name, line_no FROM txn_feed WHERE merchant_id IS NOT NULL "
            "AND TRY_CAST(merchant_id AS INTEGER) IS NULL")
    else:
        sql, key, required, limits, loaded, raw_range = (
            CLEAN_CARDS_SQL, "card_id", CARD_REQUIRED, CARD_LIMITS, "card_loaded",
            "SELECT file_name, line_no FROM card_feed WHERE (id IS NOT NULL AND TRY_CAST(id AS INTEGER) IS NULL) "
            "OR (client_id IS NOT NULL AND TRY_CAST(client_id AS INTEGER) IS NULL)")
    df = con.execute(sql).df()
    oor = con.execute(raw_range).df()
    df["_oor"] = df.set_index(["file_name", "line_no"]).index.isin(
        oor.set_index(["file_name", "line_no"]).index)
    events = con.execute(
        "SELECT substr(path, 15) AS file_name, MIN(event_time) AS t FROM landing_events "
        "WHERE event_type = 'created' GROUP BY path").df().set_index("file_name").t
    files = sorted((f for f in df.file_name.unique() if f in events.index),
                   key=lambda f: (events[f], f))
    stored = set(con.execute(f"SELECT {key} FROM {loaded}").df()[key])
    cols = [c for c in df.columns if c not in ("file_name", "line_no", "_oor")]
    out = []
    for f in files:
        part = df[df.file_name == f]
        d = part.groupby(cols, dropna=False, sort=False)["_oor"].any().reset_index()
        d = d[d[key].isna() | ~d[key].isin(stored)]
        bad = d[required].isna().any(axis=1) | d["_oor"]
        for c, n in limits.items():
            bad |= d[c].fillna("").astype(str).str.rstrip(" " if feed == "transactions" else "").str.len() > n
        keyed = d[key].notna()
        bad |= keyed & d[key].duplicated(keep=False)
        if bad.any():
            continue
        stored |= set(d[key])
        out.append(d[cols].assign(file_name=f))
    return pd.concat(out) if out else pd.DataFrame(columns=[*cols, "file_name"])
