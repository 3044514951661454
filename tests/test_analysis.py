"""Salvage and the analysts' tables against plain loops over made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from cardledger.plans import analysis

RAW = ("file_name string, line_no int, id bigint, date string, client_id bigint, card_id bigint, amount string, use_chip string, "
       "merchant_id bigint, merchant_city string, merchant_state string, zip string, mcc int, errors string")
START = dt.datetime(2015, 1, 30)


def plain_salvage(files, loaded):
    """Load file by file, then take the rejected ones up again, one row at a time."""
    def remaining(rows, stored):
        distinct = {}
        for line, key, amount in rows:
            distinct.setdefault((key, amount), line)
        left = [(line, key, amount) for (key, amount), line in distinct.items() if key is None or key not in stored]
        keys = [key for _, key, _ in left]
        return [(line, key, key is None or amount == "n/a" or keys.count(key) > 1) for line, key, amount in left]

    stored, rejected, result = set(loaded), [], set()
    for name, rows in files:
        left = remaining(rows, stored)
        if any(bad for *_, bad in left):
            rejected.append((name, rows))
        else:
            stored |= {key for _, key, _ in left}
    for name, rows in rejected:
        for line, key, bad in remaining(rows, stored):
            result.add((name, line, key, "quarantined" if bad else "stored"))
            if not bad:
                stored.add(key)
    return result


def test_client_finances_as_of_the_time(spark):
    pick = random.Random(3)
    arrivals = [START + dt.timedelta(days=days) for days in (0, 1, 1, 40, 75, 400)]
    versions = [(client, arrived, order, f"s{order}", float(order), 1.0, 7) for order, arrived in enumerate(arrivals)
                for client in range(6) if pick.random() < 0.6]
    times = [time + dt.timedelta(microseconds=shift) for time in arrivals for shift in (-1, 0, 1)] + [dt.datetime(2050, 1, 1)]
    rows = [(number, pick.choice(times), pick.randrange(8), 1, 2.0, 5411) for number in range(300)]
    known = spark.createDataFrame(versions, "client_id int, arrived_at timestamp_ntz, load_order int, file_name string, "
                                            "yearly_income double, total_debt double, credit_score int")
    sales = spark.createDataFrame(rows, "trans_id bigint, trans_date timestamp_ntz, client_id bigint, card_id bigint, "
                                        "trans_amount double, mcc int")
    cards = spark.createDataFrame([(1, "B", "Debit", 5.0)], "card_id int, brand string, type string, credit_limit double")
    mcc = spark.createDataFrame([(1, "other")], "mcc_code int, mcc_desc string")
    want = set()
    for number, time, client, *_ in rows:
        held = [v for v in versions if v[0] == client and v[1] <= time]
        want.add((number, max(held, key=lambda v: v[2])[3] if held else None, "B", None))
    got = analysis.enrich(sales, cards, mcc, known).select("trans_id", "snapshot_file", "brand", "mcc_desc").collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want


def test_card_use_equals_plain_loop(spark):
    pick = random.Random(4)
    day = dt.timedelta(days=1)
    moments = [START + day * pick.choice([0, 0.5, 1, 1.5, 2, 7]) + dt.timedelta(microseconds=pick.choice([0, 0, 1, 500_000])) for _ in range(250)]
    rows = [(number, time, pick.randrange(6), pick.randrange(5), pick.choice([-5.0, 0.1, 0.2, 12.5])) for number, time in enumerate(moments)]
    by_card = defaultdict(list)
    for row in rows:
        by_card[row[2]].append(row)
    want = {}
    for number, time, card, merchant, _ in rows:
        before = [r for r in by_card[card] if r[1] < time]
        recent = [r for r in before if time - r[1] <= day]
        want[number] = (len(recent), round(sum(r[4] for r in recent if r[4] > 0), 6),
                        (time - max(r[1] for r in before)).total_seconds() if before else None,
                        all(r[3] != merchant for r in before))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.createDataFrame(rows, "trans_id bigint, trans_date timestamp_ntz, card_id bigint, merchant_id int, trans_amount double")
        got = {r[0]: (r[1], round(r[2], 6), r[3], r[4]) for r in analysis.card_use_before(table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_statements(spark):
    rows = [(1, 10.0, 20, None), (1, 0.1, 10, None), (1, 9.9, 10, None), (1, -3.0, 10, None), (1, 99.0, 30, "Bad PIN"),
            (2, -1.0, 10, None), (3, 5.0, 10, "Bad PIN"), (4, 0.0, 10, None)]
    table = spark.createDataFrame([(START, *row) for row in rows],
                                  "trans_date timestamp_ntz, client_id bigint, trans_amount double, mcc int, trans_errors string")
    mcc = spark.createDataFrame([(10, " food ")], "mcc_code int, mcc_desc string")
    assert sorted(map(tuple, analysis.statements(table, mcc).collect())) == [
        (1, "2015-1", 3, 20.0, 1, -3.0, 1, 10, " food "), (2, "2015-1", 0, 0.0, 1, -1.0, 0, None, None),
        (3, "2015-1", 0, 0.0, 0, 0.0, 1, None, None), (4, "2015-1", 0, 0.0, 0, 0.0, 0, None, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expiry_report_counts_every_stored_card(spark, data_dir, scale):
    tables = str(data_dir / scale)
    report = analysis.card_expiry_report(spark, tables).collect()
    assert sum(r.card_count for r in report) == analysis.cards_with_imports(spark, tables).count()
    assert all(len(r.flagged_cards) == r.flagged_count and r.flagged_cards == sorted(r.flagged_cards) for r in report)
