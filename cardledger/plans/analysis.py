"""Tables for analysts, built on every transaction that the warehouse stores: those of accepted files and the
sound rows salvaged from rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.feeds import CARDS, TRANSACTIONS, USERS, clean
from cardledger.functions.columns import period_of
from cardledger.operators.replay import SnapshotReplay, replay_insert_only, replay_snapshots
from cardledger.operators.salvage import STORED, salvage_rejected
from cardledger.plans.loads import insert_only_files, insert_only_replay, load_cards, loaded_keys_table, raw_feed, snapshot_files
from cardledger.plans.mcc import load_mcc
from cardledger.session import broadcast_if_small, temporary_stages
from cardledger.sources.landing import with_load_order
from cardledger.sources.tables import read_table
from cardledger.sources.warehouse import open_warehouse

DAY_MICROS = 86_400_000_000


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored transaction, with the file that brought it."""
    replay = insert_only_replay(spark, root, TRANSACTIONS)
    columns = [*TRANSACTIONS.names, "file_name"]
    salvaged = salvage_rejected(replay).where(F.col("outcome") == STORED)
    return replay.stored().select(*columns).union(salvaged.select(*columns))


def salvaged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of the remaining rows of rejected files; writes no table."""
    return salvage_rejected(insert_only_replay(spark, root, TRANSACTIONS)).select(
        "file_name", "line_no", TRANSACTIONS.key, "outcome")


def all_arrivals(files: DataFrame, more: DataFrame) -> DataFrame:
    """Files by events and files whose lines carry ``arrived_at``, in one order of arrival."""
    later = more.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return with_load_order(files.select("file_name", "arrived_at").union(later))


def users_versions(spark: SparkSession, root: str) -> tuple[SnapshotReplay, DataFrame]:
    """All users snapshots judged in one order, those checked beforehand included, and their arrival."""
    checked = read_table(spark, root, "user_snapshots")
    files = all_arrivals(snapshot_files(spark, root, USERS), checked)
    raw = raw_feed(spark, root, USERS).unionByName(checked.drop("arrived_at"))
    return replay_snapshots(USERS, clean(USERS, raw), files), files


def month_number(time: str | Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def as_of(events: DataFrame, versions: DataFrame, key: str, time_col: str, columns: list[str]) -> DataFrame:
    """Each event with ``columns`` of the latest version of its ``key`` that had arrived by then, or NULLs.

    ``versions`` has ``key``, ``arrived_at`` and ``load_order``, which decides between equal arrivals. Every version
    of a key holds until the next one arrives. Matching by month as well keeps the candidates of an event few and
    spreads the events of a frequent key.
    """
    of_key = Window.partitionBy(key).orderBy("load_order")
    held = versions.select(key, *columns, F.col("arrived_at").alias("_from"), F.lead("arrived_at").over(of_key).alias("_to"))
    last = versions.agg(F.max(month_number("arrived_at"))).first()[0] or 0
    months = F.sequence(month_number("_from"), F.coalesce(month_number("_to"), F.lit(last)))
    held = held.where(F.col("_to").isNull() | (F.col("_from") < F.col("_to"))).withColumn("_month", F.explode(months))
    timed = events.withColumn("_month", F.least(month_number(time_col), F.lit(last)))
    time = timed[time_col]
    match = ((timed[key] == held[key]) & (timed["_month"] == held["_month"]) & (time >= held["_from"])
             & (held["_to"].isNull() | (time < held["_to"])))
    return timed.join(held, match, "left").select(*(timed[c] for c in events.columns), *(held[c] for c in columns))


def enrich(transactions: DataFrame, cards: DataFrame, mcc: DataFrame, versions: DataFrame) -> DataFrame:
    """Transactions with their card, category and the client's finances at the time; what is unknown is NULL."""
    keep = ["trans_id", "trans_date", "client_id", "card_id", "trans_amount", "mcc"]
    finances = ["snapshot_file", "yearly_income", "total_debt", "credit_score"]
    known = versions.select(F.col("client_id").cast("bigint").alias("client_id"), "arrived_at", "load_order",
                            F.col("file_name").alias("snapshot_file"), *finances[1:])
    card = cards.select(F.col("card_id").cast("bigint").alias("card_id"), "brand", "type", "credit_limit")
    category = mcc.select(F.col("mcc_code").alias("mcc"), "mcc_desc")
    wide = as_of(transactions.select(*keep), known, "client_id", "trans_date", finances)
    return (wide.join(broadcast_if_small(card), "card_id", "left").join(broadcast_if_small(category), "mcc", "left")
            .select(*keep[:-1], "mcc", "brand", "type", "credit_limit", "mcc_desc", *finances))


def enrich_transactions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the wide table ``enriched_transactions`` of all stored transactions, and return it."""
    table = open_warehouse(spark, warehouse)
    with temporary_stages(spark):
        replay, files = users_versions(spark, root)
        versions = replay.accepted_tables().join(broadcast_if_small(files.select("load_order", "arrived_at")), "load_order")
        table.replace(enrich(stored_transactions(spark, root), load_cards(spark, root), load_mcc(spark, root), versions),
                      "enriched_transactions")
    return table.read("enriched_transactions")


def micros(time: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    seconds = (F.unix_date(F.col(time).cast("date")).cast("bigint") * 24 + F.hour(time)) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def money(amount: str | Column) -> Column:
    """An amount that adds up without rounding errors, whatever the order."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,8)")


def card_use_before(transactions: DataFrame) -> DataFrame:
    """How each transaction's card was used before it, where only a strictly earlier time counts.

    A card's days are worked on apart, each with a copy of the day before, so a busy card is spread over many tasks.
    What lies further back comes from one row per card and day, and one per card and merchant.
    """
    rows = transactions.select("trans_id", "card_id", "merchant_id", micros("trans_date").alias("at"),
                               F.when(F.col("trans_amount") > 0, money("trans_amount")).alias("spent"))
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    copied = rows.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "day", F.when(F.col("own"), F.col("day")).otherwise(F.col("day") + 1))
    # A row without an id marks the time of a card's first use at a merchant. It lies with the rows of that day.
    first = rows.groupBy("card_id", "merchant_id").agg(F.min("at").alias("at")).select(
        "*", F.floor(F.col("at") / DAY_MICROS).alias("day"), F.lit(True).alias("first"))
    copied = copied.withColumn("first", F.lit(False)).unionByName(first, allowMissingColumns=True)
    at_once = Window.partitionBy("card_id", "day", "merchant_id", "at")
    copied = copied.repartition("card_id", "day").withColumn("new_merchant", F.max("first").over(at_once)).where(~F.col("first"))
    by_time = Window.partitionBy("card_id", "day").orderBy("at")
    # Running totals up to here, less those up to a day ago.
    earlier, long_ago = (by_time.rangeBetween(Window.unboundedPreceding, end) for end in (-1, -DAY_MICROS - 1))
    within = lambda total: F.coalesce(total.over(earlier), F.lit(0)) - F.coalesce(total.over(long_ago), F.lit(0))
    near = copied.select(
        "*", within(F.count(F.lit(1))).alias("prior_24h_count"),
        within(F.sum("spent")).cast("double").alias("prior_24h_spend"), F.max("at").over(earlier).alias("previous")).where("own")
    days = rows.groupBy("card_id", "day").agg(F.max("at").alias("last")).select(
        "card_id", "day", F.lag("last").over(Window.partitionBy("card_id").orderBy("day")).alias("day_before"))
    since = (F.col("at") - F.coalesce("previous", "day_before")) / 1_000_000
    return near.join(days, ["card_id", "day"]).select(
        "trans_id", "prior_24h_count", "prior_24h_spend", since.cast("double").alias("seconds_since_previous"), "new_merchant")


def card_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """What fraud rules ask of each stored transaction: its card's use in the last day, the pause, a new merchant."""
    return card_use_before(stored_transactions(spark, root))


def statements(transactions: DataFrame, mcc: DataFrame) -> DataFrame:
    """Per client and month: purchases, refunds, failed attempts and the category with the most spending.

    Categories compare in cents, and the smaller code wins a tie. Failed attempts enter no other figure.
    """
    amount, failed = F.col("trans_amount"), F.col("trans_errors").isNotNull()
    purchase, refund = ~failed & (amount > 0), ~failed & (amount < 0)
    by_category = transactions.groupBy("client_id", period_of("trans_date").alias("period"), "mcc").agg(
        F.count_if(purchase).alias("purchases"), F.sum(F.when(purchase, money(amount))).alias("bought"),
        F.count_if(refund).alias("refunds"), F.sum(F.when(refund, money(amount))).alias("returned"),
        F.count_if(failed).alias("failures"))
    rank = F.when(F.col("purchases") > 0, F.struct(F.round("bought", 2).alias("cents"), (-F.col("mcc")).alias("code")))
    total = lambda name: F.coalesce(F.sum(name).cast("double"), F.lit(0.0))
    by_month = by_category.groupBy("client_id", "period").agg(
        F.sum("purchases").alias("purchase_count"), total("bought").alias("purchase_total"),
        F.sum("refunds").alias("refund_count"), total("returned").alias("refund_total"),
        F.sum("failures").alias("failed_count"), (-F.max(rank)["code"]).alias("top_mcc"))
    category = mcc.select(F.col("mcc_code").alias("top_mcc"), F.col("mcc_desc").alias("top_mcc_desc"))
    return by_month.join(broadcast_if_small(category), "top_mcc", "left").select(*by_month.columns, "top_mcc_desc")


def monthly_client_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each client's statement of every month with a stored transaction."""
    return statements(stored_transactions(spark, root), load_mcc(spark, root))


def cards_with_imports(spark: SparkSession, root: str) -> DataFrame:
    """The cards stored when deliveries of other issuers are taken up in the same order of arrival."""
    imports = read_table(spark, root, "card_imports")
    files = all_arrivals(insert_only_files(spark, root, CARDS), imports)
    raw = raw_feed(spark, root, CARDS).unionByName(imports.drop("arrived_at"))
    return replay_insert_only(CARDS, clean(CARDS, raw), files, loaded_keys_table(spark, root, CARDS)).stored()


def card_expiry_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored cards per expiry month and brand, with the ids of those that expired before their account opened."""
    flagged = F.when(F.col("expires") < F.col("acct_open_date"), F.col("card_id"))
    return cards_with_imports(spark, root).groupBy("expires", "brand").agg(
        F.count(F.lit(1)).alias("card_count"), F.count(flagged).alias("flagged_count"),
        F.sort_array(F.collect_list(flagged)).alias("flagged_cards"))
