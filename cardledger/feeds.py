"""Declarative specs of the four warehouse feeds.

A spec holds the raw column names a landing file carries, the typed warehouse
columns with their NOT NULL rules and text limits, the key, the load mode and the
cleaning expression of every target column. Batch loads, streams, checks and
reports all derive their plans from these specs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions import columns as C


@dataclass(frozen=True)
class TargetColumn:
    """One warehouse column: name, Spark SQL type, NOT NULL rule and text limit."""
    name: str
    dtype: str
    required: bool
    max_length: int | None = None


@dataclass(frozen=True)
class RangeCheck:
    """An integer column cast directly from its raw value.

    ``failed`` builds the condition under which the raw value existed but does
    not fit the column type (the cleaned value is then NULL).
    """
    column: str
    failed: Callable[[], Column]


def _overflow(raw: str, cast: Callable[[str], Column]) -> Callable[[], Column]:
    return lambda: F.col(raw).isNotNull() & cast(raw).isNull()


SQL_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class FeedSpec:
    name: str
    raw_columns: tuple[str, ...]
    columns: tuple[TargetColumn, ...]
    key: str
    mode: str  # "insert" (insert-only increments) or "snapshot" (full replacement)
    cleaners: dict[str, Callable[[], Column]] = field(repr=False)
    range_checks: tuple[RangeCheck, ...] = ()
    # Whether spaces at the end of a text count towards its limit. A varchar column drops those beyond it.
    end_spaces_count: bool = True

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, SQL_TYPES[c.dtype], not c.required)
            for c in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        """All raw columns as text, in file order, as a landing CSV carries them."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.raw_columns])

    def with_column(self, name: str) -> FeedSpec:
        """The same feed with one text column more, such as the landing file each row came from."""
        return replace(self, columns=(*self.columns, TargetColumn(name, "string", False)))

    def column(self, name: str) -> TargetColumn:
        return next(c for c in self.columns if c.name == name)


RANGE_MASK = "_range_mask"


def clean(feed: FeedSpec, raw: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Turn raw feed rows into the typed warehouse shape.

    Columns named in ``keep`` pass through when present. ``_range_mask`` records,
    one bit per range check of the spec, which integer values did not fit their
    column; checks use it because the cleaned value is NULL in that case.
    """
    passthrough = [F.col(c) for c in keep if c in raw.columns]
    targets = [feed.cleaners[c.name]().cast(c.dtype).alias(c.name) for c in feed.columns]
    mask = F.lit(0)
    for bit, check in enumerate(feed.range_checks):
        mask = mask.bitwiseOR(F.when(check.failed(), F.lit(1 << bit)).otherwise(F.lit(0)))
    return raw.select(*targets, *passthrough, mask.alias(RANGE_MASK))


# Column order and types of the four warehouse tables, with NOT NULL rules and
# varchar limits as the warehouse DDL defines them.
TRANSACTION_COLUMNS = (
    TargetColumn("trans_id", "bigint", True),
    TargetColumn("trans_date", "timestamp_ntz", True),
    TargetColumn("client_id", "bigint", True),
    TargetColumn("card_id", "bigint", True),
    TargetColumn("trans_amount", "double", True),
    TargetColumn("payment_method", "string", True, 500),
    TargetColumn("trans_type", "string", True, 100),
    TargetColumn("merchant_id", "int", True),
    TargetColumn("merchant_city", "string", False, 50),
    TargetColumn("merchant_state", "string", False, 50),
    TargetColumn("zip", "int", False),
    TargetColumn("mcc", "int", True),
    TargetColumn("trans_errors", "string", False, 2000),
)

CARD_COLUMNS = (
    TargetColumn("card_id", "int", True),
    TargetColumn("client_id", "int", True),
    TargetColumn("brand", "string", False, 100),
    TargetColumn("type", "string", False, 100),
    TargetColumn("card_number", "bigint", True),
    TargetColumn("expires", "date", True),
    TargetColumn("acct_open_date", "date", True),
    TargetColumn("cvv", "int", True),
    TargetColumn("has_chip", "string", True, 1),
    TargetColumn("num_cards_issued", "int", True),
    TargetColumn("credit_limit", "double", True),
    TargetColumn("year_pin_last_changed", "int", False),
    TargetColumn("card_on_dark_web", "string", False, 1),
)

USER_COLUMNS = (
    TargetColumn("client_id", "int", True),
    TargetColumn("gender", "string", True, 1),
    TargetColumn("birth_year", "int", True),
    TargetColumn("birth_month", "int", False),
    TargetColumn("retirement_age", "int", True),
    TargetColumn("address", "string", False, 500),
    TargetColumn("latitude", "double", False),
    TargetColumn("longitude", "double", False),
    TargetColumn("per_capita_income", "double", True),
    TargetColumn("yearly_income", "double", True),
    TargetColumn("total_debt", "double", True),
    TargetColumn("credit_score", "int", True),
    TargetColumn("num_credit_cards", "int", True),
)

MCC_COLUMNS = (
    TargetColumn("mcc_code", "int", True),
    TargetColumn("mcc_desc", "string", False, 500),
)

# Raw column names of each landing file, in the order the extracts write them.
TRANSACTION_RAW = ("id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
                   "merchant_city", "merchant_state", "zip", "mcc", "errors")
CARD_RAW = ("id", "client_id", "card_brand", "card_type", "card_number", "expires", "cvv",
            "has_chip", "num_cards_issued", "credit_limit", "acct_open_date",
            "year_pin_last_changed", "card_on_dark_web")
USER_RAW = ("id", "current_age", "retirement_age", "birth_year", "birth_month", "gender",
            "address", "latitude", "longitude", "per_capita_income", "yearly_income",
            "total_debt", "credit_score", "num_credit_cards")


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _text(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).cast("string")


TRANSACTIONS = FeedSpec(
    name="transactions",
    raw_columns=TRANSACTION_RAW,
    columns=TRANSACTION_COLUMNS,
    key="trans_id",
    mode="insert",
    cleaners={
        "trans_id": lambda: C.to_bigint("id"),
        "trans_date": lambda: C.text_to_timestamp("date"),
        "client_id": lambda: C.to_bigint("client_id"),
        "card_id": lambda: C.to_bigint("card_id"),
        "trans_amount": lambda: C.parse_money("amount"),
        "payment_method": _text("use_chip"),
        "trans_type": lambda: C.classify_amount(C.parse_money("amount")),
        "merchant_id": lambda: C.to_int("merchant_id"),
        "merchant_city": _text("merchant_city"),
        "merchant_state": _text("merchant_state"),
        "zip": lambda: C.zip_to_int("zip"),
        "mcc": lambda: C.to_int("mcc"),
        "trans_errors": _text("errors"),
    },
    range_checks=(
        RangeCheck("trans_id", _overflow("id", C.to_bigint)),
        RangeCheck("client_id", _overflow("client_id", C.to_bigint)),
        RangeCheck("card_id", _overflow("card_id", C.to_bigint)),
        RangeCheck("merchant_id", _overflow("merchant_id", C.to_int)),
        RangeCheck("mcc", _overflow("mcc", C.to_int)),
    ),
    end_spaces_count=False,
)

CARDS = FeedSpec(
    name="cards",
    raw_columns=CARD_RAW,
    columns=CARD_COLUMNS,
    key="card_id",
    mode="insert",
    cleaners={
        "card_id": lambda: C.to_int("id"),
        "client_id": lambda: C.to_int("client_id"),
        "brand": _text("card_brand"),
        "type": _text("card_type"),
        "card_number": lambda: C.to_bigint("card_number"),
        "expires": lambda: C.month_end("expires"),
        "acct_open_date": lambda: C.month_start("acct_open_date"),
        "cvv": lambda: C.digits_to_int("cvv"),
        "has_chip": lambda: C.yes_no_code("has_chip"),
        "num_cards_issued": lambda: C.to_int("num_cards_issued"),
        "credit_limit": lambda: C.parse_money("credit_limit"),
        "year_pin_last_changed": lambda: C.to_int("year_pin_last_changed"),
        "card_on_dark_web": lambda: C.yes_no_code("card_on_dark_web"),
    },
    range_checks=(
        RangeCheck("card_id", _overflow("id", C.to_int)),
        RangeCheck("client_id", _overflow("client_id", C.to_int)),
        RangeCheck("card_number", _overflow("card_number", C.to_bigint)),
        RangeCheck("cvv", lambda: F.col("cvv").cast("string").rlike(C.DIGITS_PATTERN)
                   & C.digits_to_int("cvv").isNull()),
        RangeCheck("num_cards_issued", _overflow("num_cards_issued", C.to_int)),
        RangeCheck("year_pin_last_changed", _overflow("year_pin_last_changed", C.to_int)),
    ),
)

USERS = FeedSpec(
    name="users",
    raw_columns=USER_RAW,
    columns=USER_COLUMNS,
    key="client_id",
    mode="snapshot",
    cleaners={
        "client_id": lambda: C.to_int("id"),
        "gender": lambda: C.gender_code("gender"),
        "birth_year": lambda: C.to_int("birth_year"),
        "birth_month": lambda: C.to_int("birth_month"),
        "retirement_age": lambda: C.to_int("retirement_age"),
        "address": _text("address"),
        "latitude": lambda: C.to_double("latitude"),
        "longitude": lambda: C.to_double("longitude"),
        "per_capita_income": lambda: C.parse_money("per_capita_income"),
        "yearly_income": lambda: C.parse_money("yearly_income"),
        "total_debt": lambda: C.parse_money("total_debt"),
        "credit_score": lambda: C.to_int("credit_score"),
        "num_credit_cards": lambda: C.to_int("num_credit_cards"),
    },
    range_checks=(
        RangeCheck("client_id", _overflow("id", C.to_int)),
        RangeCheck("birth_year", _overflow("birth_year", C.to_int)),
        RangeCheck("birth_month", _overflow("birth_month", C.to_int)),
        RangeCheck("retirement_age", _overflow("retirement_age", C.to_int)),
        RangeCheck("credit_score", _overflow("credit_score", C.to_int)),
        RangeCheck("num_credit_cards", _overflow("num_credit_cards", C.to_int)),
    ),
)

MCC = FeedSpec(
    name="mcc",
    raw_columns=("entry_key", "entry_value"),
    columns=MCC_COLUMNS,
    key="mcc_code",
    mode="snapshot",
    cleaners={
        "mcc_code": lambda: C.code_to_int("entry_key"),
        "mcc_desc": _col("entry_value"),
    },
)

FEEDS = {f.name: f for f in (TRANSACTIONS, CARDS, USERS)}

# Landing tables of the raw feeds and of the keys a warehouse already holds.
FEED_TABLES = {"transactions": "txn_feed", "cards": "card_feed", "users": "user_feed"}
LOADED_TABLES = {"transactions": "txn_loaded", "cards": "card_loaded"}
