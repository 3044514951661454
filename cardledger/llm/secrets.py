"""Secrets in documents, told apart from published examples by who owns copies of them.

A credential that leaks sits with one owner. The same string under many owners is an example
from a manual. So every candidate is hashed, its hash is counted over the whole corpus by
distinct repositories and owners, and each place gets the verdict of its hash. Only SQL
functions touch the texts, and only hashes of the candidates leave their row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import stage

# A value held by this many owners is a published example.
EXAMPLE_OWNERS = 3


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret itself, and the least length of that group."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


# In the order in which spans that start together are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
    Kind("forge", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Kind("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Kind("bearer", r"\b[Bb]earer\x20+([A-Za-z0-9._~+/-]{20,}=*)", 1),
    Kind("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{16,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def _found(text: Column, order: int, kind: Kind) -> Column:
    """All matches of a kind, each with the length of the text between it and the match before."""
    pattern = F.lit(kind.pattern)
    wholes = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else wholes
    rows = F.zip_with(
        F.zip_with(F.split(text, kind.pattern, -1), wholes, lambda gap, whole: F.struct(
            F.length(gap).cast("bigint").alias("gap"), F.length(whole).cast("bigint").alias("length"))),
        values, lambda row, value: F.struct(
            F.lit(order).alias("kind"), row["gap"].alias("gap"), row["length"].alias("length"),
            (F.length(value) >= kind.least).alias("long_enough"), F.sha2(value, 256).alias("secret")))
    rows = F.filter(rows, lambda row: row["length"].isNotNull())
    return F.when(text.rlike(kind.pattern), rows).otherwise(F.array().cast(_ROWS))


_ROWS = "array<struct<kind:int,gap:bigint,length:bigint,long_enough:boolean,secret:string>>"


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, all places that hold a secret.

    A span has ``begin`` and ``end`` (in code points, end exclusive), ``kind``, ``n_repos`` and
    ``n_owners`` of its value in the whole corpus, and ``live``, true for a value held by fewer than
    ``example_owners`` owners. Spans are ordered by ``begin``, then by kind. Null and empty texts have
    no spans, and each repeated row gets its own result. A null repository or owner counts as one more.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stage(df.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        *(_found(text, order, kind).alias(kind.name) for order, kind in enumerate(KINDS))), "scanned")
    each = scanned.select("row", "repo", "owner", F.explode(F.array(*(k.name for k in KINDS))).alias("found"))
    places = each.select("row", "repo", "owner", F.posexplode("found").alias("place", "m")).select(
        "row", "repo", "owner", "place", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("place")
    spans = places.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where("long_enough").select(
        "row", "repo", "owner", "kind", "secret", (F.col("end") - F.col("length")).alias("begin"), "end")
    spans = stage(spans, "spans")
    holders = spans.groupBy("secret", "repo", "owner").agg(F.lit(1))
    spread = holders.groupBy("secret").agg(F.countDistinct("repo").alias("n_repos"),
                                           F.countDistinct("owner").alias("n_owners"))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    span = F.struct("begin", "kind", "end", "n_repos", "n_owners", (F.col("n_owners") < example_owners).alias("live"))
    listed = spans.join(spread, "secret").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return scanned.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform(F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)), lambda s: F.struct(
            s["begin"].alias("begin"), s["end"].alias("end"), names[s["kind"]].alias("kind"),
            s["n_repos"].alias("n_repos"), s["n_owners"].alias("n_owners"), s["live"].alias("live"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def secret_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                  owner_col: str = "source") -> DataFrame:
    """Counts, places and a digest of the secrets in each document, with the live ones counted apart."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
    return scan_secrets(df, id_col, text_col, repo_col, owner_col).select(
        id_col, *(count(name) for name in BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def redact_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                   owner_col: str = "source", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every live secret replaced by ``mask``; published examples stay.

    Rows are matched by id and a hash of the text, so each text is masked at its own places, also where ids
    repeat or are null.
    """
    live = F.filter("spans", lambda s: s["live"])
    text = F.col(text_col)
    keyed = df.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")))
    found = scan_secrets(keyed, "_key", text_col, repo_col, owner_col).select(
        F.col("_key.id").alias("_id"), F.col("_key.hash").alias("_hash"), live.alias("_live")).where(
        F.size("_live") > 0).dropDuplicates(["_id", "_hash"])
    # Overlapping spans: what an earlier one covers is not written again.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("upto"))
    masked = F.aggregate("_live", start, lambda so_far, s: F.when(
        s["begin"] >= so_far["upto"], F.struct(
            F.concat(so_far["done"], F.substring(text, so_far["upto"].cast("int") + 1,
                                                 (s["begin"] - so_far["upto"]).cast("int")), F.lit(mask)).alias("done"),
            s["end"].alias("upto"))).otherwise(F.struct(
                so_far["done"].alias("done"), F.greatest(so_far["upto"], s["end"]).alias("upto"))),
        lambda last: F.concat(last["done"], F.substring(text, last["upto"].cast("int") + 1, F.length(text))))
    same = df[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(df[text_col]) == found["_hash"])
    return df.join(found, same, "left").withColumn(
        text_col, F.when(F.col("_live").isNull(), text).otherwise(masked)).select(*df.columns)
