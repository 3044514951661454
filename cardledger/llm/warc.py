"""Web archives (WARC files): writing pages with each payload stored once, and reading records back.

Archives are large, so many tasks read one file, each from its own place on. A task cannot tell whether the words
that open a record stand at a real record or within the payload of one, say a page about archives. So each such
place is only a candidate that names where its successor would begin. Following these pointers from the start of
the file, by jumps that double in length, leaves the real records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import broadcast_if_small, checkpoint_dir, stage

MAGIC = "WARC/1."
LINE, BLANK_LINE = "\r\n", "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The digits of base 32 as Spark's conv writes them, and as RFC 4648 does.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32, as archives write it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, begin, 10), 16, 32), 8, "0") for begin in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _lines(fields: dict[str, Column]) -> Column:
    """Header lines; those without a value are left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)) for name, value in fields.items()))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0) -> None:
    """Write one record per page to new archive files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id keeps the payload in a
    ``response`` record, and the others are ``revisit`` records that refer to it. All others are responses.

    A null payload is empty. White space in an address is escaped, and a null address left out. Rows that repeat
    a page are written each time, and other columns are ignored. Pages need an id.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    payloads = pages.select(
        F.col(id_col).alias("id"), html.alias("html"), F.octet_length(html).alias("size"), base32_sha1(html).alias("digest"),
        F.replace(F.replace(F.replace(url_col, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        .alias("url"))
    kept = payloads.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("kept_by"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    linked = payloads.join(broadcast_if_small(kept), "digest", "left")
    revisit = F.col("kept_by") > F.col("id")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), _lines({
        "Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("size")}), F.lit(LINE))
    content = F.when(revisit, answer).otherwise(F.concat(answer, "html"))
    head = F.concat(F.lit(f"{MAGIC}1{LINE}"), _lines({
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": name("id"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, name("kept_by")),
        "WARC-Profile": F.when(revisit, F.lit(SAME_PAYLOAD)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("content")}), F.lit(LINE))
    # A record ends with an empty line, which the writer adds.
    linked.withColumn("content", content).select(F.concat(head, "content")).write.option("lineSep", BLANK_LINE).text(folder)


def header(text: str | Column, name: str) -> Column:
    """The value of a header line, or null."""
    return F.nullif(F.regexp_extract(text, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def archive_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each place where a record may open, up to the next such place, as ``value``.

    ``file``, ``block`` and ``piece`` tell the pieces apart and order them. ``length`` counts the opening words too, and
    ``whole`` is the length of the record that would stand there, or null.
    """
    head = F.substring_index("value", BLANK_LINE, 1)
    size = header(head, "Content-Length").try_cast("bigint")
    return stage(spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value", (F.octet_length("value") + len(MAGIC)).alias("length"),
        (F.octet_length(head) + len(MAGIC) + 2 * len(BLANK_LINE) + size).alias("whole")), "archive_pieces", "zstd")


def candidates(pieces: DataFrame) -> DataFrame:
    """Where in its file each piece begins, ``at``, and where the record after it would begin, ``next``."""
    sizes = pieces.groupBy("file", "block").agg(F.sum("length").alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The first piece of a file has no opening words before it.
    blocks = sizes.select("file", "block", (F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MAGIC)).alias("start"))
    earlier = Window.partitionBy("file", "block").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    within = pieces.select("file", "block", "piece", "whole", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("skip"))
    at = F.col("start") + F.col("skip")
    return within.join(broadcast_if_small(blocks), ["file", "block"]).select(
        "file", "block", "piece", at.alias("at"), (at + F.col("whole")).alias("next"))


def reachable(runs: DataFrame) -> DataFrame:
    """The runs that pointers lead to from the start of each file: ``file`` and ``run``.

    ``runs`` has ``file``, ``run``, where it begins, and ``next``, where it leads. Each round jumps twice as far.
    """
    checkpoint_dir(runs.sparkSession)
    reached = runs.where("run = 0").select("file", "run").checkpoint()
    jumps = runs.where("next IS NOT NULL").join(runs.select("file", F.col("run").alias("next")), ["file", "next"]).select(
        "file", "run", "next").checkpoint()
    while not jumps.isEmpty():
        landed = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = reached.union(landed).distinct().checkpoint()
        onward = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(onward, ["file", "next"]).select("file", "run", F.col("after").alias("next")).checkpoint()
    return reached


def record_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every real record after its opening words, as ``value``."""
    pieces = archive_pieces(spark, folder)
    found = stage(candidates(pieces), "archive_candidates")
    # Neighbours that follow one another form a run. Only a run's first record is pointed at from elsewhere.
    order = Window.partitionBy("file", "block").orderBy("at")
    near = found.select("*", F.lag("next").over(order).alias("led"), F.lead("at").over(order).alias("neighbour"))
    elsewhere = near.where("next IS NOT NULL AND NOT next <=> neighbour").select("file", F.col("next").alias("at")).distinct()
    near = near.join(broadcast_if_small(elsewhere.withColumn("pointed_at", F.lit(True))), ["file", "at"], "left")
    begins = F.when(F.col("led").eqNullSafe(F.col("at")) & F.col("pointed_at").isNull(), None).otherwise(F.col("at"))
    in_runs = stage(near.withColumn("run", F.max(begins).over(order)), "archive_runs")
    real = reachable(in_runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("next")))
    judged = in_runs.join(broadcast_if_small(real.withColumn("real", F.lit(True))), ["file", "run"], "left")
    # A record is one piece, unless its payload holds opening words. The pieces of such a payload are put together.
    following = F.col("neighbour").isNull() | F.col("next").eqNullSafe(F.col("neighbour"))
    odd = stage(judged.where(F.col("real").isNull() | ~following | F.col("neighbour").isNull()).select(
        "file", "block", "piece", "at", "real"), "archive_odd_pieces")
    owner = F.max(F.when(F.col("real"), F.col("at"))).over(Window.partitionBy("file").orderBy("at"))
    owned = broadcast_if_small(odd.select("file", "block", "piece", "at", owner.alias("owner")))
    key = ["file", "block", "piece"]
    alone = pieces.join(broadcast_if_small(odd.select(*key)), key, "left_anti").select("value")
    parts = F.sort_array(F.collect_list(F.struct("at", "value")))
    joined = pieces.join(owned, key).where("owner IS NOT NULL").groupBy("file", "owner").agg(parts.alias("parts"))
    return alone.union(joined.select(F.array_join(F.transform("parts", lambda part: part["value"]), MAGIC)))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all uncompressed archive files in ``folder``.

    Returns ``record_type``, ``record_id``, ``target_uri``, ``payload_digest``, ``refers_to``, the HTTP header as
    ``http_head`` and the ``payload`` in bytes, which is null for a revisit. Header lines that a record lacks are
    null. A record cut off by the end of its file has what is left of its payload. Empty files have no records.
    """
    head = F.substring_index("value", BLANK_LINE, 1)
    begin = F.octet_length(head) + len(BLANK_LINE) + 1
    content = F.substring(F.col("value").cast("binary"), begin, header(head, "Content-Length").cast("int"))
    http = F.when(F.contains(header(head, "Content-Type"), F.lit("application/http")),
                  F.substring_index(content.cast("string"), BLANK_LINE, 1))
    body = F.coalesce(F.octet_length(http) + len(BLANK_LINE), F.lit(0)) + 1
    kind = header(head, "WARC-Type")
    return record_texts(spark, folder).select(
        kind.alias("record_type"), header(head, "WARC-Record-ID").alias("record_id"),
        header(head, "WARC-Target-URI").alias("target_uri"), header(head, "WARC-Payload-Digest").alias("payload_digest"),
        header(head, "WARC-Refers-To").alias("refers_to"), http.alias("http_head"),
        F.when(kind != "revisit", F.substring(content, body, F.octet_length(content))).alias("payload"))
