"""Content-addressed web archive: each payload once, every record's header, joined to read back.

``store`` writes two tables: payloads by their SHA-256 digest, and the exact
WARC/1.1 header block of each record.  ``restore`` joins them into the original
records and fails if a payload does not match its digest.  ``write_warc``
writes ordinary WARC files.

Of records with equal payloads the one with the smallest page_id is a
``response``; the others ``revisit`` it, unless the payload is short.  A null
payload is an empty one.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import Workspace

#: Payloads below this size are kept as responses: a reference would save nothing.
REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", date),
        _line("WARC-Target-URI", uri),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(_line("WARC-Profile", _PROFILE), _line("WARC-Refers-To", _record_id(F.col("refers_to"))))).otherwise(F.lit("")),
        _line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
    )


def store(pages: DataFrame, workspace: Workspace, date: str | None = None) -> None:
    """Write the tables ``headers`` (page_id, digest, header) and ``payloads`` (digest, payload)."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    light = full.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    first = light.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    copies = first.where("copies > 1").drop("copies")
    known = light.join(copies, "digest", "left").withColumn(
        "refers_to", F.when((F.col("size") >= REVISIT_BYTES) & (F.col("page_id") > F.col("first")), F.col("first"))
    )
    again = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False)).alias("again")
    headers = workspace.write(known.select("page_id", "digest", _header(date).alias("header"), again), "headers")
    # written first, so that Spark knows whether the list of copies is small enough to send around
    others = workspace.write(headers.where("again").select("page_id", "digest").distinct(), "copies")
    workspace.write(full.join(others, ["page_id", "digest"], "left_anti").select("digest", "payload"), "payloads")


def restore(workspace: Workspace) -> DataFrame:
    """page_id, header and payload of every record, revisits with the payload they refer to."""
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary")
    )
    payloads = workspace.read("payloads").groupBy("digest").agg(F.first("payload").alias("payload"))
    return workspace.read("headers").join(payloads, "digest").select("page_id", "header", intact.alias("payload"))


def field(name: str) -> Column:
    """A named field of the header block, or null."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one for each partition."""
    body = F.when(field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    text = records.select(F.concat("header", body).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
