"""Resolving "not modified" captures of a web archive.

A crawler that asks for a page it already has may get "304 Not Modified" and stores a
revisit record without content. Each revisit is resolved to the latest earlier full
response for the same canonical URL, if the validators (ETag, Last-Modified) that both
carry agree; the stored headers are then updated by those of the revisit that a 304
response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Headers that describe the stored content or one connection; a 304 never changes them.
KEPT_HEADERS = ("content-length", "content-encoding", "content-range", "content-type",
                "transfer-encoding", "connection", "keep-alive", "trailer", "upgrade",
                "proxy-authenticate", "set-cookie")
VALIDATORS = ("etag", "last-modified")
# Captures of a URL are searched in slices of this many seconds, so that a URL captured
# very often is spread over many tasks.
SLICE_SECONDS = 86_400

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical_url(url: Column) -> Column:
    """A key equal for the spellings of one address: without scheme, ``www.``, default port,
    fragment and closing slash, the host in lower case, and only those characters
    percent-encoded that need it. Null stays null."""
    bare = F.regexp_replace(url, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.translate(F.regexp_extract(bare, r"(?s)^[^/?]*", 0), _UPPER, _LOWER)
    host = F.regexp_replace(host, r"^www[0-9]*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1), r"/+(?=\?|$)", "")
    return F.concat(host, _plain_encoding(path))


def _plain_encoding(path: Column) -> Column:
    """``path`` with letters, digits and ``-._~`` as themselves and other codes in upper case."""
    def plain(part: Column, i: Column) -> Column:
        code, rest = F.upper(F.substring(part, 1, 2)), F.substring(part, 3, 2 ** 31 - 1)
        char = F.chr(F.conv(code, 16, 10).cast("long"))
        return (F.when(i == 0, part).when(~part.rlike("^[0-9A-Fa-f]{2}"), F.concat(F.lit("%"), part))
                .when(char.rlike("^[A-Za-z0-9._~-]$"), F.concat(char, rest))
                .otherwise(F.concat(F.lit("%"), code, rest)))

    return F.array_join(F.transform(F.split(path, "%"), plain), "")


def _lower_names(headers: Column) -> Column:
    """Headers as (name, value) pairs in order of lower-case name, one of each name: that with
    the largest value. Headers without a value are left out."""
    entries = F.filter(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                       lambda h: h["value"].isNotNull())
    pairs = F.array_distinct(F.transform(
        entries, lambda h: F.struct(F.lower(h["key"]).alias("name"), h["value"].alias("value"))))
    return F.array_sort(F.filter(pairs, lambda h: ~F.exists(
        pairs, lambda other: (other["name"] == h["name"]) & (other["value"] > h["value"]))))


def _validator(headers: Column, name: str) -> Column:
    """A validator as a 304 response compares it: a weak ETag equals its strong form."""
    return F.regexp_replace(F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"], r"^\s*W/", "")


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``refers_to`` (the record
    of the response it stands for, else null), ``outcome`` and ``headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``status`` and
    ``headers`` (a map); status 200 is a full response, 304 a revisit, others are ignored.
    Outcomes: ``resolved``; ``changed`` if a validator both carry differs; ``missing`` if no
    earlier response exists, which includes null URLs and times. "Earlier" is strict; of
    several responses at one time the largest record id counts. Unresolved revisits keep
    their own headers. Repeated revisits are resolved once each.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"),
        canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
        _lower_names(F.col("headers")).alias("own"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    usable = ~F.col("revisit") & F.col("page").isNotNull() & F.col("at").isNotNull()
    response = F.when(usable, F.struct("at", "record_id", "own"))
    # The latest response of each slice is carried into the later ones: one row per slice.
    slices = rows.where("page is not null").groupBy("page", "slice").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("near", F.max(response).over(within)).where("revisit")
             .join(carried, ["page", "slice"], "left")
             .withColumn("source", F.coalesce("near", "carried")))
    stored = F.col("source.own")
    differs = [_validator(F.col("own"), v) != _validator(stored, v) for v in VALIDATORS]
    changed = F.coalesce(differs[0], F.lit(False)) | F.coalesce(differs[1], F.lit(False))
    outcome = F.when(F.col("source").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    updates = F.filter("own", lambda h: ~h["name"].isin(*KEPT_HEADERS))
    names = F.transform(updates, lambda h: h["name"])
    merged = F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), updates)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(resolved, F.col("source.record_id")).alias("refers_to"),
        "outcome", F.map_from_entries(F.array_sort(F.when(resolved, merged).otherwise(F.col("own")))).alias("headers"))
