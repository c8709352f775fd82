"""Judge page captures by dated URL lists, as the lists stood when each page was fetched.

A list entry says that a host, and all hosts below it, was blocked or allowed from a given day on. An entry holds
until the next one for the same host. Each capture is joined with the entries of its own host and of the hosts above
it that were active on its day; the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity(entries: DataFrame) -> DataFrame:
    """(host, verdict, since, until): the interval in which each of ``entries`` (host, verdict, listed_on) holds.

    ``until`` is the first day on which it no longer holds, or NULL. Of several entries for one host and day a block
    wins. Entries without a host, a verdict or a day are ignored.
    """
    days = entries.select(F.lower(F.trim("host")).alias("host"), "verdict", F.col("listed_on").cast("date").alias("since"))
    days = days.dropna().groupBy("host", "since").agg(F.max(F.col("verdict") == "block").alias("blocked"))
    following = F.lead("since").over(Window.partitionBy("host").orderBy("since"))
    return days.select("host", F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"), "since",
                       following.alias("until"))


def with_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures`` (url, fetched_on and others) with the verdict of the lists on its day.

    ``listed_host`` is the entry's host and ``verdict`` is ``block``, ``allow``, or ``none`` where no entry applies (also
    for a NULL or malformed url, or without a day). Hosts and days are judged once each, however many captures share
    them, so a popular host is no hot key. Earlier columns of these names are replaced.
    """
    captures = captures.drop("listed_host", "verdict", "capture_host", "capture_day").withColumns({
        "capture_host": F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit(""))),
        "capture_day": F.col("fetched_on").cast("date")})
    visits = captures.select("capture_host", "capture_day").dropna().distinct()
    labels = F.split("capture_host", r"\.")
    above = visits.select("*", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))).alias("depth", "host"))
    active = (F.col("capture_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("capture_day") < F.col("until")))
    judged = above.join(validity(entries), "host").where(active).groupBy("capture_host", "capture_day").agg(
        F.min_by(F.struct(F.col("host").alias("listed_host"), "verdict"), "depth").alias("entry"))
    found = captures.join(judged, ["capture_host", "capture_day"], "left")
    return found.select(*captures.drop("capture_host", "capture_day").columns, F.col("entry.listed_host").alias("listed_host"),
                        F.coalesce("entry.verdict", F.lit("none")).alias("verdict"))
