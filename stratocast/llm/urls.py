"""URL filtering by host and path rules.

A rule names a host and a path prefix; it fits URLs of the host and all its
subdomains whose path starts with that prefix, and the longest fitting rule
decides.  Hosts are written with their labels reversed (``org.example.www.``),
so a host and its subdomains form one interval of the sort order.  URLs and
rules are merged in that order and swept once, with a stack of the rule hosts
whose interval is open: nested intervals close in the reverse order in which
they opened.

The sort order is cut into ranges by a fixed-size sample of the URLs, and a
rule goes to every range that its interval meets, so a busy host is spread
over many tasks.

Nulls: a null URL, or one without ``://``, has an empty host and path, fits no
rule and gets the default verdict.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host, path prefix and verdict of the rules that are applied unless others are given.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT = "allow"
ROWS_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 50
# However many URLs there are; tasks read their ranges as streams, so these may grow.
MOST_RANGES = 2_000
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)([^?#]*)", 0)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def reversed_host(host: Column) -> Column:
    """``org.example.www.`` for ``www.example.org``; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge URLs; within a range rows come in order of their host, a host's rules before its URLs."""
    span, stack = None, []
    for frame in frames:
        found = []
        columns = (frame[c].tolist() for c in ("span", "key", "is_url", "path", "verdict"))
        for part, key, is_url, path, verdict in zip(*columns):
            if part != span:
                span, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = verdict
                stack[-1][2].add(len(path))
                found.append(None)
                continue
            best = None
            for host, rules, lengths in stack:
                for length in lengths:
                    prefix = path[:length]
                    if len(prefix) == length and prefix in rules and (best is None or len(host) + length >= best[0]):
                        best = (len(host) + length, host, prefix, rules[prefix])
            found.append(best)
        names = [".".join(b[1].split(".")[-2::-1]) + b[2] if b else None for b in found]
        frame = frame.assign(rule=names, verdict=[b[3] if b else None for b in found])
        yield frame.loc[frame["is_url"], ["page_id", "host", "path", "rule", "verdict"]]


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of several rules of
    equal length for a URL that of the longer host decides; a rule given more
    than once counts with its first verdict in alphabetical order.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("key", reversed_host(F.col("host")))
    # Cuts of the sort order, from a sample of at most MOST_RANGES * SAMPLES_PER_RANGE URLs; the path and row hash divide busy hosts.
    place = F.concat_ws("\0", "key", F.substring("path", 1, 100), F.hex(F.xxhash64("page_id", "path")))
    parallel = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = min(MOST_RANGES, max(parallel, pages.count() // ROWS_PER_RANGE))
    sample = urls.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(spans * SAMPLES_PER_RANGE)
    sample = sorted(r[0] for r in sample.collect())
    cuts = sample[:: max(1, len(sample) // spans)][1:]

    span_of = F.pandas_udf(lambda places: places.map(lambda p: bisect_right(cuts, p)).astype("int32"), "int")
    met = F.udf(lambda key: list(range(bisect_left(cuts, key), bisect_right(cuts, key + LAST) + 1)), "array<int>")
    urls = urls.withColumns({"span": span_of(place), "is_url": F.lit(True), "verdict": F.lit(None).cast("string")})
    rule_rows = (
        rules.select(F.lower("host").alias("host"), "path", "verdict")
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
        .withColumns({"key": reversed_host(F.col("host")), "is_url": F.lit(False), "page_id": F.lit(None).cast("long")})
        .withColumn("span", F.explode(met("key")))
    )
    both = urls.unionByName(rule_rows).repartition("span").sortWithinPartitions("span", "key", "is_url")
    judged = both.mapInPandas(_sweep, "page_id long, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_urls(pages: DataFrame) -> DataFrame:
    """Judge the pages' URLs by ``RULES``."""
    return judge(pages, pages.sparkSession.createDataFrame(RULES, "host string, path string, verdict string"))
