"""URL filter: allow and block rules over hosts and path prefixes.

A rule such as ``example.net/en/`` covers a host, its subdomains and every
path that starts with the rule's path. Each URL is reduced to the canonical
entries that could list it: host endings and path beginnings of the lengths
that the list holds. A blocked Bloom filter of the listed entries
drops nearly all of them inside the scan. The few left are joined exactly
with the list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.bloom import bloom_filter, may_hold

#: Blocks of the filter. 16,384 blocks take 128 KB; a longer list only raises the false positives, never the result.
FILTER_BLOCKS = 16_384
#: Rows that share their possible entries, or have none, are spread over so many groups for the exact join.
SPREAD = 64

URL_FILTER_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), '') AS raw_host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), hosts AS (
  SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
), rules(rule, rule_host, rule_path, verdict) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
), best AS (
  SELECT host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
  FROM (SELECT DISTINCT host, path FROM hosts) AS h
  JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY ALL
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM hosts LEFT JOIN best USING (host, path)
"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The part from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _constant(values: list[int]) -> Column:
    """An array literal; the optimizer folds the text away."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def candidate_entries(host: Column, path: Column, host_lengths: Column, path_lengths: Column) -> Column:
    """Every canonical entry that would cover the URL: whole-label host endings times path beginnings of the listed lengths."""
    size = F.length(host)
    ends = F.filter(host_lengths, lambda n: (n == size) | ((n < size) & (F.substr(host, (size - n).cast("int"), F.lit(1)) == ".")))
    suffixes = F.transform(ends, lambda n: F.substr(host, (size - n + 1).cast("int"), n.cast("int")))
    prefixes = F.transform(F.filter(path_lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n.cast("int")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict; the longest rule that covers a URL decides.

    ``rules`` has the columns rule (``host/path-prefix``) and verdict. Of
    equally long covering rules the first in text order decides, and so does
    the first verdict of a rule that is listed twice. URLs without a listed
    entry get the ``default`` verdict and a null rule; a null URL or one
    without ``://`` has an empty host and path. Columns of ``pages`` with one
    of the four names are replaced. Every row is kept, repeated rows too.
    """
    rules = rules.where(F.col("rule").contains("/")).groupBy(F.col("rule").alias("entry")).agg(F.min("verdict").alias("verdict"))
    # All fit in one small row whatever the list: the filter by its blocks, the lengths by the longest URL.
    slash = F.instr("entry", "/")
    found = rules.agg(*[F.sort_array(F.collect_set(n)) for n in (slash - 1, F.length("entry") - slash + 1)]).first()
    words, host_lengths, path_lengths = map(_constant, (bloom_filter(rules, blocks).first()[0], *found))

    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    listed = F.filter(
        candidate_entries(F.col("host"), F.col("path"), host_lengths, path_lengths),
        lambda e: may_hold(words, e, blocks),
    )
    hits = judged.withColumn("_hits", listed)
    hits = hits.withColumn("_hits", F.when(F.size("_hits") > 0, F.col("_hits")))
    # Pages share few combinations of possible entries, so each combination is looked up once.
    found = hits.where(F.col("_hits").isNotNull()).select("_hits").distinct().select("_hits", F.explode("_hits").alias("entry"))
    best = (
        found.join(rules, "entry")
        .groupBy("_hits")
        .agg(F.min(F.struct((-F.length("entry")).alias("order"), F.col("entry").alias("rule"), F.col("verdict"))).alias("_best"))
    )
    # One group of pages may hold most rows, so its rows are dealt out, and each deal has its own copy of the few answers.
    dealt = hits.withColumn("_deal", F.monotonically_increasing_id() % SPREAD)
    best = best.withColumn("_deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    result = dealt.join(best, ["_hits", "_deal"], "left")
    return result.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_hits", "_best", "_deal")
