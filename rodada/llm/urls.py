"""Allow and block rules for web addresses, carried over to their aliases.

A rule names a host and the start of a path. An address that no rule fits takes the
decision of the addresses it is equivalent to: those joined to it by redirects or
canonical links, directly or through others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodada.llm.components import connected_components

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolve(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to; null if it has none, as ``mailto:``."""
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    whole = F.when(path == "", path_of(url)).when(path.startswith("/"), path).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), path)
    )
    steps = F.split(F.regexp_replace(F.regexp_replace(whole, "^/", ""), r"((^|/)\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .otherwise(F.concat(
            F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), F.lit("/"), F.array_join(walked, "/"),
            F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1),
        ))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Equivalence edges ``url``, ``other`` that pages state or imply.

    Stated are canonical links and immediate redirects in ``html``, also relative ones. Implied is
    the canonical form of each address: no ``www.`` or ``m.`` in front, no page ending
    or closing slash, and neither query nor fragment.
    """
    url, html = F.col("url"), F.col("html")
    href = r"""\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
    tag = F.regexp_extract(html, r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    refresh = r"""(?is)<meta\b[^>]*http-equiv\s*=\s*["']?refresh\b[^>]*?url\s*=\s*["']?([^"'\s>]+)"""
    bare = F.concat(
        F.lit("http://"), F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
        F.regexp_replace(path_of(url), r"(\.html?|/)$", ""),
    )
    stated = F.array(F.regexp_extract(tag, "(?is)" + href, 1), F.regexp_extract(html, refresh, 1))
    others = F.concat(F.transform(stated, lambda target: resolve(target, url)), F.array(bare))
    return pages.where(url.contains("://")).select("url", F.explode(others).alias("other")).where(
        F.col("other").contains("://")
    )


def fit_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each ``host`` and ``path``, for those that have one: ``rule``, ``verdict``.

    Hosts are looked up by each of their endings at a dot, so a rule table of any size
    is joined by equality.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = addresses.select("host", "path").distinct().withColumn("_ending", F.explode(endings))
    given = rules.select(
        F.col("host").alias("_ending"), F.col("path").alias("_start"), F.col("verdict").alias("_verdict"),
        F.concat("host", "path").alias("_rule"),
    )
    # Of equal rules with both verdicts, allow comes first.
    best = F.max(F.struct(F.length("_rule"), F.col("_verdict") == "allow", "_rule", "_verdict"))
    return (
        asked.join(given, "_ending").where(F.col("path").startswith(F.col("_start")))
        .groupBy("host", "path").agg(best.alias("_best"))
        .select("host", "path", F.col("_best._rule").alias("rule"), F.col("_best._verdict").alias("verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``; ``links`` has
    ``url`` and ``other``, which lead to the same page. Where no rule fits, an address
    is allowed if any alias is allowed by a rule, else blocked if any alias is blocked,
    else allowed. A null address, or one without ``://``, has an empty host and path,
    no alias, and is allowed unless a rule fits. Repeated rows are all returned.
    """
    node = lambda url: F.xxhash64(host_of(url), path_of(url))
    place = lambda url: [host_of(url).alias("host"), path_of(url).alias("path")]
    ends = links.select(F.col("url"), F.col("other")).distinct()
    groups = connected_components(
        ends.select(node(F.col("url")).alias("a"), node(F.col("other")).alias("b"))
    )
    places = pages.select(*place(F.col("url"))).union(
        ends.select(F.explode(F.array("url", "other")).alias("url")).select(*place(F.col("url")))
    ).distinct()
    ruled = fit_rules(places, rules)
    decided = (
        ruled.select(F.xxhash64("host", "path").alias("node"), "verdict").join(groups, "node")
        .groupBy("component").agg(F.min("verdict").alias("_inherited"))  # "allow" < "block"
    )
    inherited = groups.join(decided, "component").select("node", "_inherited")
    return (
        pages.select("page_id", *place(F.col("url")))
        .join(ruled, ["host", "path"], "left")
        .withColumn("node", F.xxhash64("host", "path")).join(inherited, "node", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "_inherited", F.lit("allow")).alias("verdict"))
    )
