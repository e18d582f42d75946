"""URL allowlist and blocklist filtering that follows redirects and canonical links.

A blocked page often stays reachable under other URLs. URLs linked by redirects or canonical
links form connected components, and blocking one member propagates to the whole component.
Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    when,
)

from vicinal.llm.components import connected_components
from vicinal.llm.rows import or_empty
from vicinal.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from vicinal.plans.joins import lookup_join, salted_join
from vicinal.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small set of rules to the DataFrame that :func:`classify_urls` expects."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` per canonical link and meta refresh in ``pages (url, html)``."""
    refs = pages.select(
        "url", explode(extract_alias_targets(col("html"))).alias("reference")
    )
    return refs.select("url", resolve_url(col("reference"), col("url")).alias("target"))


def classify_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Classify each row of ``pages (page_id, url)`` using ``rules (verdict, host, path)``.

    ``aliases (url, target)`` holds redirects and canonical links, from a crawl log or from
    :func:`extract_aliases`. Their endpoints need not appear in ``pages``. All three inputs may be
    of any size. Returns ``(page_id, host, path, rule, verdict, alias_group, inherited_rule)``.

    The longest matching rule wins, and ties go to allow. A URL with no matching rule inherits the
    verdict of its aliases, where an explicit allow takes precedence over a block. If no alias
    matches a rule either, the URL is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed.
    Duplicate pages are preserved and get the same verdict. Redirect cycles are safe. Rules with
    no host or an unknown verdict are ignored, and a null rule path is treated as empty.
    """
    aliases = materialize(aliases.select(or_empty("url"), or_empty("target")))
    page_urls = pages.select("page_id", or_empty("url"))
    urls = page_urls.select("url").union(
        aliases.select(explode(array("url", "target")))
    )
    rule_matches = materialize(_match_longest_rules(urls.distinct(), rules))

    edges = aliases.select(normalize_url(col("url")), normalize_url(col("target")))
    group_verdicts = _resolve_group_verdicts(connected_components(edges), rule_matches)

    page_verdicts = salted_join(page_urls, rule_matches, "url", "page_id", "left")
    normalized = page_verdicts.withColumn("address", normalize_url(col("url")))
    return lookup_join(normalized, group_verdicts, "address", "page_id", "left").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", "decisive.verdict", lit(ALLOW)).alias("verdict"),
        "alias_group",
        when(isnull("rule"), col("decisive.rule")).alias("inherited_rule"),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` with the longest matching rule, omitting unmatched URLs.

    Each URL generates one join key per host suffix and per rule path length for that suffix.
    This avoids joining it against every rule of a host that has many.
    """
    valid = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "verdict",
        extract_host(concat(lit("://"), "host")).alias("suffix"),
        or_empty("path"),
    )
    lengths = valid.groupBy("suffix").agg(collect_set(length("path")).alias("lengths"))
    verdicts = valid.groupBy(concat("suffix", "path").alias("rule")).agg(
        F.min("verdict").alias("verdict")
    )

    host_labels = urls.select(
        "url", split(extract_host(col("url")), r"\.").alias("labels")
    )
    max_labels = valid.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = host_labels.selectExpr(
        "url",
        f"""explode(transform(sequence(1, least(size(labels), {max_labels})),
            n -> array_join(slice(labels, -n, n), '.'))) AS suffix""",
    )
    candidates = lookup_join(suffixes, lengths, "suffix", "url").withColumn(
        "n", explode("lengths")
    )
    prefix = left(extract_path(col("url")), "n")
    rule_keys = candidates.select("url", concat("suffix", prefix).alias("rule"))
    precedence = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    best = (
        lookup_join(rule_keys, verdicts, "rule", "url")
        .groupBy("url")
        .agg(F.max(precedence))
    )
    return best.toDF("url", "best").select("url", "best.rule", "best.verdict")


def _resolve_group_verdicts(
    components: DataFrame, rule_matches: DataFrame
) -> DataFrame:
    """Return each aliased address with its group and the group's verdict and rule, if any."""
    members = components.toDF("address", "alias_group")
    # "allow" sorts before "block", so min() selects the verdict that takes precedence.
    by_address = rule_matches.groupBy(normalize_url(col("url")).alias("address")).agg(
        F.min(struct("verdict", "rule")).alias("decisive")
    )
    by_group = members.join(by_address, "address").groupBy("alias_group")
    group_verdicts = materialize(by_group.agg(F.min("decisive").alias("decisive")))
    return materialize(
        lookup_join(members, group_verdicts, "alias_group", "address", "left")
    )
