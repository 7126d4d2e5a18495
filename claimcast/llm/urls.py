"""Apply allow/block rules to URLs and propagate blocks to aliases, using only SQL functions.

Redirects and canonical links indicate that two URLs serve the same content. URLs in the same
connected component are aliases, and one blocked URL blocks the whole component. An explicit allow
rule takes precedence for the URLs it matches, which also protects a site from spam pages that
declare it as their canonical source.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
)

from claimcast.functions.columns import named
from claimcast.llm.components import connected_components
from claimcast.operators.lookups import join_lookup
from claimcast.sources.workspace import materialize, release

RULE_SCHEMA = "action string, host string, path string"
ALLOW, BLOCK = "allow", "block"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)&(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Also matches comments and scripts so that tags inside them are skipped.
_LINK_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ``""``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or ``""`` if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip scheme, default port, dot segments, tracking parameters and fragment; null if no host."""
    host = nullif(regexp_replace(extract_host(url), r"\.?(:80|:443)?\z", ""), lit(""))
    query = regexp_replace(
        concat(lit("&"), _extract_url_part(url, 3)), _TRACKING_PARAM_PATTERN, ""
    )
    query = nullif(btrim(query, lit("&")), lit(""))
    return concat(host, concat_ws("?", _remove_dot_segments(extract_path(url)), query))


def extract_url_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``source`` and ``target`` URLs.

    Relative targets are resolved against the page URL. Pages with a null URL or HTML are skipped.
    """
    tags = regexp_extract_all(named(html_column), lit(_LINK_META_TAG_PATTERN), 1)
    page_tags = pages.select(
        named(url_column).alias("source"), explode(tags).alias("tag")
    )
    refresh_url = regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    )
    reference = reference.when(
        _ascii_lower(_extract_attribute("http-equiv")) == "refresh", refresh_url
    )
    return (
        page_tags.filter("tag != '' AND source IS NOT NULL")
        .withColumn("reference", trim(replace(reference, lit("&amp;"), lit("&"))))
        .filter("reference != ''")
        .select("source", _resolve_url(col("source"), col("reference")).alias("target"))
    )


def evaluate_url_policy(
    df: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path`` columns. A rule matches URLs on
    its host or any subdomain by path prefix. The longest rule takes precedence, and ties resolve to
    allow. Rules with a null field or an unknown action are ignored. ``aliases`` has ``source`` and
    ``target`` URLs, from a crawler's redirect log or :func:`extract_url_aliases`; they need not
    appear in ``df``. Neither table has to fit in memory.

    A URL with no matching rule is allowed unless it is an alias of a blocked URL, in which case
    ``blocked_alias`` is the lexicographically smallest such URL. Null or malformed URLs have an
    empty host and path and are allowed. Duplicate rows are preserved, other columns are ignored,
    and URLs are never truncated. Empty input returns an empty result, and an empty rule set allows
    everything.
    """
    pages = df.select(named(id_column).alias("id"), named(url_column).alias("url"))
    aliases = materialize(aliases.select("source", "target"))
    alias_urls = aliases.select(explode(array("source", "target")))
    rule_matches = _apply_rules(pages.select("url").union(alias_urls).distinct(), rules)
    blocked = _find_blocked_addresses(rule_matches, aliases)
    release(aliases)

    url = col("url")
    pages = pages.withColumn("address", normalize_url(url))
    joined = join_lookup(pages, rule_matches, ["url"], row_id="id")
    joined = join_lookup(joined, blocked, ["address"], row_id="id", same_keys=pages)
    alias_verdict = when(isnull("cause"), ALLOW).otherwise(BLOCK)
    return joined.select(
        col("id").alias(id_column),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce("action", alias_verdict).alias("verdict"),
        when(isnull("rule"), col("cause")).alias("blocked_alias"),
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a materialized ``url``, ``rule`` and ``action`` for each URL that matches a rule.

    Each URL is expanded to its host suffixes, then to the path prefix lengths that each suffix has
    rules for. This needs only equi-joins, whose size is independent of the rule count per host.
    """
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    by_host_and_path = valid_rules.groupBy(
        _ascii_lower(col("host")).alias("host"), "path"
    )
    rules = materialize(by_host_and_path.agg(F.min("action").alias("action")).dropna())
    path_lengths = materialize(
        rules.groupBy("host").agg(collect_set(F.length("path")).alias("lengths"))
    )

    suffixes = "transform(split(host, '[.]'), (label, i) -> substring_index(host, '.', -1 - i))"
    host_candidates = urls.withColumn("host", extract_host(col("url")))
    host_candidates = materialize(
        host_candidates.select("url", explode(expr(suffixes)).alias("host"))
    )
    prefixes = transform(
        "lengths", lambda length: left(extract_path(col("url")), length)
    )
    path_candidates = join_lookup(
        host_candidates, path_lengths, ["host"], "inner", row_id="url"
    )
    path_candidates = path_candidates.select(
        "url", "host", explode(prefixes).alias("path")
    )
    matches = join_lookup(
        path_candidates, rules, ["host", "path"], "inner", row_id="url"
    )
    rule = concat("host", "path")
    best_rule = F.min(struct(-F.length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    best_matches = materialize(
        matches.groupBy("url").agg(best_rule).select("url", "best.rule", "best.action")
    )
    release(rules, path_lengths, host_candidates)
    return best_matches


def _find_blocked_addresses(rule_matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return a materialized ``address`` and ``cause`` for every blocked URL and all its aliases."""
    endpoints = normalize_url(col("source")), normalize_url(col("target"))
    components = connected_components(aliases, *endpoints)
    directly_blocked = rule_matches.filter(col("action") == BLOCK).withColumn(
        "vertex", normalize_url(col("url"))
    )
    causes = materialize(
        join_lookup(directly_blocked, components, ["vertex"], row_id="url")
        .groupBy(coalesce("component", "vertex").alias("component"))
        .agg(F.min("url").alias("cause"))
    )
    members = join_lookup(components, causes, ["component"], "inner", row_id="vertex")
    blocked = materialize(
        causes.union(members.select("vertex", "cause")).toDF("address", "cause")
    )
    release(components, causes)
    return blocked


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_attribute(name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S+)"""
    return regexp_extract("tag", pattern, 1)


def _resolve_url(base: Column, reference: Column) -> Column:
    origin = concat(lit("https://"), extract_host(base))
    base_dir = regexp_replace(extract_path(base), r"/[^/]*\z", "")
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .when(reference.startswith("#"), base)
        .otherwise(concat(origin, base_dir, lit("/"), reference))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"(?<=/)[^/]*/\z", "")
        appended = when(segment.isin(".", "./"), acc).otherwise(concat(acc, segment))
        return when(segment.isin("..", "../"), parent).otherwise(appended)

    return aggregate(split(substr(path, lit(2)), "(?<=/)"), lit("/"), apply_segment)
