"""Filter URLs by host and path rules, propagating verdicts to page aliases.

Redirects and canonical links identify URLs that refer to the same page. Within each connected
component, a block propagates to every alias without a matching rule, unless a rule allows one of
the aliases. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.runtime import workspace
from staylake.operators.components import connected_components
from staylake.operators.joins import broadcast_if_few, skew_join
from staylake.sources.scratch import checkpointed

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Also matches comments and scripts, with an empty capture group, so tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)
_CANONICAL_TARGET = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid)=|^$"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` per page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``host``, ``path`` and a
    ``verdict`` (allow or block). A rule matches URLs on its host or any subdomain by path prefix.
    The longest matching rule applies, and allow takes precedence in a tie.

    A page with no matching rule inherits its aliases' verdict: allowed if any alias is allowed,
    otherwise blocked if any is blocked, otherwise allowed. ``alias_rule`` holds the inherited rule.
    Aliases come from canonical links and meta refresh tags in the HTML and from ``redirects``
    (``url``, ``target``), and do not have to appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed.
    Null HTML has no links. Duplicate rows are preserved. Rules with a null field or an unknown
    verdict are ignored, as are all other columns. Empty input produces an empty result.
    """
    url = F.col("url")
    with workspace(pages.sparkSession, "url-filter") as scratch:
        targets = F.transform(
            extract_link_targets(F.col("html")), lambda target: resolve_url(url, target)
        )
        pages = scratch.store(pages.select("page_id", "url", targets.alias("targets")))
        links = pages.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(
                redirects.select("url", resolve_url(url, F.col("target")))
            )

        urls = pages.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        rule_matches = scratch.store(_match_longest_rules(urls, rules))
        edges = links.select(
            address(url).alias("one"), address(F.col("target")).alias("other")
        )
        aliases = connected_components(edges, "one", "other").toDF("address", "page")

        def with_page_key(df: DataFrame) -> DataFrame:
            df = skew_join(
                df.withColumn("address", address(url)), aliases, ["address"], "left"
            )
            return df.withColumn("page", F.coalesce("page", "address"))

        precedence = F.struct(
            (F.col("verdict") != ALLOW).alias("yields"), "rule", "verdict"
        )
        inherited_rules = (
            with_page_key(rule_matches)
            .groupBy("page")
            .agg(F.min(precedence).alias("inherited"))
        )
        enriched_pages = skew_join(
            with_page_key(pages.drop("targets")), inherited_rules, ["page"], "left"
        )
        verdicts = skew_join(enriched_pages, rule_matches, ["url"], "left").select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            "rule",
            F.coalesce("verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
            F.when(F.isnull("rule"), F.col("inherited.rule")).alias("alias_rule"),
        )
        return checkpointed(verdicts)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return F.translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize a URL, returning null if it has no host.

    Strips the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)\z", "")
    path = F.regexp_replace(extract_path(url), r"/\z", "")
    query = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    return F.concat(
        F.nullif(host, F.lit("")), path, F.lit("?"), F.array_join(query, "&")
    )


def extract_link_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        matches = [
            F.regexp_extract(tag, pattern, 1)
            for pattern in (_CANONICAL_TARGET, _REFRESH_TARGET)
        ]
        return F.replace(F.concat(*matches), F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(F.regexp_extract_all(html, F.lit(_HEAD_TAG)), extract_target), ""
    )


def resolve_url(base_url: Column, target: Column) -> Column:
    """Resolve a link target against ``base_url`` to get an absolute URL."""
    origin = F.regexp_extract(base_url, r"(?s)^.*?://[^/?#]*", 0)
    target_path = F.regexp_extract(target, r"^[^?#]*", 0)
    base_dir = F.regexp_replace(extract_path(base_url), r"/[^/]*+\z", "")
    path = (
        F.when(target_path == "", extract_path(base_url))
        .when(target_path.startswith("/"), target_path)
        .otherwise(F.concat(base_dir, F.lit("/"), target_path))
    )
    query_and_fragment = F.regexp_extract(target, r"(?s)[?#].*", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(F.substring_index(base_url, "//", 1), target),
        )
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group)


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` per distinct matched ``url``."""
    rules = rules.select(
        F.lower("host").alias("domain"), F.col("path").alias("start"), "verdict"
    )
    rules = rules.dropna().filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != "")
    )
    num_rules, max_depth = rules.agg(
        F.count("*"), F.max(F.size(F.split("domain", r"\.")))
    ).first()

    domains = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    ]
    url = F.col("url")
    urls = urls.select(
        "url", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    urls = urls.withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
    has_path_prefix = F.col("path").startswith(F.col("start"))
    matches = skew_join(
        urls, broadcast_if_few(rules, num_rules), ["domain"], condition=has_path_prefix
    )

    rule = F.concat("domain", "start").alias("rule")
    precedence = F.struct(F.length(rule), F.col("verdict") == ALLOW, rule, "verdict")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("best"))
    return best_matches.select("url", "best.rule", "best.verdict")
