"""Rule-based filtering of pages by URL and URL alias, using only built-in Spark functions.

A blocked site often serves the same pages under other URLs. Redirects and canonical links group
these aliases into connected components, and a block on one member propagates to the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    startswith,
    struct,
    substr,
)

from feedmart.llm import urls
from feedmart.llm.components import components
from feedmart.llm.tasks import workspace
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"


def filter_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row with ``page_id``, ``url`` and ``html``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be any size. A rule matches
    URLs on its host or any subdomain by path prefix. The longest match takes precedence, and ties
    resolve to ``allow``. Rules with a null field or an unknown verdict are ignored.

    URLs are aliases if they differ only in scheme or fragment, or if a chain of canonical links,
    meta refresh tags and ``redirects`` (``source``, ``target``) connects them in either direction.
    A bare host redirects to its root. Chains may contain cycles and URLs that are not in ``pages``.

    A page that matches a rule gets that rule's verdict, so an explicit allow overrides any blocked
    alias. Other pages are blocked if a rule blocks one of their aliases, and ``blocked_alias`` is
    the first such alias in sort order. Allows do not propagate, since a page could then bypass a
    block by declaring an allowed alias.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``. A URL that
    is null or lacks ``://`` has an empty host and path, and is allowed. Null or empty HTML has no
    links, and there is no length limit. Every row gets a verdict, including duplicates and rows
    without an id.
    """
    url, html = col("url"), col("html")
    pages = materialize(
        pages.select(
            alias_columns(
                page_id="page_id",
                host=urls.extract_host(url),
                path=urls.extract_path(url),
                address=urls.normalise_url(url),
                targets=urls.extract_alias_targets(html),
            )
        )
    )
    with workspace(pages.sparkSession, "aliases") as scratch:
        aliases = components(_alias_edges(pages, redirects), scratch).toDF(
            "address", "component"
        )
        addresses = pages.select("address").union(aliases.select("address")).distinct()
        rule_matches = scratch.save(_apply_rules(addresses, rules))
        propagated_blocks = _propagate_blocks(aliases, rule_matches, scratch)
        verdicts = materialize(
            rule_matches.unionByName(propagated_blocks, allowMissingColumns=True)
        )
    verdict = coalesce("verdict", lit(ALLOW)).alias("verdict")
    page_verdicts = lookup_join(pages.drop("targets"), verdicts, "address", "left")
    return page_verdicts.select(
        "page_id", "host", "path", "rule", verdict, "blocked_alias"
    )


def _alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    host, path = col("host"), col("path")
    references = pages.withColumn("reference", explode("targets"))
    edges = references.select(
        "address", urls.resolve_reference(col("reference"), host, path).alias("target")
    )
    root = concat(host, lit("/"), substr("address", length(host) + 1))
    edges = edges.union(pages.filter(path == "").select("address", root))
    if redirects is None:
        return edges
    return edges.union(
        redirects.select(
            [urls.normalise_url(col(name)) for name in ("source", "target")]
        )
    )


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each address with a match."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        alias_columns(
            domain=urls.extract_host(_as_url("host")), start="path", verdict="verdict"
        )
    )
    url = _as_url("address")
    # The lookahead captures the full host and each of its parent domains.
    domains = regexp_extract_all(
        urls.extract_host(url), lit(r"(?s)(?<![^.])(?=(.+))"), 1
    )
    candidates = addresses.select(
        "address", *alias_columns(path=urls.extract_path(url), domain=explode(domains))
    )
    matches = lookup_join(candidates, rules, "domain").filter(
        startswith("path", "start")
    )
    rule = concat("domain", "start")
    best_rule = F.min(
        struct(alias_columns(brevity=-length(rule), verdict="verdict", rule=rule))
    )
    best_matches = matches.groupBy("address").agg(best_rule.alias("best"))
    return best_matches.select("address", "best.rule", "best.verdict")


def _propagate_blocks(
    aliases: DataFrame, rule_matches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return block verdicts for aliases that match no rule but share a blocked URL's component."""
    members = scratch.save(aliases.join(rule_matches, "address", "left"))
    blocked = members.filter(col("verdict") == BLOCK).groupBy("component", "verdict")
    blocked_components = blocked.agg(F.min("address").alias("blocked_alias"))
    unmatched = members.filter(col("rule").isNull()).select("address", "component")
    return lookup_join(unmatched, blocked_components, "component").drop("component")


def _as_url(address_col: str) -> Column:
    return concat(lit("://"), address_col)
