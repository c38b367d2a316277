"""Filter pages with URL allow and block rules, propagating blocks to URL aliases.

Redirects and canonical links make URLs aliases of each other. A block on one URL propagates to its
whole connected component, but an explicit allow takes precedence: an allowed URL is never blocked
and blocks never propagate through it, so a blocked page can't harm that site by pointing to it.
"""

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import map_records
from electorate.llm.components import connected_components
from electorate.llm.tables import salted_lookup_join
from electorate.llm.text import let, lower_ascii, sanitize_text
from electorate.session import materialize

ALLOW = "allow"
BLOCK = "block"

# Captures the host, path and query string.
_URL = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAMS = r"^(utm_\w+|fbclid|gclid)=|^$"
# Comments and scripts are matched only to skip any tags inside them.
_HEAD_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains that match the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame, rules: Sequence[UrlRule], redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, blocked_by`` for each ``page_id, url, html`` row.

    The longest matching rule applies; ties go to an allow rule, then to the longer host. A page
    with no matching rule is blocked if it is an alias of a blocked URL. That URL is reported in
    ``blocked_by`` and need not appear in ``pages``. Aliases come from canonical links, meta refresh
    tags, and the ``url, location`` rows of ``redirects_df``.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML has
    no links, and HTML is never truncated. Duplicate rows and rows with null ids are preserved.
    Redirects with a null endpoint are ignored, as are other columns. Empty input returns no rows.
    """
    page_tags_df = materialize(_with_alias_tags(pages))
    links_df = map_records(
        page_tags_df.filter("size(tags) > 0").select("url", "tags"),
        _links,
        "url STRING, location STRING",
    )
    if redirects_df is not None:
        links_df = links_df.unionByName(redirects_df.select("url", "location"))
    endpoints_df = links_df.select(
        *(
            _evaluate_url(sanitize_text(column), rules).alias(column)
            for column in links_df.columns
        )
    )
    edges_df = materialize(endpoints_df).filter(
        f"url.verdict IS DISTINCT FROM '{ALLOW}' AND location.verdict IS DISTINCT FROM '{ALLOW}'"
    )
    components_df = connected_components(
        edges_df.select("url.address", "location.address")
    )
    components_df = components_df.withColumnRenamed("node", "address")

    def with_component(df: DataFrame, spread_by: str) -> DataFrame:
        joined_df = salted_lookup_join(df, components_df, "address", spread_by)
        return joined_df.withColumn("component", F.coalesce("component", "address"))

    evaluated_df = page_tags_df.select(
        "page_id", F.inline(F.array(_evaluate_url(F.col("url"), rules)))
    )
    all_urls_df = evaluated_df.drop("page_id").union(
        edges_df.select(F.inline(F.array("url", "location")))
    )
    blocked_df = with_component(all_urls_df.filter(F.col("verdict") == BLOCK), "url")
    block_causes_df = materialize(
        blocked_df.groupBy("component").agg(F.min("url").alias("cause"))
    )
    return salted_lookup_join(
        with_component(evaluated_df, "page_id"), block_causes_df, "component", "page_id"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, IF(cause IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict",
        "IF(rule IS NULL, cause, NULL) AS blocked_by",
    )


def _evaluate_url(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a URL's parts, graph node ``address``, and matching ``rule`` and ``verdict``, if any."""
    for rule in rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{rule} needs allow or block, a host, and a path from the root"
            )
    rule_keys = {rule.host.lower() + rule.path for rule in rules}
    allow_keys = {
        rule.host.lower() + rule.path for rule in rules if rule.verdict == ALLOW
    }
    path_lengths = sorted({len(rule.path) for rule in rules} or {0})

    def apply_rules(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        # Look up the few candidate keys in a hash set, which scales to any number of rules.
        max_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
        candidate_keys = F.array(
            *(
                F.concat(
                    F.substring_index(host, ".", -num_labels),
                    F.substring(path, 1, length),
                )
                for num_labels in range(1, max_labels + 1)
                for length in path_lengths
            )
        )
        ranked_matches = F.transform(
            F.filter(candidate_keys, lambda key: key.isin(sorted(rule_keys))),
            lambda key, index: F.struct(
                F.length(key).alias("length"),
                key.isin(sorted(allow_keys)).alias("allows"),
                index.alias("place"),
                key.alias("name"),
            ),
        )
        best_match = F.array_max(ranked_matches)
        verdict = F.when(best_match["allows"], ALLOW).when(~best_match["allows"], BLOCK)
        fields = {
            "url": url,
            "host": host,
            "path": path,
            "address": _normalize_url(parts),
        }
        fields |= {"rule": best_match["name"], "verdict": verdict}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    host, path, query = (F.regexp_extract(url, _URL, group) for group in (1, 2, 3))
    parts = F.struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )
    return let(parts, apply_rules)


def _normalize_url(parts: Column) -> Column:
    """Build a normalized URL without the scheme, default port, tracking parameters or fragment."""
    host = F.regexp_replace(parts["host"], ":(80|443)$", "")
    path = F.when(parts["path"] == "", "/").otherwise(parts["path"])
    content_params = F.filter(
        F.split(parts["query"], "&"), lambda param: ~param.rlike(_TRACKING_PARAMS)
    )
    return F.when(
        parts["host"] != "",
        F.concat(host, path, F.lit("?"), F.array_join(content_params, "&")),
    )


def _with_alias_tags(pages: DataFrame) -> DataFrame:
    """Extract the tags that may define a URL alias. This is the only pass over the HTML."""
    tags = F.filter(
        F.regexp_extract_all(sanitize_text("html"), F.lit(_HEAD_TAGS), 1),
        lambda tag: tag.rlike("(?i)^base|canonical|refresh"),
    )
    return pages.select(
        "page_id", sanitize_text("url").alias("url"), tags.alias("tags")
    )


def _links(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each page's URL with the absolute target of each alias tag, or None if malformed."""
    for url, tags in pages:
        base_url = url
        for tag in tags:
            tag_name = tag[:4].lower()
            attributes = {
                key.lower(): html.unescape("".join(value))
                for key, *value in reversed(_ATTRIBUTE.findall(tag))
            }
            if tag_name == "base":
                base_url = _resolve_url(url, attributes.get("href", "")) or url
            elif (
                tag_name == "link"
                and "canonical" in attributes.get("rel", "").lower().split()
            ):
                yield url, _resolve_url(base_url, attributes.get("href", ""))
            elif attributes.get("http-equiv", "").lower() == "refresh":
                refresh_match = _REFRESH.match(attributes.get("content", ""))
                yield url, refresh_match and _resolve_url(base_url, refresh_match[1])


def _resolve_url(base_url: str, target: str) -> str | None:
    try:
        return urljoin(base_url, target.strip()) if target.strip() else None
    except ValueError:
        return None
