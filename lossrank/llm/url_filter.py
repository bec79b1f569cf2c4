"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

A blocked page often has aliases: short links, mirrors, moved domains. Redirects and canonical links group URLs into
connected components, and a block on one URL propagates to every URL in its component that matches no rule.
An explicit allow always applies to the URLs it matches. It does not propagate, otherwise any page could bypass the
filter by declaring an allowed page as its canonical URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.functions.text import aliased_columns, quoted
from lossrank.llm.components import connected_components
from lossrank.llm.expressions import ascii_lower, let, url_host, url_path
from lossrank.llm.tables import Lookup
from lossrank.sources.tables import write_scratch_table

RULE_SCHEMA = "verdict string, host string, path string"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid")

_QUOTE = r"[\x22\x27]?"
_CANONICAL = (
    rf"link(?=[^<>]*\srel\s*=\s*{_QUOTE}canonical\b)[^<>]*?\shref\s*=\s*{_QUOTE}"
)
_REFRESH = (
    rf"meta(?=[^<>]*\shttp-equiv\s*=\s*{_QUOTE}refresh\b)[^<>]*?\burl\s*=\s*{_QUOTE}"
)
# Also match comments and scripts, with an empty capture group, so that tags inside them are skipped.
_TARGETS = rf"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:{_CANONICAL}|{_REFRESH})([^\x22\x27\s<>]+))"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` of each page.

    ``pages`` has ``url`` and ``html``. ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with ties
    going to allow. ``redirects`` has two URL columns, e.g. from a crawler log; canonical links and meta refresh
    redirects are extracted from the HTML. A page that matches no rule is blocked if it has a blocked alias (the
    first in sort order is reported) and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path, has no aliases, and is allowed. Null HTML has no
    links. Rules and redirects containing nulls are ignored. Duplicate rows and null ids are preserved, and empty
    input gives empty output. The HTML is scanned once, and only URLs are shuffled.
    """
    targets = f"transform(array_remove(regexp_extract_all(html, r'{_TARGETS}', 1), ''), _href -> {_resolve_url('_href')})"
    visits = write_scratch_table(
        pages.selectExpr(
            f"{quoted(id_column)} AS id",
            "url",
            f"{address('url')} AS address",
            f"{targets} AS targets",
        ),
        "visits",
    )
    links = visits.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.union(redirects)
    urls = visits.select("url").union(links.selectExpr("explode(array(url, target))"))
    rule_matches = Lookup.store(_match_best_rules(urls, rules), "ruled-urls")

    components = connected_components(
        links.selectExpr(address("url"), address("target"))
    )
    blocked = rule_matches.rows.filter("verdict = 'block'").selectExpr(
        "url", f"{address('url')} AS address"
    )
    blocked_groups = Lookup.store(
        _with_alias_group(blocked, components)
        .groupBy("group")
        .agg(*aliased_columns(blocked_alias="min(url)")),
        "blocked-groups",
    )
    return blocked_groups.attach(
        _with_alias_group(rule_matches.attach(visits, "url"), components), "group"
    ).selectExpr(
        f"id AS {quoted(id_column)}",
        f"{url_host('url')} AS host",
        f"{url_path('url')} AS path",
        "rule",
        "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def address(url: str) -> str:
    """Build SQL that strips a URL's scheme, default port, tracking parameters and fragment; null if it has no host."""
    query_params = f"split(regexp_extract({url}, '^[^?#]*[?]([^#]*)', 1), '&')"
    filtered_params = f"filter({query_params}, _part -> NOT _part RLIKE '^({'|'.join(TRACKING_PARAMETERS)})=')"
    host = f"regexp_replace({url_host(url)}, ':(80|443)$', '')"
    return let(
        f"concat(nullif(_site, ''), '/', substr({url_path(url)}, 2), '?', concat_ws('&', {filtered_params}))",
        _site=host,
    )


def _resolve_url(href: str) -> str:
    """Build SQL that resolves ``href`` to an absolute URL, using the ``url`` column as the base."""
    absolute_url = r"""CASE
        WHEN _link RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN _link
        WHEN startswith(_link, '//') THEN concat('https:', _link)
        WHEN startswith(_link, '/') THEN concat(_origin, _link)
        WHEN startswith(_link, '#') THEN url
        WHEN startswith(_link, '?') THEN concat(_origin, _path, _link)
        ELSE concat(_origin, '/', regexp_extract(_path, '^/(.*/)', 1), _link) END"""
    dot_segment = r"(?<=[^/])(?:/(?!\.\.?/)[^/?#]+/\.\.|/\.)(?=/)"
    return let(
        f"aggregate(split(_link, '[.]/'), {absolute_url}, (_url, _step) -> regexp_replace(_url, r'{dot_segment}', ''))",
        _link=f"replace({href}, '&amp;', '&')",
        _origin=f"concat('https://', {url_host('url')})",
        _path=url_path("url"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matching ``url``, joining on every host suffix."""
    host_rules = rules.selectExpr(
        f"{ascii_lower('host')} AS host", "path AS start", "verdict"
    ).dropna()
    suffixes = "transform(labels, (_label, _at) -> concat_ws('.', slice(labels, _at + 1, size(labels))))"
    url_parts = urls.selectExpr(
        "url",
        f"{url_path('url')} AS path",
        f"split({url_host('url')}, '[.]') AS labels",
    )
    return (
        Lookup.store(host_rules, "url-rules")
        .attach(
            url_parts.selectExpr("url", "path", f"explode({suffixes}) AS domain"),
            "domain",
            "startswith(path, start)",
        )
        .filter("verdict IS NOT NULL")
        .selectExpr("url", "concat(domain, start) AS rule", "verdict")
        .groupBy("url")
        .agg(
            *aliased_columns(
                best="max(struct(length(rule), verdict = 'allow', rule, verdict))"
            )
        )
        .select("url", "best.rule", "best.verdict")
    )


def _with_alias_group(df: DataFrame, components: Lookup) -> DataFrame:
    return components.attach(df, "address").selectExpr(
        "*", "coalesce(component, address) AS group"
    )
