"""Filter URLs using a small set of host/path rules and a block list of any size, backed by a blocked Bloom filter."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from stocktally.llm.sparse_join import MAX_FILTER_BYTES, bloom_filter_join
from stocktally.llm.steps import stored

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HREF_PATTERN = r"""(?i)\bhref\s*=\s*["']((?:/|[a-z]+://)[^"']*)"""

# Query parameters used only for referral tracking.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|ref)="


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` (lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, repeated and trailing slashes, tracking parameters and
    fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host = regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(_part(url, 2), r"/(?=/|\z)", "")
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(_part(url, 1) != "", concat_ws("?", concat(host, path), query))


def build_block_list(pages: DataFrame, host_keywords: Sequence[str]) -> DataFrame:
    """Build a block list from a crawl: the ``url`` and outgoing links of each page whose host contains a keyword.

    The list can therefore include uncrawled pages and pages on other hosts promoted by a link farm. Only absolute
    URLs and links starting with a slash are extracted. A null ``html`` yields no links.
    """
    url = col("url")
    base_url = regexp_extract(url, "^.*?://[^/?#]*", 0)
    links = regexp_extract_all(coalesce("html", lit("")), lit(_HREF_PATTERN))

    def to_absolute_url(link: Column) -> Column:
        return concat(
            when(link.startswith("//"), "http:")
            .when(link.startswith("/"), base_url)
            .otherwise(""),
            link,
        )

    flagged_pages = pages.filter(
        arrays_overlap(split(_extract_host(url), "[.-]"), lit(list(host_keywords)))
    )
    return flagged_pages.select(
        explode(array_prepend(transform(links, to_absolute_url), url)).alias("url")
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest matching rule determines the verdict, with ties going to the first rule. If no rule matches, a page
    is blocked when it is ``listed``, meaning its canonical URL matches that of a ``url`` in ``block_list``. Only
    pages that pass a Bloom filter of the list are shuffled into the join that removes false positives. A list too
    large for ``max_filter_bytes`` therefore increases the join size but does not change the result.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such block list entries are ignored.
    URLs are never truncated. Duplicate pages are preserved, ids may be null, and other columns are ignored.
    """
    url = col("url")
    blocked_urls = stored(
        block_list.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _part(url, 2).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined = bloom_filter_join(
        parsed, lookup, "canonical", "left", max_filter_bytes
    ).withColumn("fit", _longest_matching_rule(rules))
    return joined.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", when(col("listed"), "block").otherwise("allow")).alias(
            "verdict"
        ),
        col("listed").isNotNull().alias("listed"),
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
