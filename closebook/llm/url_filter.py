"""Filter pages by URL, using a small set of site rules and a block list of any size.

Block list URLs are canonicalised and added to a blocked Bloom filter. Pages that do not match the
filter need no shuffle. Only candidate matches are hash joined against the block list, which removes
the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import evaluate_once
from closebook.llm.bloom import MAX_BYTES, split_by_bloom_filter
from closebook.llm.expressions import (
    bind,
    lower_ascii,
    prefix_scan,
    row_struct,
    text_or_empty,
)
from closebook.runtime import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_PARTS = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(?:=|$)"


class SiteRule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    Both inputs need a ``url`` column. The longest matching rule sets the verdict, with ties broken
    by rule order. If none matches, a page is blocked if its :func:`canonical_url` is on the block
    list. A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Null,
    empty and duplicate block list entries do not affect the result, nor does the Bloom filter size.
    """
    return _with_url_verdicts(
        pages, F.col("page_id"), block_list, rules, max_filter_bytes
    )


def drop_blocked(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`evaluate_urls` allows."""
    evaluated = _with_url_verdicts(pages, row_struct(), block_list, rules, MAX_BYTES)
    return evaluated.where(F.col("verdict") == "allow").select("row.*")


def canonical_url(url: Column) -> Column:
    """Canonicalise a URL so that equivalent URLs compare equal.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, dot
    segments and redundant slashes. Lowercases the host, decodes unnecessary percent-encoding and
    sorts the query parameters.
    """

    def canonicalise(trimmed: Column) -> Column:
        host, path, query = (
            F.regexp_extract(trimmed, _URL_PARTS, group) for group in (1, 2, 3)
        )
        params = F.filter(
            F.split(_normalise_percent_encoding(query), "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
        )
        canonical_host = F.regexp_replace(
            F.lower(host), r"^www\.|\.?(?::80|:443|:)?\z", ""
        )
        base_url = F.concat_ws(
            "/",
            canonical_host,
            _resolve_dot_segments(_normalise_percent_encoding(path)),
        )
        full_url = F.concat_ws("?", base_url, F.array_join(F.sort_array(params), "&"))
        return F.regexp_replace(full_url, r"^([^?]*)\?\z", "$1")

    return bind(F.btrim(url, F.lit(" \t\r\n")), canonicalise)


def _with_url_verdicts(
    pages: DataFrame,
    passthrough_col: Column,
    block_list: DataFrame,
    rules: Sequence[SiteRule],
    max_filter_bytes: int,
) -> DataFrame:
    url = text_or_empty("url")
    canonical = evaluate_once(canonical_url(url)).alias("canonical")
    blocked_urls = materialize(
        block_list.select(canonical).where(F.col("canonical") != "").distinct()
    )
    parsed = pages.select(
        passthrough_col,
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        canonical,
    )
    rule = F.col("rule")
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("listed"), "block").otherwise("allow")
    )
    return (
        _with_block_list_flag(parsed, blocked_urls, max_filter_bytes)
        .withColumn("rule", _longest_matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            *parsed.columns[:3],
            rule["name"].alias("rule"),
            verdict.alias("verdict"),
            "listed",
        )
    )


def _with_block_list_flag(
    df: DataFrame, blocked_urls: DataFrame, max_filter_bytes: int
) -> DataFrame:
    candidates, misses = split_by_bloom_filter(
        df, blocked_urls, "canonical", max_filter_bytes
    )
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = candidates.join(lookup, "canonical", "left")
    return joined.unionByName(misses, allowMissingColumns=True).fillna(
        {"listed": False}
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        if rule.verdict not in ("allow", "block") or not rule.host:
            raise ValueError(
                f"A rule needs a host and the verdict allow or block: {rule}"
            )
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=lambda rule: -len(rule.name))), no_rule
    )


def _normalise_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded letters, digits and ``._~-``, and uppercase all other escapes."""

    def normalise_escape(chunk: Column) -> Column:
        hex_code = F.substring(chunk, 2, 2)
        character = F.unhex(hex_code).cast("string")
        escape = F.concat(F.lit("%"), F.upper(hex_code))
        prefix = F.when(character.rlike(r"[\w.~-]"), character).otherwise(escape)
        is_escaped = chunk.rlike(r"^%\p{XDigit}{2}")
        return F.when(
            is_escaped, F.concat(prefix, F.substr(chunk, F.lit(4)))
        ).otherwise(chunk)

    return F.array_join(F.transform(F.split(component, "(?=%)"), normalise_escape), "")


def _resolve_dot_segments(path: Column) -> Column:
    """Return the non-empty path segments that remain after resolving ``.`` and ``..``."""

    def resolve(segments: Column) -> Column:
        def filter_segments(depths: Column, min_depths: Column) -> Column:
            return F.filter(
                segments,
                lambda segment, i: (segment != "..") & (depths[i] == min_depths[i]),
            )

        def resolve_by_depth(depths: Column) -> Column:
            suffix_min = F.reverse(prefix_scan(F.reverse(depths), F.least))
            return bind(
                suffix_min, lambda min_depths: filter_segments(depths, min_depths)
            )

        depth_deltas = F.transform(
            segments, lambda segment: F.when(segment == "..", -1).otherwise(1)
        )
        return bind(
            prefix_scan(depth_deltas, lambda acc, delta: acc + delta), resolve_by_depth
        )

    return bind(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", ".")), resolve
    )
