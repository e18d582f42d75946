"""Column expressions for parsing URLs and extracting canonical links and redirects from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Comments and scripts are matched but not captured, so tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment; return null if no host."""
    host = nullif(regexp_replace(extract_host(url), ":(80|443)$", ""), lit(""))
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    return concat(host, path, when(query != "", "?").otherwise(""), query)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_pattern = r"""(?i)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
        target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), refresh_pattern, 1),
        )
        return replace(trim(target), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_HEAD_TAGS_PATTERN), 1), "")
    return F.filter(transform(tags, extract_target), lambda target: target != "")


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` to an absolute URL, relative to the ``base`` URL."""
    origin = concat(lit("https://"), extract_host(base))
    path = extract_path(base)
    merged_path = concat(regexp_extract(path, "^/(.*/)", 1), reference)
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, path, reference))
        .when(reference.startswith("#"), base)
        .otherwise(concat(origin, _remove_dot_segments(merged_path)))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(path, "/"), lit(""), apply_segment)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return regexp_replace(value, r"""^["']|["']$""", "")
