"""Column expressions for parsing URLs and extracting a page's canonical and redirect targets."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)

# Also match comments, scripts and styles, so that tags inside them are skipped.
_HEAD_TAG = r"""(?isx) <(?:
    !--.*?(?:-->|\z) | script\b.*?(?:</script|\z) | style\b.*?(?:</style|\z)
    | ((?:link|meta)\s[^<>]*)> )"""
_CANONICAL = (
    r"""(?is)^link(?=.*\srel\s*=\s*(?:["'][^"']*?)?\bcanonical\b).*?\shref\s*=\s*(.*)"""
)
_REFRESH = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?(.*)"""
)
_LEADING_URL = r"""^["']?\s*([^\s"']*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if absent."""
    raw_host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalise_url(url: Column) -> Column:
    """Reduce a URL to the host, path and query that identify a resource; null if it has no host."""
    path_and_query = regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return concat(nullif(extract_host(url), lit("")), path_and_query)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved URL references from a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        value = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(regexp_extract(value, _LEADING_URL, 1), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(coalesce(html, lit("")), lit(_HEAD_TAG), 1)
    return array_remove(transform(array_remove(tags, ""), extract_target), "")


def resolve_reference(reference: Column, host: Column, path: Column) -> Column:
    """Resolve a URL reference against a page's host and path, returning a normalised URL.

    Returns null for fragment-only references and non-web references such as ``mailto:``.
    """
    base_dir = regexp_extract(
        concat(lit("/"), substring(path, 2, 2**30)), "(?s)^.*/", 0
    )
    base_url = concat(lit("://"), host)
    url = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), lit(None))
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(base_url, reference))
        .when(reference.startswith("?"), concat(base_url, path, reference))
        .otherwise(concat(base_url, base_dir, reference))
    )
    return transform(array(url), _remove_dot_segments)[0]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    query = regexp_extract(url, r"://[^?#]*(\?[^#]*)?", 1)
    return concat(nullif(extract_host(url), lit("")), path, query)
