"""URL handling according to RFC 3986, with no additional normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.functions.columns import ColumnOrName, bind_once, as_column

# Each component includes its delimiter, to distinguish an empty query ('?') from a missing one ('').
_ORIGIN_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?"
_URL_PARTS_PATTERN = _ORIGIN_PATTERN + r"([^?#]*)(\?[^#]*)?(#(?s).*)?"
_SCHEME, _AUTHORITY, _PATH, _QUERY, _FRAGMENT = range(1, 6)
_HTTP_HOST_PATTERN = r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/?#:]*)"


def _remove_dot_segments(path: Column) -> Column:
    """Remove dot segments (RFC 3986, section 5.2.4): '/a/b/../c/.' becomes '/a/c/'."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.array_append(acc, segment))
        )

    stripped = F.regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    terminated = F.regexp_replace(stripped, r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(terminated, F.lit("/[^/]*|[^/]+"), 0)
    normalized = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), ""
    )
    return F.when(path.rlike(r"(?:\A|/)\.\.?(?:/|\z)"), normalized).otherwise(path)


def _resolve_reference(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve a URI reference against `base` (RFC 3986, section 5.2.2)."""
    href_parts = {
        part: F.regexp_extract(href, _URL_PARTS_PATTERN, part)
        for part in range(_SCHEME, _FRAGMENT + 1)
    }
    base_parts = {
        part: F.regexp_extract(base, _URL_PARTS_PATTERN, part)
        for part in range(_SCHEME, _QUERY + 1)
    }
    has_scheme = href_parts[_SCHEME] != ""
    has_authority = href_parts[_AUTHORITY] != ""
    origin = (
        F.when(has_scheme, F.concat(href_parts[_SCHEME], href_parts[_AUTHORITY]))
        .when(has_authority, F.concat(base_parts[_SCHEME], href_parts[_AUTHORITY]))
        .otherwise(F.concat(base_parts[_SCHEME], base_parts[_AUTHORITY]))
    )
    is_bare_host = (base_parts[_AUTHORITY] != "") & (base_parts[_PATH] == "")
    directory = F.when(is_bare_host, "/").otherwise(
        F.regexp_extract(base_parts[_PATH], r"(?s)\A.*/", 0)
    )
    is_absolute = has_scheme | has_authority | href_parts[_PATH].startswith("/")
    merged_path = F.when(is_absolute, href_parts[_PATH]).otherwise(
        F.concat(directory, href_parts[_PATH])
    )
    with_href_path = F.concat(
        bind_once(_remove_dot_segments, merged_path), href_parts[_QUERY]
    )
    with_base_path = F.concat(
        base_parts[_PATH],
        F.when(href_parts[_QUERY] != "", href_parts[_QUERY]).otherwise(
            base_parts[_QUERY]
        ),
    )
    path_and_query = F.when(
        is_absolute | (href_parts[_PATH] != ""), with_href_path
    ).otherwise(with_base_path)
    return F.concat(origin, path_and_query, href_parts[_FRAGMENT])


def resolve_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve `href` against the page URL `base` to get an absolute URL."""
    href = as_column(href)
    # Fast path: most links are simple root-relative paths, which can skip the general case's many regex matches.
    is_simple_path = (
        href.startswith("/") & ~href.startswith("//") & ~href.contains("/.")
    )
    return F.when(
        is_simple_path, F.concat(F.regexp_extract(base, _ORIGIN_PATTERN, 0), href)
    ).otherwise(_resolve_reference(base, href))


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the fragment, including its '#', from `url`."""
    return F.substring_index(url, "#", 1)


def is_on_domain(url: ColumnOrName, domain: str) -> Column:
    """Check whether `url` is an HTTP or HTTPS URL on `domain` or one of its subdomains."""
    host = F.lower(F.regexp_extract(url, _HTTP_HOST_PATTERN, 1))
    return F.concat(F.lit("."), host).endswith(f".{domain.lower()}")
