"""Column expressions for URL hosts and sort keys that tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST, _PORT, _PATH, _QUERY = 1, 2, 3, 4
_URL = (
    r"(?s)^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[0-9]*)?)?"
    r"([^?#]*)\??([^#]*)"
)


def extract_host(url: str = "url") -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no host."""
    return F.lower(_extract_url_part(url, _HOST))


def url_key(url: str = "url") -> Column:
    """Build a SURT-style key that sorts pages by site, such as ``com,example,blog)/a?x=1&y=2``.

    Reverses the host labels and sorts the query parameters. Drops the scheme, user info, a leading
    ``www``, ports 80 and 443, and the fragment. Whitespace becomes ``%20``, and a null URL has the
    key ``)/``.
    """
    port, path, query = (
        _extract_url_part(url, group) for group in (_PORT, _PATH, _QUERY)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat_ws(
        "",
        _reversed_host(url),
        F.when(~port.isin(":", ":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )
    return _escape_whitespace(key)


def domain_prefixes(url: str = "url") -> Column:
    """Return the key prefixes for a URL's host on default ports, other ports and subdomains."""
    host = _escape_whitespace(_reversed_host(url))
    return F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "):,"))


def _reversed_host(url: str) -> Column:
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\.", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def _escape_whitespace(key: Column) -> Column:
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: str, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col(url).cast("string"), F.lit("")), _URL, group
    )
