"""Taking addresses apart and giving them one spelling, with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankcast.llm.expressions import ascii_lower, bind_once, null_to_empty

# Query parameters that tell where a visitor came from and never change the page.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case.

    It is empty if the address is null or has no ``://``.
    """
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or where there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def canonical_url(url: Column | str) -> Column:
    """One spelling for the addresses of one resource; null unless there are a scheme and a host.

    Scheme and host are put in lower case. User, default port, fragment and tracking parameters go,
    an empty path becomes ``/``, escapes are normalised, and parameters are sorted by name.
    """
    pattern = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), pattern, n) for n in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    whole = F.concat(
        origin,
        F.coalesce(F.nullif(_normalize_percent_encoding(path), F.lit("")), F.lit("/")),
    )
    parameters = F.nullif(
        _sort_query_parameters(_normalize_percent_encoding(query)), F.lit("")
    )
    return F.when(host != "", F.concat_ws("?", whole, parameters))


def _sort_query_parameters(query: Column) -> Column:
    """Parameters of one name keep their order, which may carry meaning."""
    kept = F.filter(
        F.split(query, "&"), lambda part: ~part.rlike(f"^$|{TRACKING_PARAMETERS}")
    )
    keyed = F.transform(
        kept,
        lambda part, at: F.struct(
            F.substring_index(part, "=", 1), at, part.alias("text")
        ),
    )
    return F.array_join(F.sort_array(keyed)["text"], "&")


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode escaped letters, digits and ``-._~``, and write other escapes in upper case."""

    def normalised(part: Column) -> Column:
        character = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        escape = bind_once(
            character,
            lambda c: F.when(c.rlike(r"[\w.~-]"), c).otherwise(
                F.upper(F.substring(part, 1, 3))
            ),
        )
        rewritten = F.concat(escape, F.substr(part, F.lit(4)))
        return F.when(part.rlike(r"^%\p{XDigit}{2}"), rewritten).otherwise(part)

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalised), "")
