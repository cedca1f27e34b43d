"""Column expressions for parsing URLs."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common second-level labels under country-code TLDs, as in co.uk or com.br.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no host component."""
    return _extract_url_part(url, 2)


def suffix_of(host: Column, further_suffixes: Collection[str] = ()) -> Column:
    """Return the public suffix: the last label, or the last two if they resemble co.uk or are in ``further_suffixes``."""
    return _extract_trailing_labels(host, 1, further_suffixes)


def domain_of(host: Column, further_suffixes: Collection[str] = ()) -> Column:
    """Return the registered domain: the public suffix plus the preceding label."""
    return _extract_trailing_labels(host, 2, further_suffixes)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group_index)


def _extract_trailing_labels(
    host: Column, num_labels: int, further_suffixes: Collection[str]
) -> Column:
    """Return a host's trailing labels, ignoring userinfo, port and a trailing dot. IP addresses are returned whole."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )
    last_two_labels = F.substring_index(hostname, ".", -2)
    has_two_label_suffix = last_two_labels.rlike(
        rf"\A({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    ) | last_two_labels.isin(*further_suffixes)
    return (
        F.when(hostname.rlike(r"\A([0-9.]++\z|\[)"), hostname)
        .when(has_two_label_suffix, F.substring_index(hostname, ".", -num_labels - 1))
        .otherwise(F.substring_index(hostname, ".", -num_labels))
    )
