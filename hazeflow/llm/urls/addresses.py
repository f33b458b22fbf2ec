"""URL parsing and allow/block rule matching."""

from collections import defaultdict
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common two-label public suffixes. For full coverage, pass ``parse_public_suffix_list`` output.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER_CASE = str.maketrans(_UPPER_CASE, _UPPER_CASE.lower())
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule for ``host`` and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and a ``/``, ``?`` or ``#``."""
    return lowercase_host(_extract_url_part(url, 1))


def lowercase_host(host: Column) -> Column:
    """Lowercase the ASCII letters in ``host``, leaving other characters unchanged."""
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def parse_public_suffix_list(text: str) -> list[str]:
    """Parse entries in Public Suffix List format, skipping comments and blank lines."""
    lines = (line.split() for line in text.splitlines())
    return [tokens[0] for tokens in lines if tokens and not tokens[0].startswith("//")]


def suffix_of(
    host: Column, long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the public suffix: the longest match in ``long_suffixes``, or else the last label.

    The wildcard ``*.name`` matches any label under ``name``. The exception ``!label.name`` excludes
    one label and always takes precedence.
    """
    return _extract_domain_suffix(host, long_suffixes, beyond_suffix=0)


def domain_of(
    host: Column, long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the registered domain: the public suffix plus one label (eTLD+1)."""
    return _extract_domain_suffix(host, long_suffixes, beyond_suffix=1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match as a struct of ``rule`` (host and path) and ``verdict``, or null.

    Block rules win ties. Rule hosts are lowercased in the same way as page hosts.
    """
    rules = [rule._replace(host=rule.host.translate(_TO_LOWER_CASE)) for rule in rules]
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("rule")
        best_match = best_match.when(
            is_match, F.struct(name, F.lit(rule.verdict).alias("verdict"))
        )
    return best_match


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_domain_suffix(
    host: Column, suffixes: Sequence[str], beyond_suffix: int
) -> Column:
    """Extract the public suffix plus ``beyond_suffix`` preceding labels.

    Entries are grouped by type and label count, with one set lookup per group, so the per-row cost
    does not grow with the size of the list.
    """
    suffix_groups = defaultdict(list)
    for entry in suffixes:
        name = entry.translate(_TO_LOWER_CASE).removeprefix("!").removeprefix("*.")
        is_exception = entry.startswith("!")
        num_labels = name.count(".") + 1
        suffix_groups[
            is_exception, num_labels - is_exception + entry.startswith("*."), num_labels
        ].append(name)

    result = _last_labels(host, 1 + beyond_suffix)
    for (_, num_suffix_labels, num_labels), names in sorted(suffix_groups.items()):
        is_match = _last_labels(host, num_labels).isin(names)
        result = F.when(
            is_match, _last_labels(host, num_suffix_labels + beyond_suffix)
        ).otherwise(result)
    return result


def _last_labels(host: Column, num_labels: int) -> Column:
    """Return the host's last labels without userinfo, port or trailing dot. IPs are kept whole."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^\[|^[\d.]+$")
    return F.when(is_ip, hostname).otherwise(
        F.substring_index(hostname, ".", -num_labels)
    )
