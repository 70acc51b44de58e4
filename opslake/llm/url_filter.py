"""Allow or block pages by URL.

Each URL is expanded into lookup keys: its host and every parent domain, alone and combined with
each path prefix whose length matches some rule's path. The rules and blocked sites are compiled
into one Bloom cascade over all lookup keys in the corpus. Pages are then classified map-side, with
no join or shuffle, so a hot host causes no skew. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.bloom_cascade import MAX_BYTES, BloomCascade, CascadeTooLarge
from opslake.llm.rows import unique_column_name
from opslake.operators import joins

ALLOW, BLOCK = "allow", "block"

_SITE_KIND = "site"
# Matches the parts of a URL authority around the hostname: user info, a trailing dot and a port.
_HOST_STRIP_PATTERN = r"\A.*@|\.?:\d*\z|\.\z"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame,
    *,
    url_column: str = "url",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased,
    and the path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Duplicate rows get the same verdict.

    A rule has a ``host``, a ``path`` and a ``verdict`` (``allow`` or ``block``). It matches pages
    on that host or its subdomains whose path starts with the rule's path. The longest match wins,
    and ``block`` wins ties. A page with no matching rule has a null rule, and is blocked only if it
    is on a ``host`` in ``blocked_sites`` or one of its subdomains, ignoring user info, port and
    trailing dot. Entries are ignored if they have no host, an unknown verdict or a non-empty path
    without a leading slash. A null path is treated as empty.

    If the cascade would exceed ``max_bytes``, a join is used instead, with the same result.
    """
    entries = _build_rule_entries(rules, blocked_sites)
    max_labels, path_lengths = entries.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    candidates = _candidate_entries(max_labels or 1, sorted(path_lengths) or [0])

    url = F.coalesce(url_column, F.lit(""))
    parts = [F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)]
    pages = pages.withColumns({"host": _ascii_lower(parts[0]), "path": parts[1]})
    rule_keys = entries.select(
        _key(F.col("kind"), F.concat("host", "path")).alias("key")
    )
    universe = pages.select(F.explode(candidates["key"]).alias("key"))

    match_column = unique_column_name(pages, "best")
    try:
        cascade = BloomCascade.build(rule_keys, universe, max_bytes=max_bytes)
    except CascadeTooLarge:
        pages = _join_best_match(pages, candidates, rule_keys, match_column)
    else:
        matches = F.filter(
            candidates, lambda candidate: cascade.contains(candidate["key"])
        )
        pages = pages.withColumn(match_column, F.array_max(matches))

    kind = F.col(match_column)["kind"]
    return pages.withColumns(
        {
            "rule": F.when(kind != _SITE_KIND, F.col(match_column)["entry"]),
            "verdict": F.when(kind != ALLOW, BLOCK).otherwise(ALLOW),
        }
    ).drop(match_column)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(host, _HOST_STRIP_PATTERN, "")


def _key(kind: Column, entry: Column) -> Column:
    return F.concat_ws(" ", kind, entry)


def _build_rule_entries(rules: DataFrame, blocked_sites: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit("")).alias("path")
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(F.col("verdict").alias("kind"), host.alias("host"), path)
        .union(
            blocked_sites.select(F.lit(_SITE_KIND), _normalise_host(host), F.lit(""))
        )
        .filter(F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)"))
    )


def _candidate_entries(max_labels: int, path_lengths: list[int]) -> Column:
    """Return all entries that could match ``host`` and ``path``, as structs where the max wins."""
    prefix_lengths = F.filter(
        F.lit(path_lengths), lambda length: length <= F.length("path")
    )

    def domain_suffixes(host: Column) -> Column:
        labels = F.split(host, r"\.")
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    def build_candidate(kind: str, entry: Column, priority: Column) -> Column:
        return F.struct(
            priority.alias("priority"),
            F.lit(kind).alias("kind"),
            entry.alias("entry"),
            _key(F.lit(kind), entry).alias("key"),
        )

    def flat_map(values: Column, func: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(values, func))

    def candidates_for_domain(domain: Column) -> Column:
        def candidates_for_prefix(length: Column) -> Column:
            rule = F.concat(domain, F.left("path", length))
            return F.array(
                *(
                    build_candidate(kind, rule, F.length(rule))
                    for kind in (ALLOW, BLOCK)
                )
            )

        return flat_map(prefix_lengths, candidates_for_prefix)

    host = F.col("host")
    site_candidates = F.transform(
        domain_suffixes(_normalise_host(host)),
        lambda domain: build_candidate(_SITE_KIND, domain, F.lit(0)),
    )
    return F.concat(
        flat_map(domain_suffixes(host), candidates_for_domain), site_candidates
    )


def _join_best_match(
    pages: DataFrame, candidates: Column, rule_keys: DataFrame, match_column: str
) -> DataFrame:
    address = F.concat("host", "path")
    address_column = unique_column_name(pages, "address")
    candidate_df = pages.select("host", "path").distinct()
    candidate_df = candidate_df.select(
        address.alias(address_column), F.explode(candidates).alias("candidate")
    )
    matches = joins.semi_join(candidate_df, "candidate.key", rule_keys, "key")
    best_matches = matches.groupBy(address_column).agg(
        F.max("candidate").alias(match_column)
    )
    # The hash as a second join key forces a reshuffle of best_matches, so a skewed URL can be split.
    join_condition = (address == F.col(address_column)) & (
        F.xxhash64(address) == F.xxhash64(address_column)
    )
    return pages.join(best_matches, join_condition, "left").drop(address_column)
