"""Allow and block rules for URLs, matched by joins on hashes and with built-in functions only.

Each URL is expanded into the *expressions* that a rule could be: a suffix of its host followed by a
prefix of its path. Expressions meet rules in an equi-join on the first bytes of their SHA-256
digests, the full digests confirm each hit, and the longest confirmed rule decides. So the cost per
URL does not depend on the number of rules, and the rules may be a table of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.llm.frames import materialise_lookup_table, sha256
from areapulse.operators.joins import join_group_summary

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to rows that have a ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z in lower
    case, and the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has
    no ``://``. ``rules`` have an ``action`` (allow or block), a ``host`` and a ``path``. A rule fits
    its host and all subdomains if the path starts with its own. The longest rule wins; on a tie
    block wins, and then the longer host. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``.

    Every row stays, also a repeated one. Columns that have the four names are replaced. A rule
    without a host is ignored, a null rule path fits every path, and an unknown action is an error.
    """
    rules = materialise_lookup_table(_hash_rules(rules, prefix_bytes))
    depths, lengths = rules.agg(
        F.collect_set("depth"), F.collect_set("path_length")
    ).first()
    url = F.coalesce(F.col("url"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    pages = pages.withColumns({"host": host, "path": path})

    expressions = _hash_url_expressions(pages.select("host", "path"), depths, lengths)
    hits = expressions.join(
        rules, F.substring("digest", 1, prefix_bytes) == F.col("short_hash")
    )
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("precedence"))
    winners = (
        hits.groupBy("host", "path")
        .agg(F.max(confirmed).alias("winner"))
        .filter(F.col("winner").isNotNull())
    )
    winners = winners.select(
        "host", "path", "winner.rule", F.col("winner.action").alias("verdict")
    )

    decided = join_group_summary(
        pages.drop("rule", "verdict"), winners, ["host", "path"], "left"
    )
    return decided.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_depth(host: Column) -> Column:
    """The number of labels."""
    return F.size(F.split(host, r"\."))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """One row per different rule, with its hashes and its ``precedence`` as a struct that sorts."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    action = F.col("action")
    action = F.when(action.isin(ALLOW, BLOCK), action).otherwise(
        F.raise_error("a rule's action is allow or block")
    )
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule),
        action == BLOCK,
        F.length(host),
        rule.alias("rule"),
        action.alias("action"),
    )
    keys = (
        sha256(rule).alias("rule_digest"),
        _host_depth(host).alias("depth"),
        F.length(path).alias("path_length"),
    )
    distinct = (
        rules.filter(host != "")
        .groupBy(*keys)
        .agg(F.max(precedence).alias("precedence"))
    )
    return distinct.withColumn(
        "short_hash", F.substring("rule_digest", 1, prefix_bytes)
    )


def _hash_url_expressions(
    locations: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """The ``digest`` of each host suffix with each path prefix, at the depths and lengths that rules have."""
    host, path = F.col("host"), F.col("path")
    depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= _host_depth(host)
    )
    lengths = F.filter(
        F.lit(lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.array_join(F.slice(F.split(host, r"\."), -depth, depth), "."),
    )
    prefixes = F.transform(lengths, lambda length: F.left(path, length))
    expanded = locations.withColumn("suffix", F.explode(suffixes)).withColumn(
        "prefix", F.explode(prefixes)
    )
    return expanded.select(
        "host", "path", sha256(F.concat("suffix", "prefix")).alias("digest")
    )
