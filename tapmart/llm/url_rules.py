"""Allow or block URLs using a rule table of any size.

Each rule is indexed by its rarest literal token, the one that appears in the fewest URLs. An equi-join on
a URL's tokens then selects a small set of candidate rules, and only their regular expressions are evaluated.
A token is a lowercased run of ASCII letters and digits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.functions.columns import zero_if_null, sql_name
from tapmart.llm.expressions import empty_if_null
from tapmart.operators.sizing import materialize_lookup

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9]"
_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# Catch-all token added to every URL, so that rules with no complete token are still evaluated.
_ANY_TOKEN = ""


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path, and query including ``?``. All are empty if ``://`` is missing."""
    host, path, query = (
        F.regexp_extract(empty_if_null(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``host``, ``path`` and ``verdict``, dropping those with no host or verdict.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path.
    A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = empty_if_null("path")
    regex = F.concat(
        F.lit(r"^(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    wildcard_pattern = F.concat(host, path, F.when(path != "", "*").otherwise(""))
    return _compile_rules(
        rules.where(host != ""), "site", F.concat(host, path), regex, wildcard_pattern
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with ``pattern`` and ``verdict``, dropping those missing either.

    A pattern matches case-insensitively anywhere in the host, path and query, and ``*`` matches any sequence of
    characters. Matches respect token boundaries: ``bet`` does not match ``alphabet``, but ``*bet`` does.
    A pattern whose tokens are all adjacent to a ``*`` must be evaluated against every URL. Matching time is
    linear in the URL length, regardless of the number of wildcards.
    """
    pattern = F.col("pattern")
    boundary = f"(?!(?<={_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN})"
    literals = F.transform(F.split(F.btrim(pattern, F.lit("*")), r"\*+"), _escape_regex)
    start, end = (
        F.when(has_wildcard, "").otherwise(boundary)
        for has_wildcard in (pattern.startswith("*"), pattern.endswith("*"))
    )
    # Atomic groups prevent backtracking. No match is lost, as a literal's first match leaves the longest remainder.
    regex = F.concat(
        F.lit("(?is)^(?>.*?"), start, F.array_join(literals, ")(?>.*?"), end, F.lit(")")
    )
    return _compile_rules(
        rules.where(pattern != ""), "pattern", pattern, regex, pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, and the matching ``rule``, ``rule_kind`` and ``verdict``.

    ``rules`` is any union of compiled rules. Precedence is site rules over patterns, then the longest rule,
    then ``block`` over ``allow``. If no rule matches, e.g. for a null URL, ``rule`` is null and the verdict is
    ``default``. Input columns with the same names as the added columns are replaced.
    """
    host, path, query = split_url("url")
    address = F.concat(host, path, query)
    matches = find_candidate_rules(pages, rules).where(
        F.regexp_like("address", F.col("regex"))
    )
    top_rule = F.max(
        F.struct(
            F.col("rule_kind") == "site",
            F.length("rule"),
            "verdict",
            "rule",
            "rule_kind",
        )
    )
    top_rules = matches.groupBy("address").agg(
        *[top_rule[name].alias(name) for name in ("rule", "rule_kind", "verdict")]
    )
    top_rules = materialize_lookup(top_rules)

    verdict = F.coalesce(top_rules["verdict"], F.lit(default))
    new_cols = {
        "host": host,
        "path": path,
        "rule": top_rules["rule"],
        "rule_kind": top_rules["rule_kind"],
        "verdict": verdict,
    }
    passthrough_cols = [
        pages[sql_name(name)] for name in pages.columns if name.lower() not in new_cols
    ]
    joined = pages.join(top_rules, address == top_rules["address"], "left")
    return joined.select(
        *passthrough_cols, *[column.alias(name) for name, column in new_cols.items()]
    )


def find_candidate_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each page's ``address`` (host, path and query) to the rules indexed by one of its tokens."""
    addresses = pages.select(F.concat(*split_url("url")).alias("address")).where(
        F.col("address") != ""
    )
    tokens = F.array_append(
        _extract_tokens(F.col("address"), f"{_TOKEN_CHAR_PATTERN}+"), _ANY_TOKEN
    )
    url_tokens = addresses.withColumn("token", F.explode(tokens))
    return url_tokens.join(
        materialize_lookup(_index_by_rarest_token(rules, url_tokens)), "token"
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    # Aggregate before joining to avoid skew, as some tokens appear in nearly every URL.
    counts = materialize_lookup(
        url_tokens.groupBy("token")
        .count()
        .join(rule_tokens.select("token").distinct(), "token")
    )
    rarest_token = F.min(F.struct(zero_if_null("count"), -F.length("token"), "token"))[
        "token"
    ]
    per_rule = rule_tokens.join(counts, "token", "left").groupBy(
        "rule", "rule_kind", "verdict", "regex"
    )
    return per_rule.agg(F.coalesce(rarest_token, F.lit(_ANY_TOKEN)).alias("token"))


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, wildcard_pattern: Column
) -> DataFrame:
    """Convert rules to the common compiled schema; ``tokens`` lists the tokens every matching URL must contain."""
    tokens = _extract_tokens(
        wildcard_pattern, rf"(?<!{_TOKEN_CHAR_PATTERN}|\*){_TOKEN_CHAR_PATTERN}++(?!\*)"
    ).alias("tokens")
    valid_rules = rules.where(F.col("verdict").isNotNull())
    return valid_rules.select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        tokens,
    )


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def _escape_regex(text: Column) -> Column:
    """Escape the text so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
