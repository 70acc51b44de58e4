"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalized and mapped to
the IDs of the sentence patterns they match. The ID sequence is then matched against ordered rules,
each of which consumes the IDs it matches. This prevents a three-clause BSD license from also
matching the two-clause rule, or its "All rights reserved" from being classified as proprietary.

Uses only row-level, built-in Spark functions, so no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm import license_rules
from opslake.llm.license_rules import LicenseRule
from opslake.operators.frames import with_computed_once

UNKNOWN, NONE = "unknown", "none"

# A single newline is not a sentence boundary, since notices are usually hard-wrapped.
_SENTENCE_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"
_ABBREVIATION_PATTERN = r"(?i)\b(v|ver)\.(?=\s)"


def scan_licenses(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sentences: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = license_rules.RULES,
) -> DataFrame:
    """Scan each full text and add ``sentence_ids``, ``licenses`` and ``category`` columns.

    Licenses are deduplicated and listed in rule order. The category is the most restrictive among
    them. If no rule matches, it is ``unknown`` when a sentence mentions a license and ``none``
    otherwise, including for null or empty text. Rows are scanned independently, so duplicates do
    not affect the result.
    """
    df = with_computed_once(
        docs, "sentence_ids", _identify_sentences(F.col(text_column), sentences)
    )
    matched_rules = F.when(
        F.size("sentence_ids") > 0, _match_rules(F.col("sentence_ids"), rules)
    )
    df = with_computed_once(df, "licenses", F.coalesce(matched_rules, F.array()))
    licenses = F.col("licenses")
    category = F.get(
        F.lit(list(license_rules.CATEGORIES)), F.array_max(licenses["category"])
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise(NONE)
    license_names = F.array_distinct(licenses["license"])
    return df.withColumns(
        {"licenses": license_names, "category": F.coalesce(category, fallback_category)}
    )


def _has_legal_keyword(lowered: Column) -> Column:
    return reduce(
        or_, (lowered.contains(keyword) for keyword in license_rules.LEGAL_KEYWORDS)
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and numbers with canonical spellings."""
    sentence = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    sentence = F.regexp_replace(sentence, r"[^\p{L}\d.]+", " ")
    for pattern, replacement in license_rules.SPELLING_REPLACEMENTS.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.regexp_replace(sentence, "  +", " ")


def _identify_sentences(text: Column, patterns: Mapping[str, str]) -> Column:
    def extract_legal_sentences(lowered: Column) -> Column:
        split = F.split(
            F.regexp_replace(lowered, _ABBREVIATION_PATTERN, "$1"),
            _SENTENCE_END_PATTERN,
        )
        return F.when(
            _has_legal_keyword(lowered), F.filter(split, _has_legal_keyword)
        ).otherwise(F.array())

    def match_patterns(sentence: Column) -> Column:
        matches = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"(?<!\S)(?:{pattern})(?!\S)")).alias(
                    "at"
                ),
                F.lit(name).alias("name"),
            )
            for name, pattern in patterns.items()
        ]
        names = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        mentions_license = sentence.rlike(license_rules.LICENSE_MENTION_PATTERN)
        return F.struct(names.alias("names"), mentions_license.alias("legal"))

    def get_ids_or_unknown(sentence: Column) -> Column:
        is_unknown = (F.size(sentence["names"]) == 0) & sentence["legal"]
        return F.when(is_unknown, F.array(F.lit(UNKNOWN))).otherwise(sentence["names"])

    sentences = F.flatten(F.transform(F.array(F.lower(text)), extract_legal_sentences))
    sentence_matches = F.transform(
        F.transform(sentences, _normalise_sentence), match_patterns
    )
    return F.flatten(F.transform(sentence_matches, get_ids_or_unknown))


def _sequence_pattern(rule: LicenseRule) -> str:
    """Convert a rule to a regex over sentence IDs serialized as ``<id1><id2>...``."""
    groups = (
        "(?:<(?:{})>){}".format(
            "|".join(map(re.escape, token.rstrip("?").split("|"))),
            "?" * token.endswith("?"),
        )
        for token in rule.sentences.split()
    )
    return "".join(groups)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(license_rules.CATEGORIES.index(rule.category)).alias("category"),
                F.lit(_sequence_pattern(rule)).alias("pattern"),
            )
            for rule in rules
        )
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("rest"), matched.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], F.lit(" "))
        updated = make_state(remaining, F.array_append(acc["found"], rule))
        return F.when(F.regexp_like(acc["rest"], rule["pattern"]), updated).otherwise(
            acc
        )

    sequence = F.concat(
        F.lit("<"),
        F.array_join(F.array_remove(sentence_ids, UNKNOWN), "><"),
        F.lit(">"),
    )
    return F.aggregate(
        rule_array, make_state(sequence, F.slice(rule_array, 1, 0)), apply_rule
    )["found"]
