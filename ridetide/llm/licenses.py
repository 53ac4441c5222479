"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL.

Text is split into sentences. Those containing a legal keyword are normalised and mapped to known sentence
ids, and the id sequence is matched against ordered rules. Detection runs in a single pass, with no shuffle.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.corpus import spare_name
from ridetide.llm.license_rules import KEYWORDS, RULES, SENTENCES, LicenseRule

UNKNOWN = "?"

_SENTENCE_END = "\f"

# (pattern, replacement) pairs, applied in order to the full lower-cased text. Only words, spaces,
# newlines and sentence delimiters remain.
_NORMALISATION_RULES = (
    (r"\bv\. ?(?=\d)|(?<=gpl)v(?=\d)|\bv(?=\d)|(?<=\d)\.0\b", " "),
    (r"spdx-license-identifier:", f"{_SENTENCE_END}licensed under "),
    (
        r"""[.!?;:]["')\]]?(?!\S)|,(?=\s++either\s)|\n[^\p{L}\p{N}\n]*+\n""",
        _SENTENCE_END,
    ),
    (r"[^\p{L}\p{N} \n\f]++", " "),
)

# Rewrites for a single-line sentence that normalise wording differences with no effect on the licence.
_PARAPHRASE_RULES = (
    (
        r"\b(?:the|an?|licen[cs]e|version|international|unported|universal|only|or later)\b",
        "",
    ),
    (r"^ ++| ++$|(?<= ) ++", ""),
    (
        r"^(?:(?:\w+ ){1,6}?(?:is|are) )?(?:(?:licen[cs]ed|released|distributed|published|provided|(?:made )?available)"
        r" under|subject to) (?:terms of )?",
        "licensed under ",
    ),
    (r"^(?:copyright |c |\d{4} ).*(?=all rights reserved$)", ""),
    (
        r"^(neither name of|this software is provided by) .{1,200}? (?=may be used|as is and)",
        "$1 ",
    ),
)


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rewrite: F.regexp_replace(acc, *rewrite), rewrites, text)


def _split_sentences(text: Column) -> Column:
    return F.split(_apply_rewrites(text, _NORMALISATION_RULES), _SENTENCE_END)


def _canonicalise_sentence(sentence: Column) -> Column:
    return _apply_rewrites(
        F.replace(sentence, F.lit("\n"), F.lit(" ")), _PARAPHRASE_RULES
    )


def _build_sentence_lookup(sentences: Mapping[str, Sequence[str]]) -> Column:
    """Build a map from each normalised sentence variant to its sentence id."""
    sentence_ids, texts = zip(
        *(
            (sentence_id, variant)
            for sentence_id, variants in sentences.items()
            for variant in variants
        )
    )
    keys = F.transform(
        _split_sentences(F.lit(_SENTENCE_END.join(texts).lower())),
        _canonicalise_sentence,
    )
    return F.map_from_arrays(keys, F.split(F.lit(" ".join(sentence_ids)), " "))


def _identify_sentences(
    text: Column, lookup: Column, keywords: Sequence[str]
) -> Column:
    """Return space-separated sentence ids in text order. A newline may wrap a sentence or end it, so both are tried."""

    def has_keyword(segment: Column) -> Column:
        return reduce(operator.or_, map(segment.contains, keywords))

    def get_sentence_id(sentence: Column) -> Column:
        line_ids = F.array_join(
            F.transform(
                F.split(sentence, "\n"),
                lambda line: lookup[_canonicalise_sentence(line)],
            ),
            " ",
        )
        return F.when(
            has_keyword(sentence),
            F.coalesce(lookup[_canonicalise_sentence(sentence)], line_ids),
        ).otherwise("")

    raw_ids = F.transform(
        F.filter(_split_sentences(text), lambda sentence: sentence.rlike(r"\p{L}")),
        get_sentence_id,
    )
    sentence_ids = F.transform(
        raw_ids,
        lambda sentence_id: F.when(sentence_id == "", UNKNOWN).otherwise(sentence_id),
    )
    return F.when(has_keyword(text), F.array_join(sentence_ids, " ")).otherwise("")


def _build_rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    gap_pattern = f"(?: {re.escape(UNKNOWN)}){{0,{max_gap}}} "
    return f" {gap_pattern.join(map(re.escape, rule.sentences))} "


def with_licenses(
    docs: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    keywords: Sequence[str] = KEYWORDS,
    rules: Sequence[LicenseRule] = RULES,
    max_gap: int = 1,
) -> DataFrame:
    """Scan the full `text` of each row and add licence detection columns.

    A rule matches if its sentences occur in order, with at most `max_gap` unknown sentences between consecutive ones.
    `license` and `license_category` come from the first matching rule and are null if no rule matches.
    `licenses` lists all matches in rule order, and `license_sentences` lists the known sentence ids in text order.

    Null or empty text produces empty arrays. Rows are scanned independently, without deduplication. Other columns pass
    through, including nulls, unless an output column of the same name replaces them. Empty input produces empty output.
    """
    for sentence_id, variants in sentences.items():
        if not all(
            any(keyword in variant.lower() for keyword in keywords)
            for variant in variants
        ):
            raise ValueError(
                f"A wording of {sentence_id} has none of the keywords, and would never be found"
            )
    id_by_sentence = (
        docs.sparkSession.range(1).select(_build_sentence_lookup(sentences)).first()[0]
    )
    lookup = F.str_to_map(
        F.lit(",".join(map("=".join, id_by_sentence.items()))), F.lit(","), F.lit("=")
    )
    lowercase_col, ids_col, matches_col = map(
        spare_name, ("lowered", "sequence", "matched")
    )
    rule_matches = (
        F.when(
            F.col(ids_col).rlike(_build_rule_pattern(rule, max_gap)),
            F.lit([rule.license, rule.category]),
        )
        for rule in rules
    )
    temp_cols = {
        lowercase_col: F.lower(F.coalesce("text", F.lit(""))),
        ids_col: F.concat(
            F.lit(" "),
            _identify_sentences(F.col(lowercase_col), lookup, keywords),
            F.lit(" "),
        ),
        matches_col: F.array_compact(F.array(*rule_matches)),
    }
    # Wrap each column in explode(array(...)) so it is evaluated once, not inlined into every expression that uses it.
    scanned_df = reduce(
        lambda df, name: df.withColumn(name, F.explode(F.array(temp_cols[name]))),
        temp_cols,
        docs,
    )
    output_cols = {
        "license": F.get(matches_col, 0)[0],
        "license_category": F.get(matches_col, 0)[1],
        "licenses": F.array_distinct(F.transform(matches_col, lambda match: match[0])),
        "license_sentences": F.regexp_extract_all(
            ids_col, F.lit(rf"[^ {re.escape(UNKNOWN)}]+"), 0
        ),
    }
    return scanned_df.withColumns(output_cols).drop(*temp_cols)
