"""Detect licenses named or quoted in documents using ordered signature rules.

A single-pass keyword prefilter selects the candidate signatures for each text, and only their
patterns are evaluated. Overlapping detections are then resolved by priority and containment. Each
row is processed independently, so the scan needs no shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.expressions import (
    bind,
    match_end_offsets,
    prefix_scan,
    text_or_empty,
)
from closebook.llm.license_rules import SIGNATURES, Priority, Signature

CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.7,
    Priority.EXACT: 0.9,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}

# A word is a run of ASCII letters, ASCII digits or non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULE_SCHEMA = """struct<
    rule: int, label: string, priority: int, pinned: boolean, confidence: double,
    keywords: array<array<string>>, pattern: string>"""


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, sorted ``labels`` and ``score`` per document.

    Each detection has zero-based ``start`` and exclusive ``end`` word offsets, plus the ``rule``
    index, ``label``, ``priority`` and ``pinned`` flag of its signature. Unless pinned, it is
    suppressed when a higher-priority detection overlaps it or an equal-priority one contains it;
    for identical spans, the earlier rule takes precedence. The score is the maximum detection
    confidence. Texts with no detections, including null texts, have no labels and a score of 0.
    """
    text = text_or_empty()

    def scan_words(words: Column) -> Column:
        detections = bind(
            _find_candidate_rules(words, signatures), partial(_detect_licenses, text)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    lowercase_words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
    detections_col = F.col("detections")
    return docs.select(
        "doc_id", F.inline(F.array(bind(lowercase_words, scan_words)))
    ).withColumns(
        {
            "labels": F.sort_array(
                F.array_distinct(F.array_compact(detections_col["label"]))
            ),
            "score": F.coalesce(F.array_max(detections_col["confidence"]), F.lit(0.0)),
        }
    )


def _find_candidate_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return rules whose keywords all occur in ``words``, using an index on the rarest keyword."""
    rules = [
        _signature_to_rule(rule_id, signature)
        for rule_id, signature in enumerate(signatures)
    ]
    rule_ids_by_keyword = defaultdict(list)
    for rule in rules:
        for keyword in rule["keywords"][0]:
            rule_ids_by_keyword[keyword].append(rule["rule"])
    keywords = sorted(
        {word for rule in rules for group in rule["keywords"] for word in group}
    )
    rule_table = _nested_literal(rules, f"array<{_RULE_SCHEMA}>")
    keyword_index = _nested_literal(rule_ids_by_keyword, "map<string, array<int>>")

    def select_rules(matched_keywords: Column) -> Column:
        rule_ids = F.flatten(
            F.array_compact(
                F.transform(matched_keywords, lambda word: keyword_index[word])
            )
        )
        return F.filter(
            F.transform(
                F.array_distinct(rule_ids), lambda rule_id: rule_table[rule_id]
            ),
            lambda rule: F.forall(
                rule["keywords"],
                lambda group: F.arrays_overlap(group, matched_keywords),
            ),
        )

    return bind(
        F.array_intersect(words, _nested_literal(keywords, "array<string>")),
        select_rules,
    )


def _signature_to_rule(rule_id: int, signature: Signature) -> dict:
    return signature._asdict() | {
        "rule": rule_id,
        "confidence": CONFIDENCE[signature.priority],
        "keywords": [group.split("|") for group in signature.keywords.lower().split()],
        "pattern": f"(?i)(?<![^ ])(?:{signature.pattern}) ",
    }


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from a single JSON string that Spark parses at planning time."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _detect_licenses(text: Column, rules: Column) -> Column:
    def apply_rules(normalised_text: Column) -> Column:
        detections = F.flatten(
            F.transform(rules, lambda rule: _match_rule(normalised_text, rule))
        )
        return bind(F.sort_array(detections), _resolve_overlaps)

    # Every word is followed by exactly one space, so the space count equals the word count.
    joined_words = F.concat_ws(
        " ", F.regexp_extract_all(text, F.lit(_WORD), 0), F.lit("")
    )
    return F.when(F.size(rules) > 0, bind(joined_words, apply_rules)).otherwise(
        F.array()
    )


def _match_rule(normalised_text: Column, rule: Column) -> Column:
    """Return a rule's detections as structs that sort by start, descending length, then rule."""

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def build_detection(match: Column, end: Column) -> Column:
        rule_fields = ("rule", "label", "priority", "pinned", "confidence")
        return F.struct(
            (end - count_words(match)).alias("start"),
            (-end).alias("longest_first"),
            end.alias("end"),
            *(rule[name].alias(name) for name in rule_fields),
        )

    def locate_matches(matches: Column) -> Column:
        end_offsets = match_end_offsets(
            normalised_text, rule["pattern"], matches, count_words
        )
        detections = F.zip_with(matches, end_offsets, build_detection)
        return F.when(F.size(matches) > 0, detections).otherwise(F.array())

    return bind(
        F.regexp_extract_all(normalised_text, rule["pattern"], 0), locate_matches
    )


def _resolve_overlaps(found: Column) -> Column:
    """Resolve overlaps among sorted detections without pairwise comparisons.

    For each priority, two scans over the detections at or above that priority compute the prefix
    maximum of the end offsets and the suffix minimum of the start offsets.
    """

    def compute_bounds(priority: Column) -> Column:
        def mask_offsets(field: str) -> Column:
            return F.transform(
                found, lambda x: F.when(x["priority"] >= priority, x[field])
            )

        return F.struct(
            prefix_scan(mask_offsets("end"), F.greatest).alias("furthest_end"),
            F.reverse(prefix_scan(F.reverse(mask_offsets("start")), F.least)).alias(
                "next_start"
            ),
        )

    def drop_suppressed(bounds: Column) -> Column:
        def should_keep(detection: Column, i: Column) -> Column:
            same_or_higher = bounds[detection["priority"]]
            higher = bounds[detection["priority"] + 1]
            is_suppressed = (
                (F.get(same_or_higher["furthest_end"], i - 1) >= detection["end"])
                | (higher["furthest_end"][i] > detection["start"])
                | (higher["next_start"][i] < detection["end"])
            )
            return detection["pinned"] | ~F.coalesce(is_suppressed, F.lit(False))

        return F.transform(
            F.filter(found, should_keep), lambda x: x.dropFields("longest_first")
        )

    return bind(
        F.transform(F.sequence(F.lit(0), F.lit(len(Priority))), compute_bounds),
        drop_suppressed,
    )
