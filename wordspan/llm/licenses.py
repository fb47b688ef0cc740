"""License detection using prioritized signature rules.

Each text is prefiltered once against the rule keywords, and a rule's regex only runs if all of its keywords
are present. Most texts need no regex matching at all.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from wordspan.llm.batches import map_texts
from wordspan.llm.license_rules import RULES, Rule

_DETECTION_SCHEMA = (
    "struct<rule:int, label:string, confidence:double, first_word:long, last_word:long,"
    " start_byte:long, end_byte:long, suppressed:boolean>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Byte offsets are preserved.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id, n_words, detections, labels, score`` for each ``doc_id, text`` row, without a shuffle.

    ``detections`` lists every match by position, with its rule index and its span in words and UTF-8 bytes.
    A detection is ``suppressed`` if it is contained in another of equal or higher priority, such as "GPL" in
    "GNU GPL v3". Ties on span and priority go to the earlier rule. Partially overlapping detections are both
    kept, as in a dual-license notice. ``labels`` holds the sorted, distinct labels of the unsuppressed
    detections, and ``score`` is their maximum confidence.

    Null or empty texts have no words, no labels and a score of 0. Texts are not truncated, duplicate rows and
    null IDs are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    result_schema = f"n_words long, detections array<{_DETECTION_SCHEMA}>"
    scanned_df = map_texts(
        documents.select("doc_id", "text"), LicenseScanner(rules).scan, result_schema
    )
    valid_detections = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    return scanned_df.withColumns(
        {
            "labels": sort_array(array_distinct(valid_detections["label"])),
            "score": coalesce(array_max(valid_detections["confidence"]), lit(0.0)),
        }
    )


class LicenseScanner:
    """Matches texts against license rules, which are indexed by their first keyword for prefiltering."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            first_keyword, *other_keywords = rule.keywords.encode().split()
            self._gates[first_keyword].append((rule_id, frozenset(other_keywords)))
        self._keywords = frozenset(
            word for rule in rules for word in rule.keywords.encode().split()
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for a text."""
        normalized = text.translate(_BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        found_keywords = self._keywords.intersection(words)
        candidate_ids = [
            rule_id
            for word in found_keywords
            for rule_id, required in self._gates.get(word, ())
            if required <= found_keywords
        ]
        matches = list(self._matches(words, candidate_ids)) if candidate_ids else []
        if not matches:
            return len(words), []
        word_offsets = np.flatnonzero(
            np.diff(np.frombuffer(b" %b " % normalized, np.uint8) == ord(" "))
        ).reshape(-1, 2)
        return len(words), [
            (
                rule_id,
                rule.label,
                rule.confidence,
                first_word,
                last_word,
                word_offsets[first_word, 0],
                word_offsets[last_word, 1],
                suppressed,
            )
            for rule_id, rule, first_word, last_word, suppressed in self._resolve(
                matches
            )
        ]

    def _matches(
        self, words: list[bytes], rule_ids: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(rule_id, first_word, last_word)`` per match, counting the space before each word to index it."""
        joined = b" %b " % b" ".join(words)
        for rule_id in rule_ids:
            first_word = prev_offset = 0
            for match in self._patterns[rule_id].finditer(joined):
                first_word += joined.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                yield rule_id, first_word, first_word + match[0].count(b" ") - 1

    def _resolve(
        self, matches: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, Rule, int, int, bool]]:
        """Flag suppressed matches in a left-to-right sweep, outermost first, tracking the maximum end per priority."""

        def sort_key(match: tuple[int, int, int]) -> tuple:
            rule_id, first_word, last_word = match
            return first_word, -last_word, -self._rules[rule_id].priority, rule_id

        max_end_by_priority: dict[int, int] = {}
        for rule_id, first_word, last_word in sorted(matches, key=sort_key):
            rule = self._rules[rule_id]
            suppressed = any(
                priority >= rule.priority and end >= last_word
                for priority, end in max_end_by_priority.items()
            )
            if not suppressed:
                max_end_by_priority[rule.priority] = last_word
            yield rule_id, rule, first_word, last_word, suppressed
