"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lowercased words padded with a
space on each side. A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wordspan.llm.batches import map_texts
from wordspan.scaling.ordering import top_n_per_group

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

# An n-gram is packed into one integer, with the first character in the high bits, so integer order matches string order.
_MAX_NGRAM_LENGTH = 3
_CHARACTER_BITS = 21
_SPACE = ord(" ")
_CHUNK_CHARACTERS = 1 << 20


def learn_profiles(
    labelled_df: DataFrame, profile_size: int = 1000, max_languages: int = 1000
) -> Profiles:
    """Return each language's ``profile_size`` most frequent n-grams, counted over all ``text, lang`` rows.

    Frequency ties are broken alphabetically. Rows with a null language or no letters are ignored, duplicate rows
    are counted each time, and empty input produces no profiles. Profiles are broadcast to every executor, so
    more than ``max_languages`` languages raises ``ValueError``.
    """
    letter_table_bc = labelled_df.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in _concat_texts_by_language(batch):
                ngrams, counts = _count_ngrams(text, letter_table_bc.value)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    valid_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "string(lang)", "binary(text)"
    )
    partial_counts_df = valid_df.mapInArrow(
        count_partition_ngrams, "lang string, gram long, count long"
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    ranked_df = top_n_per_group(
        totals_df, ["lang"], [desc("count"), "gram"], profile_size, "rank"
    )
    rows = (
        ranked_df.groupBy("lang")
        .agg(expr("sort_array(collect_list((rank, gram))).gram"))
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    return {
        language: [_decode_ngram(ngram) for ngram in ngrams]
        for language, ngrams in sorted(rows)
    }


def identify_language(
    documents: DataFrame,
    profiles: Profiles,
    document_profile_size: int = 300,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language from its full ``text``, returning the ``carry`` columns, ``lang_pred`` and ``score``.

    Each of the text's most frequent n-grams adds its rank difference to the distance, or the maximum penalty if it
    is missing from the language's profile. The score ranges from 1 (identical profiles) to 0 (no shared n-grams).
    Ties are broken by language name. Null texts and texts with no letters get ``und`` with a score of 0, as do all
    texts if there are no profiles. Duplicate rows are preserved, and other columns are ignored. Pass-through
    columns named ``lang_pred`` or ``score`` are overwritten.
    """
    languages = sorted(profiles)
    penalty = max(document_profile_size, *map(len, profiles.values()), 1)
    entries = sorted(
        (_encode_ngram(ngram), lang_id, rank)
        for lang_id, name in enumerate(languages)
        for rank, ngram in enumerate(profiles[name])
    )
    index = np.array(entries, np.int64).reshape(-1, 3).T.copy()
    lookup_tables_bc = documents.sparkSession.sparkContext.broadcast(
        (_build_letter_table(), index)
    )

    def classify(data: bytes) -> tuple[str, float]:
        text = data.decode(errors="replace")
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        letter_table, profile_index = lookup_tables_bc.value
        ngrams, counts = _count_ngrams(text, letter_table)
        profile = ngrams[np.argsort(-counts, kind="stable")[:document_profile_size]]
        distances = _compute_out_of_place_distances(
            profile, profile_index, len(languages), penalty
        )
        best_lang_id = distances.argmin()
        return languages[best_lang_id], 1 - distances[best_lang_id] / (
            penalty * len(profile)
        )

    texts_df = documents.select(*carry, "text").drop("lang_pred", "score")
    return map_texts(texts_df, classify, "lang_pred string, score double")


def _compute_out_of_place_distances(
    profile: np.ndarray, index: np.ndarray, num_languages: int, penalty: int
) -> np.ndarray:
    """Return the profile's distance to each language. ``index`` has rows n-gram, language ID and rank, sorted by n-gram."""
    ngrams, lang_ids, lang_ranks = index
    match_starts = np.searchsorted(ngrams, profile)
    match_counts = np.searchsorted(ngrams, profile, side="right") - match_starts
    doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
    match_indices = (
        np.arange(len(doc_ranks))
        + (match_starts - (np.cumsum(match_counts) - match_counts))[doc_ranks]
    )
    penalty_reductions = np.bincount(
        lang_ids[match_indices],
        penalty - np.abs(lang_ranks[match_indices] - doc_ranks),
        num_languages,
    )
    return penalty * len(profile) - penalty_reductions


def _concat_texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    """Concatenate each language's texts into chunks. Counts are unaffected because n-grams never span words."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        buffers[language].append(text.as_py().decode(errors="replace"))
        buffer_sizes[language] += len(buffers[language][-1])
        if buffer_sizes[language] >= _CHUNK_CHARACTERS // 2:
            del buffer_sizes[language]
            yield language, " ".join(buffers.pop(language))
    yield from ((language, " ".join(texts)) for language, texts in buffers.items())


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in ascending order, and their counts."""
    padded = f" {text}  "
    chunk_counts = [
        np.unique(
            _extract_ngrams(
                padded[start : start + _CHUNK_CHARACTERS + 2], letter_table
            ),
            return_counts=True,
        )
        for start in range(0, len(text) + 1, _CHUNK_CHARACTERS)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(chunk: str, letter_table: np.ndarray) -> np.ndarray:
    """Return the chunk's packed n-grams, excluding those that start in the last two characters."""
    code_points = letter_table[np.frombuffer(chunk.encode("utf-32-le"), "<u4")].astype(
        np.int64
    )
    is_letter = code_points != _SPACE
    unigrams = code_points[:-2] << 2 * _CHARACTER_BITS
    bigrams = unigrams | code_points[1:-1] << _CHARACTER_BITS
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams | code_points[2:])[second_is_letter],
        ]
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
            for char in characters
        ),
        np.uint32,
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CHARACTER_BITS * (_MAX_NGRAM_LENGTH - position)
        for position, char in enumerate(ngram, 1)
    )


def _decode_ngram(packed: int) -> str:
    code_points = (
        (packed >> _CHARACTER_BITS * position) % (1 << _CHARACTER_BITS)
        for position in reversed(range(_MAX_NGRAM_LENGTH))
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)
