"""Brute-force Python reference implementations for verifying the library's results."""

import math
import re
from collections import Counter
from collections.abc import Mapping

import pyarrow.parquet as pq

DocumentBodies = Mapping[str, str | None]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_document_bodies(data_dir: str) -> dict[str, str | None]:
    return {row["doc_id"]: row["body"] for row in table(data_dir, "corpus_files")}


def searches(data_dir: str) -> list[dict]:
    return list(
        {row["search_id"]: row for row in table(data_dir, "search_log")}.values()
    )


def tokens(text: str | None) -> list[str]:
    if not text:
        return [] if text is None else [""]
    parts = re.split("[ \t-\r]+", text)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def words(text: str | None) -> list[str]:
    return [re.sub("[^a-zA-Z]", "", token).lower() for token in tokens(text)]


def terms(text: str | None) -> list[str]:
    return [word for word in words(text) if word]


def hits(corpus: DocumentBodies, query: str | None) -> list[tuple[str, list[int]]]:
    phrase = terms(query)
    matches = []
    for doc_id, body in corpus.items():
        doc_words = words(body)
        starts = [
            pos
            for pos in range(len(doc_words))
            if phrase and doc_words[pos : pos + len(phrase)] == phrase
        ]
        if starts:
            matches.append((doc_id, starts))
    return matches


def compute_unit_vectors(corpus: DocumentBodies) -> dict[str, dict[str, float]]:
    term_freqs = {
        doc_id: Counter(doc_terms)
        for doc_id, body in corpus.items()
        if (doc_terms := terms(body))
    }
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    vectors = {
        doc_id: unit(
            {
                word: count * math.log(len(term_freqs) / doc_freqs[word])
                for word, count in counts.items()
            }
        )
        for doc_id, counts in term_freqs.items()
    }
    return {doc_id: vector for doc_id, vector in vectors.items() if vector}


def unit(vector: Mapping[str, float]) -> dict[str, float]:
    norm = math.hypot(*vector.values())
    return {word: weight / norm for word, weight in vector.items() if weight}


def dot_product(left: Mapping[str, float], right: Mapping[str, float]) -> float:
    return sum(left[word] * right[word] for word in left.keys() & right.keys())
