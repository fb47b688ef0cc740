"""Pretrained byte-level BPE vocabularies, loaded from rank files."""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits text into pieces before BPE merging. The group keeps the common cases out
# of the backtracking matcher that the lookahead requires.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

_CHUNK_CHARACTERS = 16_384
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Reverse search for a character that ends a piece regardless of the preceding text. This excludes whitespace, whose
# split depends on what follows, and an apostrophe before a letter, which may begin a contraction.
_LAST_BOUNDARY_REGEX = regex.compile(
    r"(?r)\S(?=\s)|\p{L}(?=\P{L})|\p{N}(?=\P{N})|[^\s\p{L}'](?=\p{L})|[^\s\p{N}](?=\p{N})"
)


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Load a file of base64 tokens and their ranks, by default from the directory set in ``TOKENIZER_DIR``.

    The id after the highest rank becomes the end-of-text token. Only the calling process needs access to the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        file.name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_document(vocabulary: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    """Yield the token ids of the text in bounded chunks, ending with the end-of-text token.

    Chunks end at pre-tokenization boundaries, so the ids match those from encoding the text in one call. A piece
    longer than a chunk is merged as a whole. Special token strings in the text are encoded as ordinary text.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARACTERS:
        end = (
            _LAST_BOUNDARY_REGEX.search(text, start, start + _CHUNK_CHARACTERS)
            or _SPLIT_REGEX.match(text, start)
        ).end()
        if end - start > _CHUNK_CHARACTERS:
            yield _apply_bpe_merges(vocabulary, text[start:end].encode())
        else:
            yield vocabulary.encode_to_numpy(text[start:end], disallowed_special=())
        start = end
    yield np.append(
        vocabulary.encode_to_numpy(text[start:], disallowed_special=()),
        vocabulary.eot_token,
    )


def _apply_bpe_merges(vocabulary: tiktoken.Encoding, piece: bytes) -> np.ndarray:
    """Repeatedly merge the lowest-ranked pair, leftmost first, until none remains. A heap avoids quadratic time."""

    @lru_cache(maxsize=1 << 16)
    def get_rank(token: bytes) -> int | None:
        try:
            return vocabulary.encode_single_token(token)
        except KeyError:
            return None

    size = len(piece)
    # Each token's end and its predecessor's start, indexed by start offset. A token merged away ends at ``size``.
    ends = array("q", range(1, size + 1))
    prev_starts = array("q", range(-1, size))
    heap = []

    def get_pair_rank(start: int) -> int | None:
        return (
            get_rank(piece[start : ends[ends[start]]])
            if start >= 0 and ends[start] < size
            else None
        )

    def push_pair(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], size
            prev_starts[ends[start]] = start
            push_pair(prev_starts[start])
            push_pair(start)

    token_ids, start = array("I"), 0
    while start < size:
        token_ids.append(get_rank(piece[start : ends[start]]))
        start = ends[start]
    return np.array(token_ids, np.uint32)
