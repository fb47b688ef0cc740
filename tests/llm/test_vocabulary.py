"""Test that chunked encoding matches unchunked encoding. All texts and the vocabulary are synthetic."""

import base64
import itertools
import random

import numpy as np
import pytest

from wordspan.llm import vocabulary

ALPHABET = "stlre1'., \n\t\x1c 文。"


@pytest.fixture(scope="module")
def merging_vocabulary(tmp_path_factory):
    """Return a vocabulary that merges any two or three alphabet bytes, so a bad chunk boundary changes the token IDs."""
    alphabet_bytes = sorted(set(ALPHABET.encode()))
    merged_tokens = [
        bytes(token)
        for length in (2, 3)
        for token in itertools.product(alphabet_bytes, repeat=length)
    ]
    random.Random(0).shuffle(merged_tokens)
    tokens = [bytes([n]) for n in range(256)] + merged_tokens
    file = tmp_path_factory.mktemp("vocabulary") / "merging.tiktoken"
    file.write_bytes(
        b"\n".join(
            b"%b %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return vocabulary.load_vocabulary(str(file))


def matches_unchunked_encoding(encoding, text: str) -> bool:
    chunked_ids = np.concatenate(list(vocabulary.encode_document(encoding, text)))
    return chunked_ids.tolist() == [*encoding.encode_ordinary(text), encoding.eot_token]


@pytest.mark.parametrize("unit", ["文文文文文文。", "letter\n", "111111\t", "letters"])
def test_chunked_encoding_of_long_text_without_spaces(merging_vocabulary, unit):
    assert matches_unchunked_encoding(merging_vocabulary, unit * 8000)


def test_chunked_encoding_at_random_boundaries(merging_vocabulary, monkeypatch):
    monkeypatch.setattr(vocabulary, "_CHUNK_CHARACTERS", 8)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(
            character * rng.choice([1, 1, 1, 2, 11])
            for character in rng.choices(ALPHABET, k=30)
        )
        assert matches_unchunked_encoding(merging_vocabulary, text), repr(text)
