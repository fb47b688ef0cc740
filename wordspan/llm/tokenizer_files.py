"""Encoders for the JSON files of the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from wordspan.llm.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    SPLIT_PATTERN,
    encode_document,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Maps a full text to its token ids, without adding leading or trailing special tokens.
Encoder = Callable[[str], np.ndarray]


def load_encoder(path: str | None = None) -> Encoder:
    """Load an encoder that produces the same ids as ``tokenizers``, by default from a file in ``TOKENIZER_DIR``.

    As in that library, an added token that appears in the text is encoded as that token's id. Plain byte-level BPE
    runs on ``tiktoken``, which is four times as fast and encodes long texts in chunks. Only the calling process
    needs access to the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    content = (
        Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(content)
    if _is_plain_byte_bpe(config):
        return _build_byte_bpe_encoder(config)
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer only does byte-level pre-tokenization and BPE, with ids assigned in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, len(model["vocab"])))


def _build_byte_bpe_encoder(config: dict) -> Encoder:
    # A byte-level vocabulary maps visible bytes to themselves and all other bytes to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
    }
    special_tokens = {"<|endoftext|>": len(ranks)}
    vocabulary = tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_token_regex = re.compile(
        "({})".format(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
    )

    def encode_segment(segment: str) -> np.ndarray:
        return (
            np.array([added_tokens[segment]])
            if segment in added_tokens
            else np.concatenate([*encode_document(vocabulary, segment)])[:-1]
        )

    return lambda text: np.concatenate(
        [encode_segment(segment) for segment in added_token_regex.split(text)]
    )
