import base64
import os
import random
import zlib

import numpy as np
import pytest

from tests import brute_force
from tests.llm.texts import generate_random_words
from tests.results import assert_rows, collect_sorted_rows
from wordspan.llm import queries
from wordspan.llm.feistel import FeistelPermutation
from wordspan.llm.files import new_file
from wordspan.llm.token_shards import read_layout, read_token_shards, write_token_shards
from wordspan.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, load_vocabulary

END_TOKEN_ID = 256


@pytest.fixture(scope="module")
def byte_vocabulary(tmp_path_factory):
    """Return a byte-level vocabulary in which each token ID equals the byte value."""
    file = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    file.write_bytes(
        b"\n".join(b"%b %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return load_vocabulary(str(file))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, key=7)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.backward(slots).tolist()


def test_permutation_is_pseudorandom_and_depends_on_key():
    first, second = (
        FeistelPermutation(10_000, key).forward(np.arange(10_000)) for key in (0, 1)
    )
    assert (
        abs(np.corrcoef(first[:-1], first[1:])[0, 1]) < 0.05
        and np.mean(first == second) < 0.01
    )
    large_permutation = FeistelPermutation(10**13, key=0)
    assert large_permutation.backward(
        large_permutation.forward([10**13 - 1])
    ).tolist() == [10**13 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([10**13])


def test_shards_contain_full_token_stream_in_training_order(
    spark, table_of, byte_vocabulary, tmp_path
):
    rng = random.Random(4)
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é <|endoftext|>"),
        (4, "twice"),
        (4, "twice"),
        (5, "y" * 40_000),
    ]
    rows = edge_cases + [
        (n, " ".join(generate_random_words(rng, rng.choice([3, 20, 5000]))))
        for n in range(6, 30)
    ]
    stream = [
        token for _, text in rows for token in [*(text or "").encode(), END_TOKEN_ID]
    ]

    def write_and_read_bytes(df, name: str, waves: int) -> bytes:
        write_token_shards(
            df,
            str(tmp_path / name),
            byte_vocabulary,
            100,
            shard_sequences=256,
            key=9,
            waves=waves,
        )
        return b"".join(
            file.read_bytes() for file in sorted((tmp_path / name).glob("shard-*.bin"))
        )

    data = write_and_read_bytes(table_of(rows), "tokens", waves=3)
    assert data == write_and_read_bytes(
        table_of(rows[::-1]).coalesce(1), "again", waves=1
    )
    layout = read_layout(spark, str(tmp_path / "tokens"))
    assert layout.tokens == len(stream) and layout.shards > 3
    unshuffled = np.frombuffer(data, "<u2").reshape(-1, 100)[
        layout.order.forward(np.arange(layout.sequences))
    ]
    assert unshuffled.ravel().tolist() == stream + [END_TOKEN_ID] * (-len(stream) % 100)

    ((_, start, length),) = (
        spark.read.parquet(str(tmp_path / "tokens/documents"))
        .filter("doc_id = 3")
        .collect()
    )
    assert stream[start : start + length] == [*"é <|endoftext|>".encode(), END_TOKEN_ID]

    full_df = read_token_shards(spark, str(tmp_path / "tokens"))
    assert b"".join(row.data for row in sorted(full_df.collect())) == data
    for start_slot in (300, layout.sequences):
        resumed_df = read_token_shards(spark, str(tmp_path / "tokens"), start_slot)
        assert_rows(
            resumed_df, collect_sorted_rows(full_df.filter(f"slot >= {start_slot}"))
        )


def test_empty_table(spark, table_of, byte_vocabulary, tmp_path):
    assert (
        write_token_shards(
            table_of([]), str(tmp_path / "tokens"), byte_vocabulary
        ).shards
        == 0
    )
    assert_rows(read_token_shards(spark, str(tmp_path / "tokens")), [])


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(ConnectionError), new_file(
        tmp_path.as_uri(), "shard.bin"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard.bin").exists()
    for _ in range(2):
        with new_file(tmp_path.as_uri(), "shard.bin") as file:
            file.write(b"whole")
    assert (tmp_path / "shard.bin").read_bytes() == b"whole"


@pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ,
    reason="needs a folder of public vocabularies",
)
def test_sample_tokens_match_unchunked_tokenization(spark, medium_dir):
    vocabulary = load_vocabulary()
    documents = sorted(
        brute_force.table(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    stream = [
        t
        for row in documents
        for t in [*vocabulary.encode_ordinary(row["text"]), vocabulary.eot_token]
    ]
    sequences = np.array(
        stream + [vocabulary.eot_token] * (-len(stream) % 2048), "<u2"
    ).reshape(-1, 2048)
    actual = queries.materialize_tokens(spark, medium_dir).select(
        "sequence", "n_tokens", "data_crc32"
    )
    assert_rows(
        actual,
        [
            (n, min(2048, len(stream) - n * 2048), zlib.crc32(ids))
            for n, ids in enumerate(sequences)
        ],
    )


def test_texts_with_duplicate_ids_are_all_written_in_deterministic_order(
    table_of, byte_vocabulary, tmp_path
):
    rows = [(1, text) for text in ("red", "fox", "owl", "elk")]
    for name, df in [
        ("first", table_of(rows)),
        ("second", table_of(rows[::-1]).coalesce(1)),
    ]:
        write_token_shards(
            df, str(tmp_path / name), byte_vocabulary, sequence_length=16
        )
    first, second = (file.read_bytes() for file in tmp_path.glob("*/shard-*.bin"))
    texts = np.frombuffer(first, "<u2").reshape(4, 4)[:, :3].tolist()
    assert first == second and sorted(map(bytes, texts)) == sorted(
        text.encode() for _, text in rows
    )
