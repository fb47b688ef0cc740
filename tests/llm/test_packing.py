import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests import brute_force
from wordspan.llm import packing, queries
from wordspan.llm.round_robin import RoundRobinScheduler
from wordspan.llm.tokenizer_files import DEFAULT_FILE, load_encoder
from wordspan.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

SCHEMA = "doc_id bigint, text string, source string"
END_TOKEN_ID = 70_000

requires_tokenizers = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ,
    reason=f"{TOKENIZER_DIR_ENV_VAR} is not set",
)


def collect_packed_sequences(df, window: int, **options) -> list:
    """Pack documents using their UTF-8 bytes as token ids, and return the sequences in order."""
    sequences_df = packing.pack_documents(
        df,
        lambda text: np.array([*text.encode()], int),
        END_TOKEN_ID,
        window,
        **options,
    )
    return sorted(sequences_df.collect())


def validate_and_unpack(sequences: list, window: int) -> Counter:
    """Assert that the sequences are contiguous and all but the last are full, and reconstruct the documents."""
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.tokens == window for row in sequences[:-1])
    documents = Counter()
    partial_docs = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            buffer = partial_docs[piece.source]
            assert (piece.offset, piece.start) == (
                offset,
                len(buffer),
            ) and piece.length > 0
            buffer += token_ids[offset : offset + piece.length]
            offset += piece.length
            if len(buffer) == piece.doc_tokens:
                assert buffer.pop() == END_TOKEN_ID
                documents[
                    piece.doc_id,
                    bytes(partial_docs.pop(piece.source)).decode(),
                    piece.source,
                ] += 1
        assert offset == row.tokens
    assert not partial_docs
    return documents


def count_tokens_by_source(sequences: list) -> Counter:
    return sum(
        (
            Counter({piece.source: piece.length})
            for row in sequences
            for piece in row.pieces
        ),
        Counter(),
    )


def generate_corpus(docs_per_source: dict) -> list[tuple]:
    rng = random.Random(4)
    sources = [
        source for source, num_docs in docs_per_source.items() for _ in range(num_docs)
    ]
    return [
        (n, "".join(rng.choices("abc ", k=rng.randrange(300))), source)
        for n, source in enumerate(sources)
    ]


def test_scheduler_resumes_from_any_round_and_assigns_every_token():
    rng = random.Random(1)
    for _ in range(200):
        token_counts = {name: rng.randint(1, 90) for name in range(rng.randint(1, 6))}
        weights = rng.choice(
            [token_counts, {name: rng.choice([0, 1, 3, 50]) for name in token_counts}]
        )
        scheduler = RoundRobinScheduler(rng.randint(1, 20), token_counts, weights)
        rounds = list(scheduler.rounds(0))
        assert all(sum(allocation) == scheduler.window for allocation in rounds[:-1])
        assert all(
            list(islice(scheduler.rounds(n), 3)) == rounds[n : n + 3]
            for n in range(len(rounds) + 2)
        )
        for queue_index, queue in enumerate(scheduler.queues):
            windows = [
                round_index
                for round_index, allocation in enumerate(rounds)
                for _ in range(allocation[queue_index])
            ]
            assert windows == [
                scheduler.window_of(queue_index, position)
                for position in range(token_counts[queue.name])
            ]


@pytest.mark.usefixtures("without_broadcasts")
def test_every_window_matches_source_mixture_and_deficits_carry_across_runs(
    table_of, monkeypatch
):
    rows = generate_corpus({"hot": 300, "a": 110, "b": 70, None: 50})
    df = table_of(rows, SCHEMA)
    single_run_sequences = collect_packed_sequences(df, 250)
    monkeypatch.setattr(packing, "_RUN_TOKENS", 700)
    sequences = collect_packed_sequences(df, 250)
    assert sequences == single_run_sequences
    assert validate_and_unpack(sequences, 250) == Counter(rows)
    totals = count_tokens_by_source(sequences)
    running_totals = Counter()
    for num_windows, row in enumerate(sequences[:-1], 1):
        running_totals += (window_counts := count_tokens_by_source([row]))
        for source, total in totals.items():
            quota = 250 * total / totals.total()
            assert (
                abs(window_counts[source] - quota) < 3
                and abs(running_totals[source] - num_windows * quota) < 3
            )


def test_respects_weights_until_source_is_exhausted_without_dropping_documents(
    table_of,
):
    rows = generate_corpus({"short": 20, "a": 100, "b": 100, "unlisted": 10})
    sequences = collect_packed_sequences(
        table_of(rows, SCHEMA),
        120,
        weights={"short": 0.5, "a": 0.3, "b": 0.2, "absent": 0.2},
    )
    assert validate_and_unpack(sequences, 120) == Counter(rows)
    assert count_tokens_by_source(sequences[:10]) == pytest.approx(
        {"short": 600, "a": 360, "b": 240}, abs=2
    )
    assert count_tokens_by_source(sequences[100:110]) == pytest.approx(
        {"a": 720, "b": 480}, abs=2
    )
    assert set(count_tokens_by_source(sequences[-5:])) == {"unlisted"}


def test_many_small_sources_share_a_queue(table_of):
    rows = generate_corpus({"hot": 200} | {f"site{n}": 1 for n in range(400)})
    sequences = collect_packed_sequences(table_of(rows, SCHEMA), 300)
    assert validate_and_unpack(sequences, 300) == Counter(rows)
    hot_fraction = (
        count_tokens_by_source(sequences)["hot"]
        / count_tokens_by_source(sequences).total()
    )
    assert all(
        abs(count_tokens_by_source([row])["hot"] - 300 * hot_fraction) <= 1
        for row in sequences[:-1]
    )
    assert max(len(row.pieces) for row in sequences) < 12


def test_handles_edge_case_rows(table_of):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "caf\xe9", "a"),
        (3, "twice", "b"),
        (3, "twice", "b"),
    ]
    rows += [(4, "long " * 200_000, "c"), (5, "tied " * 200_000, "d")]
    sequences = collect_packed_sequences(table_of(rows, SCHEMA), 2048, pad_id=9)
    assert validate_and_unpack(sequences, 2048) == Counter(
        (doc_id, text or "", source) for doc_id, text, source in rows
    )
    assert [piece.source for piece in sequences[0].pieces[:2]] == ["c", "d"]
    last_sequence = sequences[-1]
    assert np.frombuffer(last_sequence.ids, "<u4")[last_sequence.tokens :].tolist() == [
        9
    ] * (2048 - last_sequence.tokens)


def test_handles_empty_input_and_unpadded_last_sequence(table_of):
    assert collect_packed_sequences(table_of([], SCHEMA), 64) == []
    assert [
        len(row.ids)
        for row in collect_packed_sequences(table_of([(1, "seven c", "a")], SCHEMA), 64)
    ] == [32]


@requires_tokenizers
@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_encoder_output_matches_tokenizers_library(name):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name))
    tokenizer = Tokenizer.from_file(path)
    encode = load_encoder(path)
    rng = random.Random(5)
    alphabet = [*"ab's 12\n\t\xa0\xad\x85\x00\xe9漢\U0001f98a!", "<|endoftext|>"]
    texts = [
        "",
        "x" * 40_000,
        "word  \n" * 9000,
        *("".join(rng.choices(alphabet, k=30)) for _ in range(500)),
    ]
    texts += [tokenizer.decode(rng.choices(range(49_000), k=20)) for _ in range(2000)]
    for text, expected in zip(
        texts, tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert encode(text).tolist() == expected.ids


@requires_tokenizers
def test_pieces_cover_each_sample_document_exactly_once(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
    )
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in brute_force.table(small_dir, "documents")
    }
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in (
        queries.pack_documents(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_offsets[piece.sequence_id],
        )
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert set(list(sequence_offsets.values())[:-1]) == {2048}


def test_partition_size_stays_bounded_as_token_count_grows(table_of, monkeypatch):
    monkeypatch.setattr(packing, "_RUN_TOKENS", 128)
    df = table_of(generate_corpus({"web": 150, "code": 50}), SCHEMA)
    sequences_df = packing.pack_documents(
        df, lambda text: np.array([*text.encode()], int), END_TOKEN_ID, 128
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in sequences_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() > 200 and max(partition_sizes.values()) <= 32


def test_token_ids_round_trip_across_uint16_boundary(table_of, monkeypatch):
    monkeypatch.setattr(packing, "_RUN_TOKENS", 4)
    ids_by_doc = {
        1: [7, 65_535, 0, 300, 9],
        2: [7, 65_536, 3],
        3: [2**32 - 1] * 5,
        4: [],
    }
    df = table_of(
        [
            (doc_id, " ".join(map(str, token_ids)), "web")
            for doc_id, token_ids in ids_by_doc.items()
        ],
        SCHEMA,
    )
    unpacked_ids = defaultdict(list)
    for row in sorted(
        packing.pack_documents(
            df, lambda text: np.array(text.split(), int), 1, 4
        ).collect()
    ):
        for piece in row.pieces:
            unpacked_ids[piece.doc_id] += np.frombuffer(row.ids, "<u4")[piece.offset :][
                : piece.length
            ].tolist()
    assert unpacked_ids == {
        doc_id: [*token_ids, 1] for doc_id, token_ids in ids_by_doc.items()
    }
