"""Tests that reading files in byte-range chunks matches reading them whole, regardless of chunk boundaries."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.results import assert_rows
from wordspan import cli
from wordspan.jobs import large_files
from wordspan.jobs.large_files import LargeFileIndex
from wordspan.operators.stretches import search_stretches, tokenize_pieces
from wordspan.sources.file_pieces import fetch_pieces, read_chunks

_RANDOM = random.Random(9)
_TOKENS = [
    "red",
    "red",
    "Fox,",
    "fox",
    "42",
    "caf\xe9",
    "\U0001f98a",
    "\ufeff",
    "a\xa0b\u2028c\x85",
]

FILES = {
    "prose.txt": "".join(
        _RANDOM.choice(_TOKENS) + _RANDOM.choice([" ", " ", "\r\n", "\t\x0b\f "])
        for _ in range(300)
    ),
    "indented + 100% [caf\xe9].txt": " " * 70 + "red fox" + "\n" * 70 + "red",
    "one token.txt": "\ufeff" + "long-" * 60,
    "blank.txt": " \n" * 40,
    "empty.txt": "",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("large-files")
    for name, content in {
        **FILES,
        "other.md": "red fox",
        "_hidden.txt": "red fox",
    }.items():
        (path / name).write_bytes(content.encode())
    return str(path)


def group_positions_by_chunk(occurrences, tokens_per_chunk: int) -> list[tuple]:
    grouped = defaultdict(list)
    for *key, pos in occurrences:
        grouped[(*key, pos // tokens_per_chunk)].append(pos)
    return [(*key, positions) for key, positions in grouped.items()]


@pytest.mark.parametrize("piece_bytes", [1, 3, 64, 1 << 20])
def test_token_positions_match_whole_file_read(spark, folder, piece_bytes):
    expected = [
        (name, *token)
        for name, body in FILES.items()
        if body
        for token in enumerate(brute_force.tokens(body))
    ]
    assert_rows(
        tokenize_pieces(read_chunks(spark, f"{folder}/*.txt", piece_bytes)), expected
    )


def test_single_line_file_is_split_into_bounded_chunks_across_partitions(
    spark, tmp_path
):
    (tmp_path / "dump.txt").write_text("x" * 200_000 + " word" * 100_000)
    chunks = read_chunks(spark, str(tmp_path), piece_bytes=10_000)
    rows = sorted(
        chunks.select("first_pos", F.length("body"), spark_partition_id()).collect()
    )
    assert (
        rows[0][:2] == (0, 200_000)
        and len(rows) == 51
        and max(length for _, length, _ in rows[1:]) < 10_000
    )
    assert len({partition_id for _, _, partition_id in rows}) == 3


def test_postings_and_phrases_span_byte_and_token_chunk_boundaries(
    spark, folder, queries_of, tmp_path
):
    index = LargeFileIndex(spark, str(tmp_path / "index"), stretch_tokens=7)
    with pytest.raises(FileNotFoundError):
        index.read()
    index.build(f"{folder}/*.txt", piece_bytes=50)
    corpus = {name: body for name, body in FILES.items() if body}
    words = (
        (word, name, pos)
        for name, body in corpus.items()
        for pos, word in enumerate(brute_force.words(body))
    )
    assert_rows(index.read(), group_positions_by_chunk(words, 7))

    texts = ["red fox", "fox fox red", "red red fox fox", "CAF", "wolf", "42"]
    hits = (
        (query_id, *hit)
        for query_id, text in enumerate(texts, 1)
        for hit in brute_force.hits(corpus, text)
    )
    matches = [
        (query_id, name, pos) for query_id, name, starts in hits for pos in starts
    ]
    assert_rows(index.search(queries_of(*texts)), group_positions_by_chunk(matches, 7))
    assert_rows(
        search_stretches(index.read(), queries_of(*texts), stretch_tokens=2),
        group_positions_by_chunk(matches, 2),
    )


def test_search_supports_positions_beyond_32_bits(spark, queries_of):
    rows = [
        ("red", "dump", 42_949, [4_294_999_999]),
        ("fox", "dump", 42_950, [4_295_000_000]),
    ]
    postings = spark.createDataFrame(
        rows, "word string, file_name string, stretch_no long, positions array<long>"
    )
    assert_rows(
        search_stretches(postings, queries_of("red fox")),
        [(1, "dump", 42_949, [4_294_999_999])],
    )


def test_snippets_span_chunks_and_stop_at_file_boundaries(
    spark, folder, queries_of, tmp_path
):
    index = LargeFileIndex(spark, str(tmp_path / "index"), stretch_tokens=7)
    index.build(f"{folder}/*.txt", piece_bytes=20)
    texts = ["red fox", "RED, fox", "red", "caf", "wolf", "42", None]
    snippets = [
        (
            query_id,
            name,
            pos,
            brute_force.tokens(FILES[name])[
                max(pos - 3, 0) : pos + len(brute_force.terms(text)) + 3
            ],
        )
        for query_id, text in enumerate(texts, 1)
        for name, starts in brute_force.hits(FILES, text)
        for pos in starts
    ]
    expected = [(*match, " ".join(filter(None, tokens))) for *match, tokens in snippets]
    assert_rows(index.quote(queries_of(*texts), context=3), expected)


def test_snippets_read_only_required_chunks_and_detect_changes(
    spark, queries_of, tmp_path
):
    dump_file = tmp_path / "dump.txt"
    index = LargeFileIndex(spark, str(tmp_path / "index"))
    dump_file.write_text("old owl " * 500 + "and a Red fox, at last")
    index.build(str(dump_file), piece_bytes=100)
    # Deliberately corrupt the file: overwrite every chunk except the last, and append to the end.
    dump_file.write_text("### ### " * 500 + "and a Red fox, at last more")
    assert_rows(
        index.quote(queries_of("red fox"), context=2),
        [(1, "dump.txt", 1002, "and a Red fox, at last")],
    )
    with pytest.raises(PythonException, match="has changed near byte 3900"):
        index.quote(queries_of("red fox"), context=3).collect()


def write_files(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def compute_expected_postings(
    files: dict[str, str], tokens_per_chunk: int
) -> list[tuple]:
    file_words = (
        (name, enumerate(brute_force.words(body)))
        for name, body in files.items()
        if body
    )
    return group_positions_by_chunk(
        ((word, name, pos) for name, words in file_words for pos, word in words),
        tokens_per_chunk,
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_incremental_refresh_matches_full_build_for_all_change_types(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    prose = FILES["prose.txt"]
    versions = {
        "same": (prose, prose),
        "grown": (prose, prose + "a new end " * 9),
        "grown inside a token": (prose + "half", prose + "halfway there"),
        "edited": (prose + "owl " + prose, prose + "elk " + prose),
        "shifted": (prose + "a-b " + prose, prose + "a b " + prose),
        "indented": (prose, " " + prose),
        "shrunk": (prose, prose[:200]),
        "emptied": (prose, ""),
        "no longer blank": (" " * 120, " " * 120 + "fox"),
    }
    old_files = {name: old for name, (old, _) in versions.items()} | {"gone": prose}
    new_files = {name: new for name, (_, new) in versions.items()} | {"new": prose}
    previous_index = LargeFileIndex(spark, str(tmp_path / "earlier"), stretch_tokens=7)
    previous_index.build(write_files(tmp_path / "before", old_files), piece_bytes=50)
    index = previous_index.refresh(
        write_files(tmp_path / "now", new_files),
        str(tmp_path / "index"),
        piece_bytes=50,
    )
    assert_rows(index.read(), compute_expected_postings(new_files, 7))
    assert_rows(previous_index.read(), compute_expected_postings(old_files, 7))


def test_refresh_fetches_only_tail_of_appended_file(
    spark, queries_of, tmp_path, monkeypatch
):
    dump_file = tmp_path / "dump.txt"
    previous_index = LargeFileIndex(spark, str(tmp_path / "earlier"), stretch_tokens=50)
    dump_file.write_text("old owl " * 500 + "a red")
    previous_index.build(str(dump_file), piece_bytes=100)
    dump_file.write_text("old owl " * 500 + "a red fox")
    fetched_offsets = []

    def fetch_and_record(byte_ranges, *args):
        fetched_offsets.append([row.start for row in byte_ranges.collect()])
        return fetch_pieces(byte_ranges, *args)

    monkeypatch.setattr(large_files, "fetch_pieces", fetch_and_record)
    refreshed_index = previous_index.refresh(
        str(dump_file), str(tmp_path / "grown"), piece_bytes=100
    )
    unchanged_index = refreshed_index.refresh(
        str(dump_file), str(tmp_path / "unchanged"), piece_bytes=100
    )
    assert fetched_offsets == [[4000], []]
    assert_rows(
        unchanged_index.quote(queries_of("red fox"), context=2),
        [(1, "dump.txt", 1001, "owl a red fox")],
    )
    with pytest.raises(Exception, match="not built in stretches of 60 tokens"):
        LargeFileIndex(spark, previous_index.location, 60).refresh(
            str(dump_file), str(tmp_path / "other"), piece_bytes=100
        )


def test_cli_build_refresh_search_and_quote(spark, folder, tmp_path):
    build_args = [
        "build-large",
        f"{folder}/*.md",
        "--piece-bytes",
        "2",
        "--large-index",
    ]
    cli.main([*build_args, f"{tmp_path}/earlier"])
    cli.main(
        [*build_args, f"{tmp_path}/index", "--earlier-index", f"{tmp_path}/earlier"]
    )
    cli.main(
        [
            "search",
            "--large-index",
            f"{tmp_path}/index",
            "--phrase",
            "fox",
            "--output",
            f"{tmp_path}/hits",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/hits"), [(1, "other.md", 0, [1])])
    cli.main(
        [
            "quote",
            "--large-index",
            f"{tmp_path}/index",
            "--phrase",
            "fox",
            "--output",
            f"{tmp_path}/quotes",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quotes"), [(1, "other.md", 1, "red fox")]
    )
