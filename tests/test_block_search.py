"""Tests that block search scans only the document-range partitions containing a query's rarest term."""

import random
import shutil
from pathlib import Path

import pytest

from tests import brute_force
from tests.odd_tables import spelled
from tests.plan_metrics import get_metric, nodes
from tests.results import assert_rows
from wordspan.jobs import build, search
from wordspan.operators.block_search import prune_blocks
from wordspan.operators.phrase_set import PhraseSet
from wordspan.plans import scratch
from wordspan.sources.block_collection import BlockCollection

# With a block size of 4, 1,600 documents yield 20 ranges of 80 documents and 400 blocks per common word.
CORPUS = {
    f"d{n:04}": "of the rare kind" if n in (805, 811) else "the end of the day"
    for n in range(1600)
}
RARE_HITS = [(1, "d0805", [0]), (1, "d0811", [0])]


@pytest.fixture(scope="module")
def blocks(spark, documents_of) -> BlockCollection:
    collection = scratch.new_block_collection(spark)
    build.write_block_collection(documents_of(CORPUS), collection, block_size=4)
    return collection


def test_rare_phrase_search_prunes_most_common_word_blocks(blocks, queries_of):
    assert (
        len(list(Path(blocks.location).glob("*/homeRange=*"))) == 20
        and blocks.read().count() > 1600
    )
    hits = search.search_block_collection(blocks, queries_of("of the rare"))
    assert_rows(hits, RARE_HITS)
    (scan,) = nodes(hits, "FileSourceScan")
    assert (
        get_metric(scan, "numPartitions") == 1
        and get_metric(scan, "numOutputRows") < 100
    )


def test_search_never_reads_pruned_partitions(spark, blocks, queries_of, tmp_path):
    copy_path = shutil.copytree(blocks.location, tmp_path / "blocks")
    for file in copy_path.glob("*/homeRange=*/part-*"):
        if file.parent.name != "homeRange=10":
            # Deliberately corrupt the file so that any scan that opens it fails.
            file.write_bytes(b"not a Parquet file")
    queries = queries_of("of the rare", "the unknown")
    assert_rows(
        search.search_block_collection(BlockCollection(spark, str(copy_path)), queries),
        RARE_HITS,
    )


def test_doc_id_range_lookup_scans_only_overlapping_partitions(blocks):
    result = search.lookup_block_collection(
        blocks, ["the", "rare"], "d0079", "d0084"
    ).select("word", "block_no")
    assert_rows(result, [("the", 19), ("the", 20), ("the", 21)])
    assert [
        get_metric(scan, "numPartitions") for scan in nodes(result, "FileSourceScan")
    ] == [2]
    assert (
        search.lookup_block_collection(blocks, ["the", "rare", "unknown"]).count()
        == 401
    )


def test_pruning_is_exact_for_blocks_spanning_multiple_ranges(
    spark, documents_of, queries_of
):
    rng = random.Random(8)
    corpus = {
        f"d{n}": " ".join(spelled(int(90 ** rng.random())) for _ in range(8))
        for n in range(200)
    }
    texts = [
        " ".join(body.split()[2 : rng.randint(4, 6)])
        for body in rng.sample(list(corpus.values()), 12)
    ]
    collection = scratch.new_block_collection(spark, format="orc")
    build.write_block_collection(
        documents_of(corpus), collection, block_size=5, range_size=17
    )
    expected = [
        (query_id, *hit)
        for query_id, text in enumerate(texts, 1)
        for hit in brute_force.hits(corpus, text)
    ]
    assert_rows(
        search.search_block_collection(collection, queries_of(*texts)), expected
    )

    def find_doc_ids(word: str) -> list[str]:
        return [doc_id for doc_id, body in corpus.items() if word in body.split()]

    def find_rarest_term(text: str) -> str:
        return min(
            text.split(), key=lambda word: (len(find_doc_ids(word)), -len(word), word)
        )

    probes = {
        (word, doc_id)
        for text in texts
        for word in text.split()
        for doc_id in find_doc_ids(find_rarest_term(text))
    }
    phrases = PhraseSet.of(queries_of(*texts)).with_statistics(collection.directory())
    for block in prune_blocks(
        collection.read(), collection.directory(), phrases
    ).collect():
        assert any(
            word == block.word and block.first_doc_id <= doc_id <= block.last_doc_id
            for word, doc_id in probes
        )
