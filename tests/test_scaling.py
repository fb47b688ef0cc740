"""Skew-aware joins, distributed ordering and iterative graph algorithms match their reference results."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from tests.results import assert_rows, collect_sorted_rows
from wordspan.scaling import graphs, ordering, workspace
from wordspan.scaling.bloom import BloomFilter
from wordspan.scaling.joins import BROADCAST_BYTES_CONF, Lookup, join_skewed
from wordspan.scaling.workspace import release, stage
from wordspan.sources import filesystem
from wordspan.sources.tables import write_table

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


def test_lookup_is_broadcast_only_within_size_limit(spark, request):
    lookup_df = spark.range(100)
    assert Lookup.of(lookup_df).is_small
    request.getfixturevalue("without_broadcasts")
    assert not Lookup.of(lookup_df).is_small


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    key_hash = xxhash64("id")
    bloom = BloomFilter.of(df.filter("id < 30000"), key_hash)
    candidates = bloom.likely_members(df, key_hash)
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 30000)", "count_if(id >= 30000)"
    ).first()
    assert true_positives == 30_000 and false_positives < 400
    assert (
        bloom.certain_others(df, key_hash).count()
        == 400_000 - true_positives - false_positives
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "how, key_type", [*((how, "long") for how in JOIN_TYPES), ("inner", "int")]
)
def test_sparse_join_matches_regular_join(spark, how, key_type):
    df = spark.range(300).selectExpr(
        "id AS bloom_bits", "nullif(id % 100, 7) AS key", "'text' AS `a.b`"
    )
    lookup_df = spark.range(0, 200, 9).selectExpr(
        f"CAST(nullif(id, 9) AS {key_type}) AS key", "-id AS value"
    )
    assert_rows(
        Lookup.of(lookup_df).join_sparse(df, "key", how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    joined = join_skewed(
        df, Lookup.of(df.groupBy("key").count()), "key", weight="count", spread_by="id"
    )
    assert_rows(
        joined, [(n, n, 1) if n % 3 == 0 else (-1, n, 2000) for n in range(3000)]
    )
    hot_key_partitions = Counter(
        row[1]
        for row in joined.select("key", spark_partition_id()).collect()
        if row.key == -1
    )
    assert len(hot_key_partitions) > 1


def test_rows_are_ranked_within_groups_that_span_partitions(spark):
    df = spark.range(500).selectExpr(
        "id", "IF(id < 450, 'hot', string(id % 2)) AS group"
    )
    ranked = ordering.rank_in_group(df, "group", [desc("id")], rank="rank", size="size")
    expected = [
        ("hot", n, 449 - n, 450) if n < 450 else (str(n % 2), n, (499 - n) // 2, 25)
        for n in range(500)
    ]
    assert_rows(ranked, expected)


def test_running_totals_accumulate_across_partitions(spark):
    totals = ordering.compute_running_totals(
        spark.range(300).selectExpr("id", "id % 7 - 4 AS value"), ["id"], ["value"]
    )
    assert_rows(totals, enumerate(itertools.accumulate(n % 7 - 4 for n in range(300))))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = range(600)
    star = range(1000, 1300)
    pair = range(2000, 2002)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    members = (
        components.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows(members, [(list(nodes),) for nodes in (chain, star, pair)])


def _generate_random_edges(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {tuple(rng.sample(range(40), 2)) for _ in range(50)}


@pytest.mark.parametrize(
    "links",
    [
        set(),
        {(0, 1), (1, 0), (2, 0), (3, 4), (4, 5), (5, 3)},
        _generate_random_edges(1),
    ],
    ids=["no links", "closed cycles", "random"],
)
def test_page_rank_matches_exact_solution(spark, links):
    num_nodes = 45
    out_degree = Counter(source for source, _ in links)
    in_degree = Counter(target for _, target in links)
    transition_matrix = np.array(
        [
            [
                ((s, t) in links) / out_degree[s] if out_degree[s] else 1 / num_nodes
                for s in range(num_nodes)
            ]
            for t in range(num_nodes)
        ]
    )
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    edges = spark.createDataFrame(sorted(links), "source bigint, target bigint")
    ranked = sorted(
        graphs.page_rank(
            spark.range(num_nodes).toDF("node"), edges, tolerance=1e-9
        ).collect()
    )
    assert [row[:3] for row in ranked] == [
        (node, in_degree[node], out_degree[node]) for node in range(num_nodes)
    ]
    assert [row.score for row in ranked] == pytest.approx(
        expected_scores, rel=1e-9, abs=0
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_temp_path(configured_session, "index").startswith(
        "hdfs:///shared/wordspan-index-"
    )


def test_work_dir_env_var_applies_only_in_local_mode(monkeypatch):
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    monkeypatch.setenv(workspace.WORK_DIR_ENV_VAR, "/scratch")
    assert workspace.get_shared_dir(make_fake_session("local[4]")) == "/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session("local-cluster[2,1,1024]"))


def test_release_deletes_only_staged_tables(spark, tmp_path):
    staged = stage(spark.range(3))
    external = write_table(spark.range(3), str(tmp_path / "given"))
    (external_file, *_), (staged_file, *_) = external.inputFiles(), staged.inputFiles()
    release(external, staged.filter("id > 0"))
    assert filesystem.exists(spark, external_file) and filesystem.exists(
        spark, staged_file
    )
    release(staged, staged)
    assert not filesystem.exists(spark, staged_file)
