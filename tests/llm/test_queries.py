"""Tests for the registered queries and the corpus pipeline on the sample tables."""

import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tests import brute_force
from tests.llm.texts import compute_expected_near_duplicates, generate_random_words
from tests.results import assert_rows
from wordspan.llm import queries
from wordspan.llm.expected import get_expected_sql
from wordspan.llm.tables import TABLE_SCHEMAS, read_table
from wordspan.scaling.workspace import stage

BASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.mark.parametrize(
    "query", ["group_near_duplicates", "archive_pages", "flag_contamination"]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_expected_sql(query))
        actual = getattr(queries, query)(spark, medium_dir)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def test_base_license_phrases_are_counted_even_when_suppressed(
    spark, table_of, medium_dir, tmp_path
):
    # Combine synthetic license notices with the sample texts.
    texts = [
        None,
        "CC BY-NC-SA, cc_by_nc",
        "not released under the MIT license; Apache License Version 2",
        "écc by nc",
    ]
    texts += [row["text"] for row in brute_force.table(medium_dir, "documents")]
    table_of(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (3, 4)
        )
        label_by_position = {
            start: BASE_LABELS[ngram] for start, ngram in ngrams if ngram in BASE_LABELS
        }
        positions = list(label_by_position)
        labels = ",".join(
            sorted({label_by_position[position] for position in positions})
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    actual = queries.scan_licenses(spark, str(tmp_path))
    assert_rows(actual.drop("labels", "score"), expected)
    assert_rows(
        actual.filter("doc_id IN (1, 2)").select("labels"),
        [("cc-by-nc,cc-by-nc-sa",), ("apache-2,mit",)],
    )
    assert_rows(actual.filter("doc_id IN (0, 3)").select("labels"), [("",), ("",)])


def test_shards_contain_every_document(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in brute_force.table(small_dir, "documents")
    }
    actual = queries.shard_documents(spark, small_dir)
    checksums = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(actual.select("doc_id", "size", "text_crc32"), checksums)
    assert_rows(
        actual.select("shard", "slot"), [(n % 8, n // 8) for n in range(len(texts))]
    )


def test_each_pipeline_stage_produces_expected_output(spark, medium_dir):
    documents = read_table(spark, medium_dir, "documents")
    df = documents.withColumn("source", expr("IF(doc_id % 2 = 0, 'dominant', source)"))
    results = []
    for _, transform in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = stage(transform(spark, df, medium_dir))
        results.append(df.collect())
    filtered, deduplicated, decontaminated, mixed, sharded = results

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    labels = brute_force.table(medium_dir, "labels")
    filtered_ids = count_ids(filtered)
    assert sum(
        (row["doc_id"] in filtered_ids) == (row["quality"] > row["toxic"])
        for row in labels
    ) >= 0.97 * len(labels)
    canonical_ids = [
        row[0]
        for row in compute_expected_near_duplicates(
            {row.doc_id: row.text for row in filtered}, 5
        )
        if row[3]
    ]
    assert count_ids(deduplicated) == Counter(canonical_ids) < count_ids(filtered)
    items = [row["text"] for row in brute_force.table(medium_dir, "benchmark")]
    assert (
        count_ids(decontaminated)
        == count_ids(
            [row for row in deduplicated if not any(item in row.text for item in items)]
        )
        < count_ids(deduplicated)
    )
    assert (
        set(count_ids(mixed)) < set(count_ids(decontaminated))
        and max(count_ids(mixed).values()) == 2
    )
    assert sum(row.source == "dominant" for row in mixed) < 0.3 * len(mixed)
    assert count_ids(sharded) == count_ids(mixed) and len(
        {(row.shard, row.slot) for row in sharded}
    ) == len(sharded)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pipeline_handles_edge_case_rows(
    spark, table_of, small_dir, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rows = [tuple(row.values()) for row in brute_force.table(small_dir, "documents")]
    rng = random.Random(2)
    texts = [
        " ".join(generate_random_words(rng, count)) for count in (50, 50, 50, 100_000)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, texts[0]),
        (-3, texts[1]),
        (-3, texts[1]),
        (-4, texts[2]),
        (-5, texts[3]),
    ]
    df = table_of(
        rows + [(*row, None, None, None) for row in edge_cases],
        TABLE_SCHEMAS["documents"],
    )
    df = df.withColumn("source", lit(None).cast("string"))
    input_columns = df.columns
    for _, transform in corpus_pipeline.STAGES:
        df = stage(transform(spark, df, small_dir))
    assert df.columns == [*input_columns, "shard", "slot"]
    assert_rows(
        df.filter("lang IS NULL").select("doc_id"), [(None,), (-3,), (-4,), (-5,)]
    )


def test_stages_after_quality_filter_preserve_null_and_empty_texts(
    spark, table_of, small_dir
):
    rng = random.Random(3)
    rows = [
        (n, " ".join(generate_random_words(rng, 20)), "en", "dominant", None)
        for n in range(40)
    ]
    edge_cases = [
        (-1, None, None, "small", None),
        (-2, "", None, None, None),
        (None, None, None, "small", None),
    ]
    df = table_of(rows + edge_cases, TABLE_SCHEMAS["documents"])
    for _, transform in corpus_pipeline.STAGES[1:]:
        df = stage(transform(spark, df, small_dir))
    assert {row[:2] for row in df.filter("lang IS NULL").collect()} == {
        row[:2] for row in edge_cases
    }


def test_mix_sources_query_upsamples_and_reduces_source_skew(spark, medium_dir):
    rows = brute_force.table(medium_dir, "documents")
    token_counts = {
        row["doc_id"]: len(row["text"].encode().split()) + 1 for row in rows
    }
    input_tokens = Counter()
    sampled_tokens = Counter()
    for totals, documents in [
        (input_tokens, rows),
        (sampled_tokens, queries.mix_sources(spark, medium_dir).collect()),
    ]:
        for row in documents:
            totals[row["source"]] += token_counts[row["doc_id"]]
    assert 1.15 < sampled_tokens.total() / input_tokens.total() <= 1.2501
    assert (
        max(sampled_tokens.values()) / sampled_tokens.total()
        < 0.9 * max(input_tokens.values()) / input_tokens.total()
    )


def test_score_quality_query_combines_text_and_site_scores_by_bayes_rule(
    spark, small_dir
):
    rows = queries.score_quality(spark, small_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == len(brute_force.table(small_dir, "documents"))
    )

    def to_odds(probability: float) -> float:
        return probability / (1 - probability)

    uncertain_rows = [row for row in rows if 1e-6 < row.quality_text < 1 - 1e-6]
    base_odds = [
        to_odds(row.quality_text)
        * to_odds(row.quality_site)
        / to_odds(row.quality_score)
        for row in uncertain_rows
    ]
    assert len(uncertain_rows) > 10 and base_odds == pytest.approx(
        [base_odds[0]] * len(uncertain_rows)
    )


def test_pipeline_handles_empty_tables(spark, table_of, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        table_of([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns == [
        *read_table(spark, str(tmp_path), "documents").columns,
        "shard",
        "slot",
    ]
    assert sharded_df.isEmpty()
