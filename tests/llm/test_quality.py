import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, stddev

from tests.llm.texts import generate_random_words
from tests.results import assert_rows
from wordspan.llm.quality import (
    filter_quality,
    score_quality,
    parse_site,
    add_site_priors,
)
from wordspan.llm.tables import read_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, url string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    scores = score_quality(
        read_table(spark, large_dir, "documents"),
        labels.filter("doc_id % 7 > 1"),
        "source",
        "lang",
    )
    rows = scores.join(labels.filter("doc_id % 7 <= 1"), "doc_id").collect()
    assert fmean(row.keep for row in rows if row.quality and not row.toxic) >= 0.99
    assert fmean(row.keep for row in rows if not row.quality) <= 0.02
    assert fmean(row.keep for row in rows if row.toxic) <= 0.15


def test_sparse_site_priors_shrink_toward_parent_prior(table_of):
    rng = random.Random(8)
    rows = []
    for host in range(60):
        host_rate = rng.betavariate(2, 2)
        for path in range(5):
            path_rate = rng.betavariate(10 * host_rate, 10 * (1 - host_rate))
            rows += [
                (f"h{host}", f"h{host}/{path}", float(rng.random() < path_rate))
                for _ in range(20)
            ]
    rows += (
        [("large", "large/a", 1.0)] * 200
        + [("large", "large/new", 0.0)]
        + [("small", "small/a", 1.0)] * 3
    )
    df = table_of(
        [*rows, ("single", "single/a", 1.0)], "host string, path string, good double"
    ).drop("a.b")
    priors = dict(
        add_site_priors(df, {"prior": col("good")}).select("path", "prior").collect()
    )
    assert priors["single/a"] == pytest.approx(fmean(row[2] for row in rows), abs=1e-3)
    assert priors["single/a"] + 0.05 < priors["small/a"] < 0.8
    assert 0.95 < priors["large/new"] < priors["large/a"]


def test_sites_differing_only_by_sampling_noise_get_similar_priors(table_of):
    rng = random.Random(9)
    rows = [(n % 50, n % 200, float(rng.random() < 0.7)) for n in range(4000)]
    df = table_of(rows, "host int, path int, good double").drop("a.b")
    assert (
        add_site_priors(df, {"prior": col("good")}).agg(stddev("prior")).first()[0]
        < 0.02
    )


def test_site_prior_decides_only_ambiguous_texts(table_of, without_broadcasts):
    rng = random.Random(10)
    documents, labels = [], []
    for n in range(600):
        is_good = (n % 2 == 0) == (n % 10 < 8)
        words = generate_random_words(rng, 30, 200) + (
            [] if n % 3 else ["insightful" if is_good else "jackpot"]
        )
        documents.append(
            (
                n,
                " ".join(words),
                f"https://www.{'spam' if n % 2 else 'fine'}.example/news/{n}",
            )
        )
        labels.append((n, int(is_good), None))
    ambiguous_text = " ".join(generate_random_words(rng, 30, 200))
    cases = [("", "fine"), ("", "spam"), ("jackpot", "fine"), ("insightful", "spam")]
    test_docs = [(f"{ambiguous_text} {keyword}", host) for keyword, host in cases]
    documents += [
        (-n, text, f"http://{host}.EXAMPLE/other/1")
        for n, (text, host) in enumerate(test_docs, 1)
    ]
    scores = score_quality(
        table_of(documents, DOCUMENTS_SCHEMA),
        table_of(labels, LABELS_SCHEMA),
        *parse_site("url"),
    )
    assert_rows(
        scores.filter("doc_id < 0").select("doc_id", "keep"),
        [(-1, True), (-2, False), (-3, False), (-4, True)],
    )


def test_filter_quality_handles_edge_case_rows(table_of):
    rng = random.Random(11)
    texts = [
        " ".join(generate_random_words(rng, rng.choice([5, 40, 400]), 500))
        for _ in range(80)
    ]
    # Every fourth text is deliberately corrupted to serve as a low-quality example.
    labelled_rows = [
        (n, text.replace(" ", "$$$ ") if n % 4 == 0 else text, None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0), 0) for n in range(80)] + [
        (1, None, None),
        (2, 0, 0),
        (None, 0, 1),
        (999, 0, 1),
    ]
    long_text = " ".join(generate_random_words(rng, 100_000, 500))
    good_rows = [
        (None, texts[1], "not a url"),
        (100, long_text, ""),
        (101, texts[2], None),
        (101, texts[2], None),
    ]
    bad_rows = [
        (None, labelled_rows[0][1], None),
        (102, None, None),
        (103, "", None),
        (104, " ... ", None),
    ]
    df = table_of(labelled_rows + good_rows + bad_rows, DOCUMENTS_SCHEMA).withColumn(
        "quality", lit("extra")
    )
    filtered_df = filter_quality(
        df, table_of(labels, LABELS_SCHEMA), *parse_site("url")
    )
    assert filtered_df.columns == df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "url"),
        [row for row in labelled_rows if row[0] % 4] + good_rows,
    )


def test_empty_tables(table_of):
    unlabelled = score_quality(
        table_of([(1, "text", None)], DOCUMENTS_SCHEMA),
        table_of([], LABELS_SCHEMA),
        *parse_site("url"),
    )
    assert_rows(unlabelled.select("doc_id", "keep", "quality_score"), [(1, True, 0.5)])
    assert_rows(
        score_quality(
            table_of([], DOCUMENTS_SCHEMA),
            table_of([(1, 1, 0)], LABELS_SCHEMA),
            *parse_site("url"),
        ),
        [],
    )
