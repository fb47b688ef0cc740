"""Tests for reading and indexing directories with many files of highly skewed sizes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from wordspan.jobs import build
from wordspan.plans import scratch
from wordspan.sources import text_files

REPEATS_BY_FILE = {f"{n}.txt": 20_000 if n < 12 else 1 for n in range(300)}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    for name, repeats in REPEATS_BY_FILE.items():
        (tmp_path / "files" / name).write_text("redder foxes " * repeats)
    return tmp_path / "files"


def test_build_distributes_large_files_across_tasks(spark, folder, monkeypatch):
    original_stage, tokens_per_file = build.stage, []

    def stage_spy(postings):
        staged = original_stage(postings)
        tokens_per_file.extend(
            row[1]
            for row in staged.groupBy("_metadata.file_name")
            .agg(F.sum(size("positions")))
            .collect()
        )
        return staged

    monkeypatch.setattr(build, "stage", stage_spy)
    stores = scratch.text_index(spark), scratch.collection(spark)
    report = build.index_files(str(folder), *stores, scratch.quarantine(spark))
    assert (
        report.tokens == 2 * sum(REPEATS_BY_FILE.values())
        and max(tokens_per_file) < report.tokens / 2
    )


def test_read_corpus_balances_partitions_and_preserves_spark_conf(spark, folder):
    original_conf = spark.conf.getAll
    sizes = text_files.read_corpus(spark, str(folder)).selectExpr(
        "spark_partition_id() AS task", "length(body) AS n"
    )
    chars_per_task = [row[1] for row in sizes.groupBy("task").sum("n").collect()]
    assert (
        sum(chars_per_task) == 13 * sum(REPEATS_BY_FILE.values())
        and max(chars_per_task) < sum(chars_per_task) / 2
    )
    assert spark.conf.getAll == original_conf
