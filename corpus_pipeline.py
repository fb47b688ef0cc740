"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last return the columns of ``documents``.

See each operator's docstring for edge case handling. In summary: the first stage drops null and empty texts, and
the second removes duplicate rows. Null ids, languages and sources pass through, texts are never truncated, and
empty input produces empty output. Similarity and containment thresholds are inclusive, deduplication keeps the
smallest id, and other ties are broken by seeded hashes. Extra columns are preserved, except for the names reserved
by the last two stages: ``epoch``, ``block_order``, ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession

from wordspan.llm import decontamination, mixing, near_duplicates, quality, sharding
from wordspan.llm.tables import read_table
from wordspan.scaling.workspace import release, stage

NUM_SHARDS = 8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, using ``source`` as the host and ``lang`` as the path."""
    return quality.filter_quality(
        docs, read_table(spark, sf_dir, "labels"), host="source", path="lang"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones (at most one repeat), preserving the total token count."""
    return mixing.mix_sources(docs).documents.drop("epoch", "block_order")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` so that every shard matches the overall source mixture."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
