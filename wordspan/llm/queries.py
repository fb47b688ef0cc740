"""Production queries that run each operator on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
)

from wordspan.llm import (
    decontamination,
    impact_index,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    ranked_search,
    sharding,
    token_shards,
    warc,
)
from wordspan.llm.license_rules import RULES
from wordspan.llm.tables import read_table
from wordspan.llm.tokenizer_files import load_encoder
from wordspan.llm.vocabulary import load_vocabulary
from wordspan.scaling.workspace import new_temp_path

NUM_SHARDS = 8

# Matches of these rules are always reported, even when a more specific rule suppresses them.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a near-uniform source mixture 1.25 times the corpus size, returning one row per sampled occurrence."""
    documents = read_table(spark, data_dir, "documents")
    sampled = mixing.mix_sources(
        documents, target_entropy=0.9999, max_epochs=2.0, budget_share=1.25
    ).documents
    return sampled.select("doc_id", "source", "epoch", "block_order")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and positions of its base phrase matches."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_union("labels", base_matches["label"])), ",").alias(
            "labels"
        ),
        greatest("score", array_max(base_matches["confidence"])).alias("score"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to stratified shards and return each stored row's size, checksum and position."""
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    stored = sharding.write_shards(assigned, new_temp_path(spark, "shards"))
    text_bytes = coalesce("text", lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and flag the one to keep in each cluster."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours, excluding itself, of each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's record and resolved payload metadata."""
    location = new_temp_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), location, min_revisit_bytes=0)
    records = warc.read_warc(spark, location).select(
        col("page_id").cast("long"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict the language of every document."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    profiles = language.learn_profiles(documents.filter("NOT held_out"))
    return language.identify_language(documents, profiles, carry=["doc_id", "held_out"])


def materialize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards in training order and return each stored sequence with its checksum."""
    location = new_temp_path(spark, "tokens")
    token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"), location, load_vocabulary()
    )
    return (
        token_shards.read_token_shards(spark, location)
        .withColumn("data_crc32", crc32("data"))
        .drop("data")
    )


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count, maximum containment and longest item length."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.max("item_words").alias("words"),
    )
    return documents.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0D) AS containment",
        "coalesce(words, 0) AS longest_item_words",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, using ``source`` as the host and ``lang`` as the path."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return quality.score_quality(documents, labels, host="source", path="lang")


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents, add pair lists for the benchmark, and return the top 50 documents per benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    index = ranked_search.add_pair_lists(
        impact_index.build_index(read_table(spark, data_dir, "documents")), benchmark
    )
    return ranked_search.search(index, benchmark, k=50)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences that preserve the corpus mixture and return each piece with its checksum."""
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), load_encoder(), end_id=1, window=2048
    )
    itemsize = packing.TOKEN_DTYPE.itemsize
    checksums = f"transform(pieces, p -> crc32(substring(ids, int(p.offset) * {itemsize} + 1, int(p.length) * {itemsize})))"
    return sequences.selectExpr(
        "sequence_id", f"inline(arrays_zip(pieces, {checksums})) AS (p, ids_crc32)"
    ).select(
        "p.doc_id",
        "p.start",
        "p.length",
        "ids_crc32",
        "p.doc_tokens",
        "sequence_id",
        "p.offset",
        "p.source",
    )
