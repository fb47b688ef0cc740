"""Finding benchmark items inside documents, by size-partitioned MinHash containment search.

The containment of an item in a document is the share of the item's distinct word shingles that the document
has too. Unlike Jaccard similarity it does not fade as the document grows.

1. An item's MinHash sketch, its lowest shingle hashes, is a sample of its shingles. The share of the sketch
   found in a document estimates the containment (Broder, "On the resemblance and containment of documents",
   1997). Shingles that several items share, such as a question template, are sampled last.
2. Items are partitioned by size, in powers of two. Each partition has the shortest sketch that cannot miss its
   largest item, the hash ceiling under which its sketches lie, and the size of the smallest document that
   could hold one of its items.
3. A document is sketched down to the ceiling of the partitions that it is large enough for. Items that share
   enough sketch values with it are its candidates. A Bloom filter of bounded size discards nearly all other
   values in place, so little is shuffled even for a benchmark that is too large to broadcast.
4. Only documents with candidates are compared with them, on the shingles themselves.

Only built-in expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.llm.rows import row_key, exclude_keys
from wordspan.scaling.bloom import BloomFilter
from wordspan.scaling.joins import Lookup, hide_partitioning
from wordspan.scaling.workspace import stage

# A sketch has this many more values than a contained item of its partition can lack.
_EXTRA_SKETCH_VALUES = 3

# Scripts without spaces between words: Thai to Myanmar, Khmer, kana, Yi and the blocks of Han.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{M}}\p{{N}}]"
)


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """The ``item_id, text`` items that ``doc_id, text`` documents contain to at least ``threshold``.

    Returns ``doc_id, item_id, item_words, shared_shingles, item_shingles, containment``. Words are runs of letters
    and digits in lower case, so neither punctuation nor line breaks hide an item. In scripts without spaces, such
    as Chinese, each character is a word. The result is exact, and a containment right on the threshold counts.

    Every item with a word is searched for, one shorter than ``shingle_words`` as a single sequence. Any text may
    hold a very short item by chance; ``item_words`` lets a caller tell. Null and empty texts match nothing, and
    texts of any length are read whole. Repeated rows count once, null ids are reported as null, other columns are
    ignored, and an empty table gives no pairs.
    """
    return _find_contained_items(documents, items, threshold, shingle_words).drop("key")


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """The rows in which :func:`find_contamination` finds no item, with all their columns and repeats."""
    found = _find_contained_items(documents, items, threshold, shingle_words)
    return exclude_keys(documents, row_key("text"), found.select("key"))


def _find_contained_items(
    documents: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words must be positive."
        )
    texts = documents.select(row_key("text").alias("key"), "doc_id", "text")
    worded = (
        items.select("item_id", evaluate_once(_extract_words()).alias("words"))
        .filter(size("words") > 0)
        .withColumns(
            {
                "item": xxhash64("words"),
                "width": least(size("words"), lit(shingle_words)),
            }
        )
    )
    sketched = stage(_sketch_items(worded.dropDuplicates(["item"]), threshold))
    candidates = Lookup.of(_find_candidates(texts, sketched, threshold))

    suspects = (
        candidates.join_sparse(texts, "key")
        .withColumn("words", evaluate_once(_extract_words()))
        .select(
            "key",
            "doc_id",
            "items",
            evaluate_once(_distinct_shingles()).alias("document_shingles"),
        )
        .select("key", "doc_id", "document_shingles", explode("items").alias("item"))
    )
    shared = evaluate_once(size(array_intersect("document_shingles", "shingles")))
    verified = (
        Lookup.of(sketched.select("item", "shingles", "item_shingles"))
        .join(suspects, "item")
        .select(
            "key", "doc_id", "item", shared.alias("shared_shingles"), "item_shingles"
        )
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .filter(col("containment") >= threshold)
        .distinct()
    )
    names = Lookup.of(
        worded.select("item", "item_id", size("words").alias("item_words")).distinct()
    )
    found = names.join(verified, "item")
    return found.select(
        "key",
        "doc_id",
        "item_id",
        "item_words",
        "shared_shingles",
        "item_shingles",
        "containment",
    )


def _sketch_items(items: DataFrame, threshold: float) -> DataFrame:
    """``item, width, shingles, item_shingles, partition, sketch`` for items with distinct words."""
    hashes = array_distinct(
        transform(_shingle_starts(), lambda start: xxhash64(_shingle_at(start)))
    )
    shingled = stage(
        items.select(
            "item",
            "width",
            _distinct_shingles().alias("shingles"),
            hashes.alias("hashes"),
        )
    )
    uses = shingled.select("item", explode("hashes").alias("hash"))
    in_sampling_order = (
        uses.join(
            hide_partitioning(uses.groupBy("hash").count(), "hash").hint("merge"),
            "hash",
        )
        .groupBy("item")
        .agg(expr("sort_array(collect_list((count, hash))).hash AS hashes"))
    )
    sketch_size = (
        ceil(F.pow(2, "partition") * (1 - threshold)).cast("int") + _EXTRA_SKETCH_VALUES
    )
    return (
        shingled.drop("hashes")
        .join(in_sampling_order, "item")
        .withColumn("item_shingles", size("shingles"))
        .withColumn("partition", ceil(log2("item_shingles")))
        .withColumn("sketch", F.slice("hashes", 1, sketch_size))
        .drop("hashes")
    )


def _find_candidates(
    texts: DataFrame, sketched: DataFrame, threshold: float
) -> DataFrame:
    """``key, width, items``: for each document and shingle width, the items that it may contain."""
    least_shared = greatest(floor(col("item_shingles") * threshold), lit(1))
    sketched = sketched.withColumn("least_shared", least_shared)
    least_hits = "size(sketch) - (item_shingles - least_shared) AS least_hits"
    index = Lookup.of(
        sketched.selectExpr("item", least_hits, "explode(sketch) AS hash")
    )
    likely = BloomFilter.of(index.rows, col("hash")).likely_members(
        _sketch_documents(texts, sketched), col("hash")
    )
    return (
        index.join(likely, "hash")
        .groupBy("key", "width", "item", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter("hits >= least_hits")
        .groupBy("key", "width")
        .agg(collect_list("item").alias("items"))
    )


def _sketch_documents(texts: DataFrame, sketched: DataFrame) -> DataFrame:
    """``key, width, hash``: a document's hashes under the ceiling of the partitions that fit in it."""
    # At most 32 rows for each shingle width.
    bounds = (
        sketched.groupBy("width", "partition")
        .agg(F.min("least_shared"), F.max(array_max("sketch")))
        .collect()
    )
    widths = lit(sorted({row.width for row in bounds})).cast("array<int>")
    ceilings = [
        when((col("width") == width) & (col("places") >= least_shared), ceiling)
        for width, _, least_shared, ceiling in bounds
    ]
    return (
        texts.select(inline(array(struct("key", _extract_words().alias("words")))))
        .withColumn("width", explode(widths))
        .withColumn("places", size("words") - col("width") + 1)
        .withColumn(
            "ceiling", evaluate_once(array_max(array(*ceilings).cast("array<long>")))
        )
        .filter("ceiling IS NOT NULL")
        .withColumn("start", explode(_shingle_starts()))
        .withColumn("hash", evaluate_once(xxhash64(_shingle_at(col("start")))))
        .filter("hash <= ceiling")
        .select("key", "width", "hash")
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _shingle_starts() -> Column:
    return sequence(lit(1), size("words") - col("width") + 1)


def _shingle_at(start: Column) -> Column:
    return F.slice("words", start, col("width"))


def _distinct_shingles() -> Column:
    return array_distinct(
        transform(_shingle_starts(), lambda start: array_join(_shingle_at(start), " "))
    )
