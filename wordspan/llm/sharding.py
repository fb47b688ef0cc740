"""Stratified sharding: every shard, and every stretch of one, has the corpus's mixture of sources.

Only built-in expressions are used. Both sorts run on keys alone and over range partitions, so no source and
no shard has to fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from wordspan.llm.rows import deduplicate_by_key, row_key, unique_column_name
from wordspan.scaling.joins import Lookup
from wordspan.scaling.ordering import add_row_numbers, rank_in_group
from wordspan.scaling.workspace import stage


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place in the shard, from 0 without gaps) to ``doc_id, source`` rows.

    The rows of each source are shuffled by the seed and ranked. Sorting all rows by their rank as a fraction
    of their source spaces every source evenly, and that order is cut into shards whose row counts are at most
    one apart. The result depends on the rows and the seed, not on their partitioning.

    Every row gets a place of its own, also one that is repeated or has nulls; a null source is a source like
    any other. Repeats and equal texts are scattered, not kept together. Equal fractions are ordered by a
    seeded hash. A text of any length is one row, and is not cut. With fewer rows than shards some shards stay empty,
    and an empty table gives no rows. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    documents = documents.drop("shard", "slot")
    key = _hash_row(documents)
    counts = stage(
        documents.groupBy(xxhash64("source").alias("source"), key.alias("key")).count()
    )

    copies = counts.select(
        "source", "key", explode(expr("sequence(1L, count)")).alias("copy")
    )
    shuffled = [xxhash64(lit(seed), "key.id", "copy"), "key", "copy"]
    ranked = rank_in_group(copies, "source", shuffled, rank="rank", size="source_rows")
    fractions = ranked.selectExpr(
        "key", "copy", "(rank + 0.5D) / source_rows AS fraction"
    )
    interleaved = add_row_numbers(fractions, ["fraction", *shuffled], "position")

    total = counts.agg(F.sum("count")).first()[0] or 1
    name = unique_column_name(documents, "key")
    places = interleaved.withColumn(
        "shard", expr(f"int(position * {shards} div {total}L)")
    ).select(
        col("key").alias(name),
        "shard",
        expr(f"position - (shard * {total}L + {shards - 1}) div {shards} AS slot"),
    )
    distinct = deduplicate_by_key(
        documents, key, counts.filter("count > 1").select("key")
    )
    return Lookup.of(places).join(distinct.withColumn(name, key), name).drop(name)


def write_shards(placed: DataFrame, location: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new location, and return it as read back.

    Each shard is a folder ``shard=N`` of Parquet files. Read in order of name, they give its rows by slot.
    """
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(location, compression="zstd")
    return (
        placed.sparkSession.read.schema(placed.schema)
        .parquet(location)
        .select(*map(_quoted_column, placed.columns))
    )


def _hash_row(frame: DataFrame) -> Column:
    """Hashes skip nulls and refuse maps, so each column goes in as a null flag and a string."""
    columns = [_quoted_column(name) for name in frame.columns]
    return row_key(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
