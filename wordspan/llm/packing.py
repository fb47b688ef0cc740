"""Mixture-controlled packing: every training sequence contains the sources in their target proportions.

1. Each task tokenizes its own partition. Running totals of the token counts per task and source then give each
   document's offset in its source's queue.
2. Deficit round-robin decides how many tokens each window takes from each queue; see :mod:`round_robin`.
3. Windows are grouped into consecutive runs. Documents are split at run boundaries and shuffled once, by run. A task
   restores the deficits at the start of a run and fills its windows. Runs are equal in size regardless of source
   skew. They are assigned round-robin, with a cap per task, so a larger corpus means more tasks, not larger ones.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from wordspan.llm.batches import map_rows
from wordspan.llm.round_robin import RoundRobinScheduler
from wordspan.llm.tokenizer_files import Encoder
from wordspan.scaling.joins import Lookup, get_parallelism
from wordspan.scaling.ordering import compute_running_totals
from wordspan.scaling.workspace import stage

TOKEN_DTYPE = np.dtype("<u4")

# Documents are stored and shuffled in this smaller dtype when all their token ids fit.
_NARROW_TOKEN_DTYPE = np.dtype("<u2")

SEQUENCE_SCHEMA = (
    "sequence_id long, tokens long, ids binary,"
    " pieces array<struct<doc_id:long, source:string, doc_tokens:long, start:long, length:long, offset:long>>"
)

# Sources allocated fewer tokens per window than this share a single queue. This avoids single-token pieces
# and bounds the number of queues regardless of the number of sources.
_MIN_TOKENS_PER_TURN = 16

_RUN_TOKENS = 1 << 19
_RUNS_PER_TASK = 32
_WEIGHT_SCALE = 1 << 40


def pack_documents(
    documents: DataFrame,
    encode: Encoder,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Pack ``doc_id, text, source`` rows into sequences of ``window`` tokens: ``sequence_id, tokens, ids, pieces``.

    Each document is encoded as its token ids followed by ``end_id``. It may be split anywhere, and each token belongs
    to exactly one piece. ``ids`` holds little-endian 32-bit token ids. Every sequence but the last is full; the last
    is padded with ``pad_id`` unless its length is a power of two. ``pieces`` maps each span of ``ids`` to its document.

    Every sequence mixes the sources according to ``weights``, with an error of a few tokens that does not accumulate.
    Weights default to each source's share of the corpus. With custom weights, a source may be exhausted early, and its
    share is then redistributed to the others; sources without a weight come last. Sources allocated under 16 tokens
    per window are pooled. Documents within a source follow the input partition order, so shuffle them first.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as needed. A null source
    is treated as a regular source. Rows with a null id and duplicate rows are packed normally. Ties between sources
    are broken by name. Other columns are ignored, and empty input returns no sequences.
    """
    if window < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "window must be positive, and weights must be finite and not negative."
        )
    tokenized = stage(_tokenize_documents(documents, encode, end_id))
    blocks = stage(
        tokenized.groupBy("block", "source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    scheduler, turn_expr = _build_schedule(blocks, window, weights)
    windows_per_run = math.ceil(_RUN_TOKENS / window)

    def pack_partition(segments: Iterator[tuple]) -> Iterator[tuple]:
        for run, run_segments in groupby(segments, itemgetter(0)):
            queues = defaultdict(deque)
            for _, turn, *doc_metadata, byte_width, start, ids in run_segments:
                widened_ids = (
                    np.frombuffer(ids, f"<u{byte_width}").astype(TOKEN_DTYPE).tobytes()
                )
                queues[turn].append((doc_metadata, start, memoryview(widened_ids)))
            first_window = run * windows_per_run
            for sequence_id, token_counts in enumerate(
                islice(scheduler.rounds(first_window), windows_per_run), first_window
            ):
                yield sequence_id, *_build_sequence(
                    queues, token_counts, window, pad_id
                )

    segments = _split_by_run(
        _assign_queue_positions(
            tokenized, blocks.withColumn("turn", turn_expr), scheduler
        ),
        scheduler,
        windows_per_run,
    )
    num_runs = math.ceil(
        sum(queue.tokens for queue in scheduler.queues) / (windows_per_run * window)
    )
    num_partitions = max(
        min(get_parallelism(documents.sparkSession), num_runs),
        math.ceil(num_runs / _RUNS_PER_TASK),
        1,
    )
    partitioned = segments.repartitionById(
        num_partitions, (col("run") % num_partitions).cast("int")
    )
    return map_rows(
        partitioned.sortWithinPartitions("run", "turn", "position").drop("position"),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def _tokenize_documents(
    documents: DataFrame, encode: Encoder, end_id: int
) -> DataFrame:
    """Tokenize each document, adding its ``block`` (one per partition and source) and offset in it (``before``)."""
    max_narrow_id = np.iinfo(_NARROW_TOKEN_DTYPE).max

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_block = TaskContext.get().partitionId() << 32
        blocks = {}
        for doc_id, source, text in rows:
            ids = np.append(encode(text or ""), end_id).astype(TOKEN_DTYPE)
            if ids.max() <= max_narrow_id:
                ids = ids.astype(_NARROW_TOKEN_DTYPE)
            block, offset = blocks.get(source, (first_block + len(blocks), 0))
            blocks[source] = block, offset + len(ids)
            yield doc_id, source, block, offset, len(ids), ids.itemsize, ids.tobytes()

    texts = documents.selectExpr(
        "bigint(doc_id)", "make_valid_utf8(string(source))", "make_valid_utf8(text)"
    )
    schema = "doc_id long, source string, block long, before long, doc_tokens long, width int, ids binary"
    return map_rows(texts.toDF("doc_id", "source", "text"), tokenize, schema)


def _build_schedule(
    blocks: DataFrame, window: int, weights: Mapping[str | None, float] | None
) -> tuple[RoundRobinScheduler, Column]:
    """Return the scheduler and an expression that maps ``source`` to its queue's index in the round-robin order."""
    if weights is None:
        total_weight = blocks.agg(F.sum("tokens")).first()[0] or 0
        source_totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
        dedicated_weights = dict(
            source_totals.filter(
                col("tokens") >= -(-total_weight * _MIN_TOKENS_PER_TURN // window)
            ).collect()
        )
    else:
        normalizer = sum(weights.values()) or 1
        scaled_weights = {
            source: round(weight / normalizer * _WEIGHT_SCALE)
            for source, weight in weights.items()
        }
        total_weight = sum(scaled_weights.values())
        dedicated_weights = {
            source: weight
            for source, weight in scaled_weights.items()
            if weight * window >= _WEIGHT_SCALE * _MIN_TOKENS_PER_TURN
        }

    dedicated_sources = sorted(
        dedicated_weights, key=lambda source: (source is not None, source)
    )
    queue_cases = (
        when(col("source").eqNullSafe(source), i)
        for i, source in enumerate(dedicated_sources)
    )
    queue_id = coalesce(*queue_cases, lit(len(dedicated_sources)))
    queue_lengths = (
        blocks.withColumn("queue", queue_id)
        .groupBy("queue")
        .agg(F.sum("tokens"))
        .collect()
    )
    queue_weights = dict(
        enumerate(
            [
                *map(dedicated_weights.get, dedicated_sources),
                total_weight - sum(dedicated_weights.values()),
            ]
        )
    )
    scheduler = RoundRobinScheduler(window, dict(sorted(queue_lengths)), queue_weights)
    queue_order = lit([queue.name for queue in scheduler.queues]).cast("array<int>")
    return scheduler, (array_position(queue_order, queue_id) - 1).cast("int")


def _assign_queue_positions(
    tokenized: DataFrame, blocks: DataFrame, scheduler: RoundRobinScheduler
) -> DataFrame:
    """Add each document's queue index (``turn``) and its token offset within that queue (``position``)."""
    queue_starts = ", ".join(
        f"{start}L"
        for start in accumulate((q.tokens for q in scheduler.queues), initial=0)
    )
    running_totals = compute_running_totals(
        blocks.withColumn("end", col("tokens")), ["turn", "block"], ["end"]
    )
    block_starts = running_totals.selectExpr(
        "block", "turn", f"end - tokens - array({queue_starts})[turn] AS block_start"
    )
    return (
        Lookup.of(block_starts)
        .join(tokenized, "block")
        .withColumn("position", col("block_start") + col("before"))
    )


def _split_by_run(
    queued_docs: DataFrame, scheduler: RoundRobinScheduler, windows_per_run: int
) -> DataFrame:
    """Split documents at run boundaries, returning one segment per document and run."""
    # Cache the last run per queue, since consecutive documents almost always fall in the same run.
    run_cache = {}

    def find_run(turn: int, position: int) -> tuple[int, range]:
        """Return the run that contains this queue position and the range of positions it covers."""
        if turn not in run_cache or position not in run_cache[turn][1]:
            run = scheduler.window_of(turn, position) // windows_per_run
            bounds = (
                scheduler.state_before(run_index * windows_per_run)[0][turn]
                for run_index in (run, run + 1)
            )
            run_cache[turn] = run, range(*bounds)
        return run_cache[turn]

    def iter_splits(
        turn: int, position: int, num_tokens: int
    ) -> Iterator[tuple[int, int, int]]:
        start = 0
        while start < num_tokens:
            run, run_range = find_run(turn, position + start)
            end = min(run_range.stop - position, num_tokens)
            yield run, start, end - start
            start = end

    @arrow_udf("array<array<long>>")
    def compute_splits(
        turns: pa.Array, positions: pa.Array, token_counts: pa.Array
    ) -> pa.Array:
        doc_spans = zip(
            turns.to_pylist(), positions.to_pylist(), token_counts.to_pylist()
        )
        return pa.array(
            [list(iter_splits(*span)) for span in doc_spans],
            pa.list_(pa.list_(pa.int64())),
        )

    ids_sql = "substring(ids, int(cut[1]) * width + 1, int(cut[2]) * width)"
    segments_expr = expr(
        f"inline(transform(cuts, cut -> struct(cut[0] AS run, cut[1] AS start, {ids_sql} AS ids)))"
    )
    doc_columns = ["turn", "position", "doc_id", "source", "doc_tokens", "width"]
    segments = queued_docs.withColumn(
        "cuts", compute_splits("turn", "position", "doc_tokens")
    ).select(*doc_columns, segments_expr)
    return segments.select("run", *doc_columns, "start", "ids")


def _build_sequence(
    queues: Mapping[int, deque], token_counts: list[int], window: int, pad_id: int
) -> tuple[int, bytes, list]:
    """Build one sequence by consuming the given number of tokens from the head of each queue."""
    chunks, pieces, offset = [], [], 0
    for turn, remaining in enumerate(token_counts):
        while remaining:
            doc_metadata, start, ids = queues[turn].popleft()
            chunk = ids[: remaining * TOKEN_DTYPE.itemsize]
            rest = ids[remaining * TOKEN_DTYPE.itemsize :]
            length = len(chunk) // TOKEN_DTYPE.itemsize
            if rest:
                queues[turn].appendleft((doc_metadata, start + length, rest))
            chunks.append(chunk)
            pieces.append((*doc_metadata, start, length, offset))
            remaining = remaining - length
            offset = offset + length
    if offset < window and offset.bit_count() != 1:
        chunks.append(np.full(window - offset, pad_id, TOKEN_DTYPE).tobytes())
    return offset, b"".join(chunks), pieces
