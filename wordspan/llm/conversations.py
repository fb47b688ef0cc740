"""Repair conversation structure with minimum-cost edits, and record the edits in an audit string.

Spark sorts the turns, detects faults and applies the edits. Only two characters per turn are sent to Python, where
:mod:`turn_edits` selects the edits. A conversation that is too large for one row is split into parts that are
processed in parallel. Each part is summarized by its lowest-cost path between every pair of states. These summaries
determine the states at the part boundaries, so the result is identical to repairing the conversation unsplit.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
)

from wordspan.functions.arrays import evaluate_once
from wordspan.functions.text import WHITESPACE
from wordspan.llm import turn_edits
from wordspan.llm.batches import map_rows
from wordspan.llm.trails import Transition
from wordspan.llm.turn_edits import BLANK, DUPLICATE, END, SOUND, START, TRUNCATED
from wordspan.scaling.joins import Lookup, share_out, hide_partitioning
from wordspan.scaling.ordering import compute_running_totals
from wordspan.scaling.workspace import stage

_TURNS_PER_PART = 1024

_ROLE_INITIALS_SQL = "concat_ws('', transform(turns, t -> IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '?')))"
_FAULTS_SQL = f"""concat_ws('', zip_with(
    transform(turns, t -> right(btrim(t.text, '{WHITESPACE}'), 1)), repeats,
    (last, is_repeat) -> CASE WHEN last = '' THEN '{BLANK}'
                              WHEN is_repeat THEN '{DUPLICATE}'
                              WHEN last NOT IN ('.', '!', '?') THEN '{TRUNCATED}'
                              ELSE '{SOUND}' END))"""

# The audit string has one edit code per input turn, preceded by any insertions before that turn.
_OUTPUT_TURNS_SQL = """flatten(transform(regexp_extract_all(audit, 'I*[DKR]|I+', 0), (edits, i) -> transform(
    regexp_extract_all(edits, '[IKR]', 0), edit -> struct(edit, IF(edit = 'I', NULL, turns[i]) AS source))))"""

# User and assistant roles alternate, counting back from the part's last turn, which is a user turn only in exit state u.
_MESSAGES_SQL = """transform(written, (w, i) -> struct(
    w.source.turn AS turn,
    CASE WHEN w.edit = 'K' THEN w.source.role
         WHEN ((size(written) - i) % 2 = 1) = (exit = 'u') THEN 'user'
         ELSE 'assistant' END AS role,
    coalesce(w.source.text, '') AS text,
    w.edit AS edit))"""


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`, stored as ``parts`` of bounded size."""

    parts: DataFrame

    def messages(self) -> DataFrame:
        """Return the repaired turns as ``conv_id, part, place, turn, role, text, edit``.

        ``part`` and ``place`` define the turn order. An inserted turn has empty text and a null ``turn``.
        """
        exploded_df = self.parts.select(
            "conv_id", "part", posexplode("messages").alias("place", "message")
        )
        return exploded_df.select("conv_id", "part", "place", "message.*")

    def report(self) -> DataFrame:
        """Return fault counts and edits as ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

        ``gaps`` counts missing turn numbers, and is null on 64-bit overflow. ``illegal`` counts adjacent role
        pairs other than system-user, user-assistant and assistant-user.
        """
        part_summary_sql = (
            "struct(part, initials, faults, audit, first_turn, last_turn)"
        )
        boundary_overlaps_sql = (
            "size(filter(parts, (p, i) -> p.first_turn = get(parts, i - 1).last_turn))"
        )
        turn_range_sql = (
            "try_subtract(array_max(parts.last_turn), array_min(parts.first_turn))"
        )
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        return (
            self.parts.groupBy("conv_id")
            .agg(
                expr(f"sort_array(collect_list({part_summary_sql})) AS parts"),
                expr("sum(distinct_turns) AS numbered"),
                expr("sum(cost) AS cost"),
            )
            .selectExpr(
                "*",
                *(
                    f"concat_ws('', parts.{name}) AS {name}"
                    for name in ("initials", "faults", "audit")
                ),
            )
            .selectExpr(
                "conv_id",
                f"IF(numbered = 0, 0, {turn_range_sql} - (numbered - {boundary_overlaps_sql} - 1)) AS gaps",
                *(
                    f"bigint(regexp_count(faults, '{code}')) AS {name}"
                    for name, code in fault_codes.items()
                ),
                "bigint(length(initials) - 1 - regexp_count(initials, '[sa](?=u)|u(?=a)')) AS illegal",
                "cost",
                "audit",
            )
        )

    def digests(self) -> DataFrame:
        """Return ``conv_id, repaired_sha256``, the hash of the repaired turns as newline-joined ``role:text`` lines."""
        lines_col = expr(
            "binary(concat_ws('\\n', transform(messages, m -> m.role || ':' || m.text))) AS lines"
        )
        is_unsplit = (col("entry") == START) & (col("exit") == END) & (col("part") == 0)

        def hash_conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, conv_parts in groupby(parts, itemgetter(0)):
                hasher = hashlib.sha256()
                for i, text in enumerate(filter(None, map(itemgetter(2), conv_parts))):
                    hasher.update(b"\n" + text if i else text)
                yield conv_id, hasher.hexdigest()

        split_parts_df = _sort_parts(
            self.parts.filter(~is_unsplit).select("conv_id", "part", lines_col)
        )
        unsplit_digests_df = self.parts.filter(is_unsplit).select(
            "conv_id", sha2(lines_col, 256)
        )
        return map_rows(
            split_parts_df, hash_conversations, "conv_id long, repaired_sha256 string"
        ).union(unsplit_digests_df)


def repair_conversations(turns: DataFrame, part_bytes: int = 1 << 20) -> RepairResult:
    """Repair ``conv_id, turn, role, text`` rows so that each conversation's role initials match ``(s?(ua)+)?``.

    A turn is assigned the first fault that applies: blank, duplicate (same role and text as an earlier turn), or
    truncated (not ending in ``.``, ``!`` or ``?``). Keeping a turn costs 0, changing its role to user or assistant
    costs 2, deleting it 3, and inserting an empty turn 2. Blank and duplicate turns must be deleted, and retaining a
    truncated turn costs 1 extra. Ties are broken by the lexicographically smallest audit string.

    Turns are ordered by turn number (nulls first), then by role and text. A null role or text is treated as empty.
    Repeated rows count as duplicates, and all rows with a null ``conv_id`` form one conversation. Texts and
    conversations are never truncated; ``part_bytes`` bounds the work per task and does not affect the result.
    Other columns are ignored, and empty input produces no rows.
    """
    turns_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        "struct(conv_id) AS key",
        f"greatest(octet_length(role) + octet_length(text), {part_bytes // _TURNS_PER_PART + 1}L) AS size",
    )
    oversized_keys = Lookup.of(
        turns_df.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .filter(f"size > {part_bytes}")
        .select("key")
    )
    if oversized_keys.rows.isEmpty():
        return RepairResult(stage(_apply_repairs(_group_into_single_parts(turns_df))))
    unsplit_df = _group_into_single_parts(
        oversized_keys.join(turns_df, "key", "left_anti")
    )
    return RepairResult(
        stage(
            _apply_repairs(
                unsplit_df.unionByName(
                    _resolve_boundary_states(
                        _split_into_parts(
                            oversized_keys.join(turns_df, "key", "left_semi"),
                            part_bytes,
                        )
                    )
                )
            )
        )
    )


def _group_into_single_parts(turns_df: DataFrame) -> DataFrame:
    """Group each conversation into a single part, numbered 0."""
    grouped_df = turns_df.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    with_dedup_keys_df = grouped_df.select(
        "*",
        evaluate_once(expr("transform(turns, t -> (t.role, t.text))")).alias("said"),
    )
    duplicate_flags_sql = (
        "transform(said, (own, i) -> array_position(said, own) <= i) AS repeats"
    )
    parts_df = _add_part_features(
        with_dedup_keys_df.selectExpr(
            "conv_id", "0L AS part", "turns", duplicate_flags_sql
        )
    )
    return parts_df.withColumns({"entry": lit(START), "exit": lit(END)})


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts of about ``part_bytes``, with ascending positive part numbers."""
    # A unique row ID lets heavily duplicated rows spread across range partitions, which avoids skew.
    with_row_id_df = stage(
        turns_df.withColumns({"row": monotonically_increasing_id(), "end": col("size")})
    )
    with_offsets_df = compute_running_totals(
        with_row_id_df, ["conv_id", "turn", "role", "text", "row"], ["end"]
    ).withColumn(
        "said",
        struct(
            "conv_id", sha2("role", 256).alias("role"), sha2("text", 256).alias("text")
        ),
    )
    first_seen_df = (
        with_offsets_df.groupBy("said")
        .agg(F.min("end").alias("first_end"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    flagged_turn_sql = (
        "struct(end, end > first_end AS is_repeat, (turn, role, text) AS t)"
    )
    grouped_df = (
        with_offsets_df.join(hide_partitioning(first_seen_df, "said"), "said", "left")
        .groupBy("conv_id", expr(f"1 + (end - size) div {part_bytes} AS part"))
        .agg(expr(f"sort_array(collect_list({flagged_turn_sql})) AS all"))
    )
    return stage(
        _add_part_features(
            grouped_df.selectExpr(
                "conv_id", "part", "all.t AS turns", "all.is_repeat AS repeats"
            )
        )
    )


def _add_part_features(parts_df: DataFrame) -> DataFrame:
    features_sql = (
        f"inline(array(({_ROLE_INITIALS_SQL} AS initials, {_FAULTS_SQL} AS faults)))"
    )
    return parts_df.selectExpr("conv_id", "part", "turns", features_sql)


def _resolve_boundary_states(parts_df: DataFrame) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` states under the optimal repair of its conversation."""

    def summarize_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, initials, faults in rows:
            yield conv_id, part, [
                tuple(transition)
                for transition in turn_edits.compose_transitions(initials, faults)
            ]

    def assign_states(summaries: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_summaries in groupby(summaries, itemgetter(0)):
            part_numbers = []

            def iter_transitions() -> Iterator[list[Transition]]:
                for _, part, transitions in conv_summaries:
                    part_numbers.append(part)
                    yield [Transition(**transition) for transition in transitions]

            states = turn_edits.find_boundary_states(iter_transitions())
            yield from (
                ((conv_id, part), entry, exit)
                for part, entry, exit in zip(part_numbers, states, states[1:])
            )

    features_df = share_out(
        parts_df.select("conv_id", "part", "initials", "faults"), "conv_id", "part"
    )
    transitions_type = (
        "array<struct<state:string, target:string, cost:long, symbols:binary>>"
    )
    summaries_df = map_rows(
        features_df,
        summarize_parts,
        f"conv_id long, part long, moves {transitions_type}",
    )
    boundaries_df = map_rows(
        _sort_parts(summaries_df),
        assign_states,
        "key struct<conv_id:long, part:long>, entry string, exit string",
    )
    return (
        Lookup.of(boundaries_df)
        .join(parts_df.withColumn("key", struct("conv_id", "part")), "key")
        .drop("key")
    )


def _apply_repairs(parts_df: DataFrame) -> DataFrame:
    @arrow_udf("cost long, audit string")
    def choose_edits(
        initials: pa.Array,
        faults: pa.Array,
        entry_states: pa.Array,
        exit_states: pa.Array,
    ) -> pa.Array:
        input_columns = (
            column.to_pylist()
            for column in (initials, faults, entry_states, exit_states)
        )
        best_edits = list(map(cache(turn_edits.cheapest_edits), *input_columns))
        return pa.array(
            best_edits, pa.struct({"cost": pa.int64(), "audit": pa.string()})
        )

    return (
        parts_df.withColumn(
            "edits", choose_edits("initials", "faults", "entry", "exit")
        )
        .select(*parts_df.columns, "edits.*")
        .withColumn("written", evaluate_once(expr(_OUTPUT_TURNS_SQL)))
        .selectExpr(
            "*",
            f"{_MESSAGES_SQL} AS messages",
            "array_min(turns.turn) AS first_turn",
            "array_max(turns.turn) AS last_turn",
            "size(array_compact(array_distinct(turns.turn))) AS distinct_turns",
        )
        .drop("turns", "written")
    )


def _sort_parts(parts_df: DataFrame) -> DataFrame:
    return parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
