"""Repair chat transcripts so that user and assistant turns alternate after an optional system turn.

Spark detects the faults and applies the edits. Only one or two characters per turn are sent to
Python, where :mod:`quotemill.llm.turn_edits` selects the edits. Most conversations fit in one
*segment*. Those with many turns or a lot of text are split into several by a range sort, and each
segment is solved for every pair of start and end states. Only those sixteen costs are merged, in a
tree with bounded fan-in, to resolve the states at the segment boundaries. The result does not
depend on where a conversation is split.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    right,
    rpad,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm import turn_edits
from quotemill.llm.turn_edits import (
    AFTER_USER,
    BLANK,
    DUPLICATE,
    FINISHED,
    SOUND,
    START,
    TRUNCATED,
)
from quotemill.operators.joins import (
    broadcast_if_small,
    prepare_lookup_table,
    total_bytes,
)
from quotemill.operators.ranking import with_position
from quotemill.session import checkpoint

SEGMENT_TURNS = 512
# Maximum bytes of text in a segment, excluding its last turn.
SEGMENT_BYTES = 4 << 20
# Factor by which the run size grows at each level of the segment merge tree.
FAN_IN = 512
FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_WHITESPACE = " \t\n\v\f\r"
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_COUNT_COLUMNS = ("gaps", *FAULT_CODES, "illegal", "cost")


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the repaired turns for rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, a new ``turn`` numbered consecutively from 0, ``role``,
    ``text``, ``edit`` and ``original_turn``. Keeping a turn (``K``) costs 0, switching its role
    (``R``) costs 2, deleting it costs 3, and inserting an empty turn (``I``) costs 2. Blank turns
    and duplicates of an earlier role and text are always deleted. A retained turn that does not end
    in ``.``, ``!`` or ``?`` costs 1 more. Ties are broken by the lexicographic order of the edit
    codes. Roles are compared by their first character.

    A null role or text is treated as a single space. Turns are ordered by number (nulls first),
    then role, then text, so a repeated row is a duplicate. Rows with a null id form one
    conversation. Texts and conversations may have any length. Other columns are ignored. Empty
    input returns no rows.
    """
    message = posexplode("messages").alias("place", "message")
    return (
        _repair_segments(turns, segment_turns)
        .select("conversation.conv_id", "messages_before", message)
        .select(
            "conv_id",
            (col("messages_before") + col("place")).alias("turn"),
            "message.*",
        )
    )


def repair_report(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Report the faults and the edits made by :func:`repair_conversations` for each ``conv_id``.

    ``gaps`` counts the missing numbers between the first and last turn, and is null on 64-bit
    overflow. ``blank``, ``duplicate`` and ``truncated`` count each row's first fault, and
    ``illegal`` counts invalid role transitions between adjacent turns. ``cost`` is the total edit
    cost and ``audit`` lists the edit codes, with ``D`` for a deletion. ``repaired_sha256`` is the
    digest of the repaired turns as ``role:text`` lines. Nulls and other edge cases are handled as
    in :func:`repair_conversations`.
    """
    segments = _repair_segments(turns, segment_turns).select(
        "conversation",
        "segment",
        "is_whole",
        *_findings(),
        "cost",
        "audit",
        _format_transcript(),
    )
    digest = sha2(coalesce("transcript", lit("")), 256).alias("repaired_sha256")
    unsplit = segments.where("is_whole").select(
        "conversation", *_COUNT_COLUMNS, "audit", digest
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, group in groupby(rows, lambda row: row["conversation"]):
            yield pa.RecordBatch.from_pylist(
                [_summarize_segments(conversation, group)], arrow_schema
            )

    schema = unsplit.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    # Partial digests cannot be merged, so stream the segments through the hash in order.
    partitioned = segments.where(~col("is_whole")).repartition("conversation")
    split = partitioned.sortWithinPartitions("conversation", "segment").mapInArrow(
        summarize, schema
    )
    return unsplit.union(split).select("conversation.conv_id", *unsplit.columns[1:])


def _repair_segments(turns: DataFrame, size: int) -> DataFrame:
    """Return each segment with its edit ``cost``, ``audit`` and repaired ``messages``."""
    if size < 1:
        raise ValueError("A segment has at least one turn.")
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint").alias("turn"),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    )
    oversized = checkpoint(
        rows.groupBy("conversation")
        .agg(count("*").alias("n_turns"), F.sum(_turn_bytes()).alias("n_bytes"))
        .where((col("n_turns") > size) | (col("n_bytes") > SEGMENT_BYTES))
    )
    n_oversized, n_bytes, max_turns = oversized.agg(
        count("*"), total_bytes(oversized), F.max("n_turns")
    ).first()
    if not n_oversized:
        return _repair_unsplit_conversations(rows)
    oversized = broadcast_if_small(oversized, n_oversized, n_bytes)
    return _repair_unsplit_conversations(
        rows.join(oversized, "conversation", "left_anti")
    ).unionByName(
        _split_conversations(
            rows.join(oversized, "conversation", "left_semi"), size, max_turns
        )
    )


def _turn_bytes() -> Column:
    return octet_length("text").cast("bigint") + octet_length("role")


def _repair_unsplit_conversations(rows: DataFrame) -> DataFrame:
    def is_duplicate(index: Column) -> Column:
        return array_position("said", col("said")[index]) <= index

    grouped = (
        rows.repartition("conversation")
        .groupBy("conversation")
        .agg(sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns"))
        .withColumn("said", arrays_zip("turns.role", "turns.text"))
    )
    constants = {
        "segment": 0,
        "messages_before": 0,
        "is_whole": True,
        "start": START,
        "end": FINISHED,
    }
    segments = _with_faults(grouped, is_duplicate).withColumns(
        {name: lit(value) for name, value in constants.items()}
        | {"initial_before": lit(""), "turn_before": lit(None).cast("bigint")}
    )
    return _apply_edits(segments.drop("said"))


def _split_conversations(rows: DataFrame, size: int, max_turns: int) -> DataFrame:
    """Split conversations into blocks of ``size`` turns, then by bytes, and repair each segment.

    ``segment`` is the position of the segment's first turn.
    """
    content_hash = unhex(sha2(concat(sha2("role", 256), "text"), 256))
    hashed = rows.withColumns(
        {"wording": content_hash, "copy": monotonically_increasing_id()}
    )
    positioned = with_position(
        checkpoint(hashed), ["conversation"], [*_TURN_SORT_COLUMNS, "copy"]
    )
    duplicates = (
        positioned.groupBy("conversation", "wording")
        .agg(F.min("position").alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    entry = struct(
        "position",
        struct(*_TURN_SORT_COLUMNS).alias("turn"),
        (col("position") > col("first")).alias("was_said"),
    )
    block_window = Window.partitionBy("conversation", "block").orderBy("position")
    grouped = (
        positioned.join(
            prepare_lookup_table(duplicates), ["conversation", "wording"], "left"
        )
        .withColumn("block", expr(f"position div {size}"))
        .withColumn(
            "bytes_before", F.sum(_turn_bytes()).over(block_window) - _turn_bytes()
        )
        .groupBy(
            "conversation",
            "block",
            expr(f"bytes_before div {SEGMENT_BYTES}").alias("part"),
        )
        .agg(
            F.min("position").alias("segment"),
            sort_array(collect_list(entry)).alias("entries"),
            bool_or(col("position") + 1 == col("group_size")).alias("is_last"),
        )
        .withColumn("turns", col("entries.turn"))
        .drop("block", "part")
    )
    segments = checkpoint(
        _with_faults(grouped, lambda index: col("entries")[index]["was_said"]).drop(
            "entries"
        )
    )
    keys = ["conversation", "segment"]
    boundaries = _compute_segment_boundaries(segments, size, max_turns)
    edited = checkpoint(_apply_edits(segments.drop("is_last").join(boundaries, keys)))
    counts = edited.select(*keys, F.size("messages").cast("bigint").alias("n_messages"))
    offsets = _compute_message_offsets(counts, size * FAN_IN, max_turns)
    return edited.join(offsets, keys).withColumn("is_whole", lit(False))


def _compute_segment_boundaries(
    segments: DataFrame, size: int, max_turns: int
) -> DataFrame:
    """Return each segment's ``start`` and ``end`` states and the preceding role and turn number."""

    @arrow_udf("array<bigint>")
    def transition_costs(
        initials: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (initials, faults, is_last))
        return pa.array(map(turn_edits.crossings, *columns), pa.list_(pa.int64()))

    keys = ["conversation", "segment"]
    costs = checkpoint(
        segments.select(
            *keys,
            transition_costs("initials", "faults", "is_last").alias("weights"),
            (col("segment") + F.size("turns")).alias("next"),
            right("initials", lit(1)).alias("initial_before"),
            array_max("turns.turn").alias("turn_before"),
        )
    )
    previous = costs.drop("segment", "weights").withColumnRenamed("next", "segment")
    states = _resolve_boundary_states(
        costs.select(*keys, "weights"), size * FAN_IN, max_turns
    )
    return states.join(previous, keys, "left").fillna({"initial_before": ""})


def _assign_runs(segments: DataFrame, run_size: int) -> DataFrame:
    """Bucket segments into runs of ``run_size`` turns, adding the run's start as ``run``."""
    return segments.withColumn("run", col("segment") - col("segment") % run_size)


def _resolve_boundary_states(
    costs: DataFrame, run_size: int, max_turns: int
) -> DataFrame:
    """Return each segment's ``start`` and ``end`` states.

    A run's states are resolved recursively by treating it as a segment of the next tree level.
    """

    def merge_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("segment")
        weights = [turn_edits.merge_crossings(run["weights"].to_pylist())]
        return (
            run[:1]
            .select(keys)
            .append_column("weights", pa.array(weights, pa.list_(pa.int64())))
        )

    def resolve_run(run: pa.Table) -> pa.Table:
        run, start, end = (
            run.sort_by("segment"),
            run["start"][0].as_py(),
            run["end"][0].as_py(),
        )
        starts = turn_edits.find_segment_entry_states(
            run["weights"].to_pylist(), start, end
        )
        boundaries = run.select(keys).append_column(
            "start", pa.array(starts, pa.int32())
        )
        return boundaries.append_column("end", pa.array([*starts[1:], end], pa.int32()))

    keys = ["conversation", "segment"]
    run_keys = ["conversation", "run"]
    runs = _assign_runs(costs, run_size)
    if run_size >= max_turns:
        runs = runs.withColumns({"start": lit(START), "end": lit(FINISHED)})
    else:
        merged = checkpoint(
            runs.groupBy(run_keys).applyInArrow(merge_run, costs.schema.toNullable())
        )
        run_states = _resolve_boundary_states(merged, run_size * FAN_IN, max_turns)
        runs = runs.join(run_states.withColumnRenamed("segment", "run"), run_keys)
    schema = (
        costs.select(keys)
        .schema.toNullable()
        .add("start", "integer")
        .add("end", "integer")
    )
    return runs.groupBy(run_keys).applyInArrow(resolve_run, schema)


def _compute_message_offsets(
    counts: DataFrame, run_size: int, max_turns: int
) -> DataFrame:
    """Compute ``messages_before`` as a hierarchical exclusive prefix sum of ``n_messages``."""
    run_keys = ["conversation", "run"]
    runs = _assign_runs(counts, run_size)
    if run_size >= max_turns:
        runs = runs.withColumn("messages_before", lit(0))
    else:
        totals = runs.groupBy(run_keys).agg(F.sum("n_messages").alias("n_messages"))
        run_offsets = _compute_message_offsets(
            totals.withColumnRenamed("run", "segment"), run_size * FAN_IN, max_turns
        )
        runs = runs.join(run_offsets.withColumnRenamed("segment", "run"), run_keys)
    running_total = F.sum("n_messages").over(
        Window.partitionBy(run_keys).orderBy("segment")
    )
    offset = col("messages_before") + running_total - col("n_messages")
    return runs.select("conversation", "segment", offset.alias("messages_before"))


def _with_faults(
    segments: DataFrame, is_duplicate: Callable[[Column], Column]
) -> DataFrame:
    """Add the role ``initials`` and ``faults`` strings, each with one character per turn."""

    def fault_code(turn: Column, index: Column) -> Column:
        trimmed = rtrim(turn["text"], lit(_WHITESPACE))
        is_complete = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        return (
            when(~turn["text"].rlike(f"[^{_WHITESPACE}]"), BLANK)
            .when(is_duplicate(index), DUPLICATE)
            .when(~is_complete, TRUNCATED)
            .otherwise(SOUND)
        )

    initials = transform("turns.role", lambda role: rpad(role, 1, " "))
    return segments.withColumns(
        {
            "initials": array_join(initials, ""),
            "faults": array_join(transform("turns", fault_code), ""),
        }
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    plan_type = StructType.fromDDL(
        "cost bigint, audit string, steps array<struct<edit: string, at: int, role: string>>"
    )
    arrow_type = pa.struct(to_arrow_schema(plan_type))

    @arrow_udf(plan_type)
    def plan_udf(
        initials: pa.Array, faults: pa.Array, start: pa.Array, end: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (initials, faults, start, end))
        return pa.array(map(cache(_plan_edits), *columns), arrow_type)

    def build_message(step: Column) -> Column:
        turn = get("turns", step["at"])
        return struct(
            coalesce(step["role"], turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
            turn["turn"].alias("original_turn"),
        )

    return (
        segments.withColumn("plan", plan_udf("initials", "faults", "start", "end"))
        .select("*", "plan.cost", "plan.audit")
        .withColumn("messages", transform("plan.steps", build_message))
        .drop("plan")
    )


def _plan_edits(
    initials: str, faults: str, start: int, end: int
) -> tuple[int, str, list[tuple]]:
    """Return the cost, the audit and an (edit, source index, new role) step per repaired turn."""
    cost, audit = turn_edits.find_min_cost_edits(initials, faults, end)[start]
    steps = []
    index = 0
    expects_user = start != AFTER_USER
    for edit in audit:
        expected_role = "user" if expects_user else "assistant"
        if edit != "D":
            steps.append(
                (
                    edit,
                    None if edit == "I" else index,
                    None if edit == "K" else expected_role,
                )
            )
            expects_user = not expects_user or (edit == "K" and initials[index] == "s")
        index += edit != "I"
    return cost, audit, steps


def _findings() -> list[Column]:
    """Return a segment's fault counts, including the transition from the previous segment."""
    turn_numbers = array_distinct(
        array_compact(array_append("turns.turn", col("turn_before")))
    )
    span = array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers)
    role_sequence = concat("initial_before", "initials")
    return [
        coalesce(span + 1 - F.size(turn_numbers), lit(0))
        .try_cast("bigint")
        .alias("gaps"),
        *(
            regexp_count("faults", lit(code)).cast("bigint").alias(name)
            for name, code in FAULT_CODES.items()
        ),
        regexp_count(role_sequence, lit("(?s)(?!su|ua|au).(?=.)"))
        .cast("bigint")
        .alias("illegal"),
    ]


def _format_transcript() -> Column:
    """Format a segment's repaired turns as ``role:text`` lines, or null if none remain."""
    lines = transform(
        "messages", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    joined = when(F.size("messages") > 0, array_join(lines, "\n"))
    return joined.cast("binary").alias("transcript")


def _summarize_segments(conversation: dict, segments: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        for name in _COUNT_COLUMNS:
            counts[name] += 2**63 if segment[name] is None else segment[name]
        audits.append(segment["audit"])
        if segment["transcript"] is not None:
            digest.update(separator + segment["transcript"])
            separator = b"\n"
    return {
        name: total if total < 2**63 else None for name, total in counts.items()
    } | {
        "conversation": conversation,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
