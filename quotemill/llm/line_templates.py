"""Detect boilerplate lines with a fixed-depth log-template tree (Drain; He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens. Tokens containing a digit are
masked as variables up front. The remaining tokens are ranked by support: the number of lines in the
leaf with that token at that position. A line's *core* is the smallest set of its top-ranked tokens
that meets the similarity threshold. Lines with the same core share a template, such as
``Last updated by <*> on <*>``, regardless of how often the variable values repeat. Drain learns
templates incrementally, whereas this ranking is independent of input order. Implemented entirely
with DataFrame operations.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.columns import pack_row, text_digest, unpack_row, split_words
from quotemill.operators.joins import broadcast_if_small, prepare_lookup_table
from quotemill.session import checkpoint, checkpoint_with_metrics, new_scratch_path

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template extraction and boilerplate detection.

    ``depth`` is the number of leading tokens that determine the leaf. A template must retain at
    least a ``min_similarity`` fraction of its line's digit-free tokens and occur in at least
    ``min_texts`` distinct texts. Duplicate texts count once; removing them is left to document
    deduplication.
    """

    depth: int = 3
    min_similarity: float = 0.7
    min_texts: int = 3


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` removes and its ``texts`` count."""
    occurrences = _aggregate_line_occurrences(docs, tree)
    members = occurrences.join(
        _assign_template_members(occurrences, tree), "wording_key"
    )
    template_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    sorted_tokens = sort_array(collect_list(struct("at", "token")))
    templates = (
        members.select("core", "wording")
        .distinct()
        .select("core", posexplode(split("wording", " ")).alias("at", "token"))
        .groupBy("core", "at")
        .agg(template_token.alias("token"))
        .groupBy("core")
        .agg(array_join(sorted_tokens["token"], " ").alias("template"))
    )
    return _filter_recurring(
        members.join(checkpoint(templates), "core"), tree, "template"
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching a recurring template from ``text`` and add ``n_dropped_lines``.

    A text made up mostly of such lines is treated as a near-duplicate. A template that appears in a
    near-duplicate and would not recur without the near-duplicates is body content rather than
    boilerplate, so it is preserved in the text with the lowest id that contains it. A text with
    only null ids sorts first.

    Lines are split on ``\\n``. Retained lines keep their order and whitespace, and blank lines are
    never removed. A null text stays null, and a text containing only boilerplate becomes empty.
    There is no limit on line length, and a line that repeats only within one text is retained.
    Every row is returned, and identical texts get identical results. An existing
    ``n_dropped_lines`` column is overwritten. Empty input returns no rows.
    """
    occurrences = _aggregate_line_occurrences(docs, tree)
    members = _assign_template_members(occurrences, tree)
    cores = members.groupBy("wording_key").agg(collect_set("core").alias("cores"))
    is_near_duplicate = 2 * F.sum("bytes").over(Window.partitionBy("digest")) > col(
        "text_bytes"
    )
    recurring = checkpoint(
        occurrences.join(prepare_lookup_table(cores), "wording_key").select(
            "digest", "first_id", "cores", "numbers", is_near_duplicate.alias("is_copy")
        )
    )
    is_protected = forall("cores", lambda core: array_contains("body", core))
    dropped_lines, (n_dropped,) = checkpoint_with_metrics(
        recurring.join(_find_protected_cores(recurring, tree), "digest", "left")
        .filter(~coalesce(is_protected, lit(False)))
        .groupBy("digest")
        .agg(flatten(collect_list("numbers")).alias("dropped")),
        F.sum(size("dropped")),
    )
    joined = pack_row(docs, digest=text_digest()).join(
        broadcast_if_small(dropped_lines, n_dropped or 0), "digest", "left"
    )
    text = col("row.text")
    has_dropped_lines = col("dropped").isNotNull()
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return unpack_row(
        joined.withColumn("lines", when(has_dropped_lines, split(text, "\n"))),
        text=when(has_dropped_lines, cleaned_text).otherwise(text),
        n_dropped_lines=when(has_dropped_lines, size("dropped")).otherwise(0),
    )


def _find_protected_cores(recurring: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return, per text ``digest``, the near-duplicate ``body`` cores to preserve in that text."""
    text_cores = recurring.select(
        explode("cores").alias("core"), "first_id", "digest", "is_copy"
    )
    is_body = bool_or("is_copy") & (count_if(~col("is_copy")) < tree.min_texts)
    return (
        text_cores.distinct()
        .groupBy("core")
        .agg(
            F.min(struct("first_id", "digest")).alias("first"), is_body.alias("is_body")
        )
        .filter("is_body")
        .groupBy("first.digest")
        .agg(collect_list("core").alias("body"))
    )


def _mask_numeric_tokens(tokens: Column) -> Column:
    """Replace tokens containing a digit with wildcards, unless every token in the line has one."""
    has_word = exists("tokens", lambda token: ~token.rlike("[0-9]"))
    masked = transform(tokens, lambda t: when(t.rlike("[0-9]"), WILDCARD).otherwise(t))
    return when(has_word, masked).otherwise(tokens)


def _explode_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    leading_tokens = _mask_numeric_tokens(F.slice("tokens", 1, tree.depth))
    doc_cols = ("digest", "doc_id", "text_bytes")
    return (
        docs.select(text_digest(), "doc_id", octet_length("text"), "text")
        .toDF(*doc_cols, "text")
        .select(*doc_cols, posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumns(
            {"tokens": split_words(col("line")), "bytes": octet_length("line")}
        )
        .drop("line")
        .withColumn("leaf", xxhash64(size("tokens"), leading_tokens))
    )


def _aggregate_line_occurrences(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Aggregate line ``numbers`` and ``bytes`` by text ``digest``, ``leaf`` and ``wording``.

    A ``wording`` is a line with its numeric tokens masked. Leaves with fewer than ``min_texts``
    lines cannot contain a recurring template and are filtered out first. This excludes most leaves,
    so for most lines only the 8-byte leaf hash is shuffled.
    """
    lines = _explode_lines(docs, tree)
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= tree.min_texts)
        .select("leaf")
    )
    return checkpoint(
        lines.join(prepare_lookup_table(frequent_leaves), "leaf")
        .groupBy(
            "digest",
            "leaf",
            array_join(_mask_numeric_tokens(col("tokens")), " ").alias("wording"),
        )
        .agg(
            collect_set("number").alias("numbers"),
            (F.max("bytes").cast("bigint") * size(collect_set("number"))).alias(
                "bytes"
            ),
            F.max("text_bytes").alias("text_bytes"),
            F.min("doc_id").alias("first_id"),
        )
        .withColumn("wording_key", xxhash64("wording"))
    )


def _explode_fields(wordings: DataFrame) -> DataFrame:
    """Return one ``field`` per unmasked token, with ``placed`` false (no template assigned yet)."""
    tokens = split("wording", " ")
    size_cols = {"size": size(tokens), "n_words": size(array_remove(tokens, WILDCARD))}
    return (
        wordings.withColumns(size_cols)
        .select(
            "leaf",
            "wording_key",
            "count",
            *size_cols,
            posexplode(tokens).alias("at", "token"),
        )
        .filter(col("token") != WILDCARD)
        .withColumns({"field": xxhash64("leaf", "at", "token"), "placed": lit(False)})
        .drop("token")
    )


def _assign_template_members(occurrences: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each ``wording_key`` to each of its cores that occurs in at least ``min_texts`` texts.

    Variable values of a frequent template can outrank the constant tokens of a rare template in the
    same leaf. Assigned wordings are therefore pruned to their core, and the leaf is re-ranked until
    no more wordings are assigned.
    """
    wordings = checkpoint(occurrences.groupBy("leaf", "wording_key", "wording").count())
    fields = _explode_fields(wordings)
    assignments = []
    rank = struct((-col("support")).alias("rarity"), "at")
    while True:
        support = fields.groupBy("field").agg(F.sum("count").alias("support"))
        frequent_fields = prepare_lookup_table(
            support.filter(col("support") >= tree.min_texts)
        )
        ranked_fields = fields.join(frequent_fields, "field").withColumn("rank", rank)
        cores = checkpoint(_generate_candidate_cores(ranked_fields, tree))
        core_occurrences = occurrences.join(cores, "wording_key")
        recurring_cores = prepare_lookup_table(
            _filter_recurring(core_occurrences, tree, "core")
        )
        cores_with_counts = checkpoint(cores.join(recurring_cores, "core", "left"))
        is_recurring = col("texts").isNotNull()
        assignments.append(
            cores_with_counts.filter(is_recurring).select("wording_key", "core")
        )

        cutoffs = cores_with_counts.groupBy("leaf", "wording_key").agg(
            F.min(when(is_recurring, col("rank"))).alias("cut"),
            F.max("placed").alias("placed"),
        )
        has_cutoff = col("cut").isNotNull()
        unassigned_by_leaf = cutoffs.filter(~col("placed")).groupBy("leaf")
        unconverged = unassigned_by_leaf.agg(
            (F.max(has_cutoff) & ~F.min(has_cutoff)).alias("open")
        ).filter("open")
        active_leaves = checkpoint(unconverged.select("leaf"))
        if not (n_leaves := active_leaves.count()):
            return reduce(lambda acc, df: acc.union(df), assignments)
        fields = _stored(
            ranked_fields.join(broadcast_if_small(active_leaves, n_leaves), "leaf")
            .join(cutoffs.select("wording_key", "cut"), "wording_key")
            .filter(~has_cutoff | (col("rank") <= col("cut")))
            .withColumn("placed", col("placed") | has_cutoff)
            .select(*fields.columns)
        )


def _generate_candidate_cores(
    ranked_fields: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each candidate ``core`` of a wording with the ``rank`` of its last field.

    A wording with masked tokens also generates longer cores, so that it can match wordings that
    have ordinary words in those positions.
    """
    rank_window = Window.partitionBy("wording_key").orderBy("rank")
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    length = col("length")
    return (
        ranked_fields.withColumns(
            {
                "length": row_number().over(rank_window),
                "core": bit_xor("field").over(cumulative_window),
            }
        )
        .filter(length / col("n_words") >= tree.min_similarity)
        .filter((length == 1) | ((length - 1) / col("size") < tree.min_similarity))
        .select("leaf", "wording_key", "placed", "core", "rank")
    )


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to reset its size estimate.

    A checkpoint would preserve the estimate, which grows multiplicatively with each iteration.
    """
    spark = df.sparkSession
    df.write.parquet(path := new_scratch_path(spark))
    return spark.read.schema(df.schema).parquet(path)


def _filter_recurring(lines: DataFrame, tree: TemplateTree, key: str) -> DataFrame:
    text_count = count_distinct("digest").alias("texts")
    return lines.groupBy(key).agg(text_count).filter(col("texts") >= tree.min_texts)
