"""Temperature sampling: flatten the token distribution across sources and resample the corpus.

A source's weight is its token share raised to an exponent between 0 and 1, then normalised. Its
documents are hashed into blocks, and its token quota is filled from a new permutation of the blocks
in each epoch. A source with n documents has about sqrt(n) blocks of sqrt(n) documents, so neither
permuting the blocks nor splitting the final partial block sends a large source to a single task.
Implemented entirely with DataFrame operations.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from quotemill.llm.columns import pack_row, unpack_row, text_or_empty, split_words
from quotemill.operators.joins import prepare_lookup_table
from quotemill.session import checkpoint

# Each pass over the sources evaluates all midpoints of six bisection steps at once.
_STEPS_PER_PASS, _PASSES = 6, 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the data mixture.

    ``target_entropy`` is the entropy of the weights as a fraction of the entropy of uniform
    weights. No source is sampled for more than ``max_epochs`` epochs, even if that means missing
    the target. ``budget`` is the output size as a multiple of the corpus token count, where tokens
    are words.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and within reach of max_epochs."
            )


def compute_source_weights(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the ``tokens``, ``exponent``, ``weight`` and ``quota`` for each ``source``."""
    sources = _compute_weights_and_quotas(_with_token_counts(docs, mixture), mixture)
    return sources.select("origin.source", "tokens", "exponent", "weight", "quota")


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Resample rows to match the source weights, adding ``epoch``, ``progress`` and ``weight``.

    A row appears once for each time it is sampled, and ``epoch`` numbers those repeats from 0.
    ``progress`` is the fraction of the source's quota consumed before the row's block, so reading
    the output in that order maintains the weights throughout. Each source meets its quota to within
    half a document; documents are never truncated.

    A null source is treated like any other. Null and blank texts count as zero tokens and are
    sampled with their block, but a source with no tokens is excluded. Rows with the same id
    (including null) and text are sampled together. Sampling is deterministic for a given input and
    seed. Existing columns with the same names as the outputs are overwritten. Empty input returns
    no rows.
    """
    doc_sizes = _with_token_counts(docs, mixture)
    sources = prepare_lookup_table(_compute_weights_and_quotas(doc_sizes, mixture))
    schedule = prepare_lookup_table(
        _build_sampling_schedule(_assign_blocks(doc_sizes, sources), mixture)
    )
    packed = _assign_blocks(
        pack_row(docs, origin=struct("source"), draw=_sampling_hash(mixture)), sources
    )
    sampled = packed.join(schedule, ["origin", "block"]).filter(
        col("draw") <= col("last_draw")
    )
    return unpack_row(
        sampled, **{name: col(name) for name in ("epoch", "progress", "weight")}
    )


def _sampling_hash(mixture: MixtureConfig) -> Column:
    return xxhash64(lit(mixture.seed), "doc_id", text_or_empty())


def _with_token_counts(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each document's ``origin``, sampling hash (``draw``) and token count (``size``).

    ``origin`` wraps the source in a struct to make it a null-safe join key.
    """
    token_count = F.size(split_words(text_or_empty())).cast("bigint")
    return checkpoint(
        docs.select(struct("source"), _sampling_hash(mixture), token_count).toDF(
            "origin", "draw", "size"
        )
    )


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(sources, "origin").withColumn("block", pmod("draw", "blocks"))


def _compute_weights_and_quotas(
    doc_sizes: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    n_blocks = ceil(sqrt(count("*"))).alias("blocks")
    sources = checkpoint(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("tokens"), n_blocks)
        .filter("tokens > 0")
    )
    total_tokens, exponent, scale = 0, 1.0, 1.0
    if not sources.isEmpty():
        total_tokens = sources.agg(F.sum("tokens")).first()[0]
        exponent, scale = _bisect_exponent(
            sources.select((col("tokens") / total_tokens).alias("share")), mixture
        )
    weight = F.pow(col("tokens") / total_tokens, exponent) / scale
    quota = least(
        F.round(weight * (mixture.budget * total_tokens)),
        floor(col("tokens") * mixture.max_epochs),
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("bigint")}
    )


def _bisect_exponent(shares: DataFrame, mixture: MixtureConfig) -> tuple[float, float]:
    """Find the exponent by bisection and return it with the weights' normalising constant.

    Entropy and repetition both decrease as the exponent increases. The result is the largest
    exponent that meets the target entropy or the smallest that satisfies ``max_epochs``, whichever
    is greater.
    """
    low, high, share = 0.0, 1.0, col("share")
    raw_weight = F.pow(share, col("exponent"))
    for _ in range(_PASSES):
        n_intervals = 2**_STEPS_PER_PASS
        grid = [
            low + (high - low) * step / n_intervals for step in range(n_intervals + 1)
        ]
        entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
            raw_weight
        )
        epochs = mixture.budget * F.max(raw_weight / share) / F.sum(raw_weight)
        candidates = sorted(
            shares.withColumn("exponent", explode(lit(grid)))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("scale"),
                (
                    entropy + _ROUNDING_TOLERANCE
                    >= mixture.target_entropy * log(count("*"))
                ).alias("even"),
                (epochs > mixture.max_epochs + _ROUNDING_TOLERANCE).alias("repetitive"),
            )
            .collect()
        )
        lower_index = max(
            (i for i, row in enumerate(candidates) if row.even or row.repetitive),
            default=0,
        )
        lower = candidates[lower_index]
        upper = candidates[min(lower_index + 1, n_intervals)]
        low, high = lower.exponent, upper.exponent
        if math.isclose(low, high):
            break
    best = upper if lower.repetitive else lower
    return best.exponent, best.scale


def _build_sampling_schedule(doc_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each ``block`` and ``epoch`` within the quota, with its hash cutoff ``last_draw``."""
    tokens, quota, size, offset = map(col, ("tokens", "quota", "size", "before"))
    permutation_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(mixture.seed), "origin", "epoch", "block"), "block"
    )
    epochs = sequence(lit(0), ceil(quota / tokens).cast("int") - 1)
    blocks = checkpoint(
        doc_sizes.filter(quota > 0)
        .groupBy("origin", "tokens", "quota", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "before",
            col("epoch") * tokens + F.sum(size).over(permutation_window) - size,
        )
        .filter((offset < quota) | (offset + size <= quota))
        .withColumn("progress", offset / quota)
    )
    key_cols = ["origin", "block", "epoch", "progress"]
    full_blocks = blocks.filter(offset + size <= quota).select(
        *key_cols, lit(2**63 - 1).alias("last_draw")
    )
    boundary_blocks = blocks.filter(offset + size > quota).select(*key_cols, "before")
    hash_window = Window.partitionBy("origin").orderBy("draw")
    partial_blocks = (
        doc_sizes.join(prepare_lookup_table(boundary_blocks), ["origin", "block"])
        .groupBy(*key_cols, "before", "quota", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("midpoint", offset + F.sum(size).over(hash_window) - size / 2)
        .filter(col("midpoint") <= quota)
        .groupBy(*key_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
    return full_blocks.unionByName(partial_blocks)
