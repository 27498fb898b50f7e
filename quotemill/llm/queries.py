"""Queries that apply each corpus operator to the full ``documents`` table of a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from quotemill.llm import personal_data
from quotemill.llm.columns import in_fold, text_or_empty
from quotemill.llm.decontamination import flag_contamination
from quotemill.llm.language_model import score_texts
from quotemill.llm.line_templates import drop_template_lines
from quotemill.llm.mixing import mix_sources
from quotemill.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from quotemill.llm.quality_classifier import fit_quality_model, score_quality
from quotemill.llm.repeated_passages import remove_repeated_passages
from quotemill.llm.repetition import apply_repetition_rules
from quotemill.llm.sharding import assign_shards
from quotemill.llm.spans import filter_base_spans, format_spans
from quotemill.llm.tables import read_corpus_table

N_SHARDS = 24


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _summarize_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_base_spans(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_base_spans(spans)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% similarity of their three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), config)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document."""
    docs = _read_documents(spark, data_dir)
    tagger = personal_data.train_tagger(personal_data.label_by_patterns(docs))
    return _summarize_spans(
        personal_data.find_personal_data(docs, tagger), personal_data.PII_KINDS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contamination(_read_documents(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across the corpus from each document."""
    cleaned = drop_template_lines(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter."""
    return apply_repetition_rules(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size, balancing sources with temperature sampling."""
    mixed = mix_sources(_read_documents(spark, data_dir))
    return mixed.select("doc_id", "source", "epoch", "progress", "weight")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, co-locating identical texts."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    return score_texts(_read_documents(spark, data_dir), training=~in_fold(7, 2))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the removals."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
