"""Test queries on the generated corpus against DuckDB reference SQL and expected invariants."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.quality_classifier import FEATURE_BITS, ngram_features
from quotemill.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import write_parquet
from tests.comparison import assert_same_rows
from tests.llm.brute_force import personal_data_in, sha256
from tests.llm.corpus import generate_text

SQL_DIR = Path(queries.__file__).with_name("sql")


@pytest.fixture
def database(data_dir):
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        ids = [
            doc_id
            for (doc_id,) in database.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
        database.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        yield database


@pytest.fixture
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, "near_duplicate_components"),
        (queries.repetition_verdicts, "repetition_counts"),
        (queries.language_model_scores, "add_one_scores"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, database, query, statement):
    expected = database.sql((SQL_DIR / f"{statement}.sql").read_text()).to_arrow_table()
    assert_same_rows(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_quality_accuracy_on_held_out_labels(spark, data_dir):
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = queries.quality_scores(spark, data_dir).where("held_out")
    rows = held_out.join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows) > 50


def test_quality_scores_correlate_with_dense_svm(spark, tmp_path):
    # Some texts are deliberately corrupted, and every held-out label is intentionally flipped.
    texts = [
        generate_text(n, 20).replace(" ", " | ", n % 3 * n // 9) for n in range(90)
    ]
    held_out = np.array([zlib.crc32(str(n).encode()) % 4 == 2 for n in range(90)])
    labels = np.array([text.count("|") < 3 for text in texts]) ^ held_out
    rows = [
        {"doc_id": n, "text": texts[n], "quality": int(labels[n])} for n in range(90)
    ]
    for name in ("documents", "labels"):
        write_parquet(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)

    features, doc_indices = ngram_features(pa.array(texts))
    feature_ids, columns = np.unique(features, return_inverse=True)
    dense = np.zeros((90, len(feature_ids)))
    dense[doc_indices, columns] = 1
    counts = np.array(
        [dense[~held_out & (labels == label)].sum(axis=0) for label in (False, True)]
    )
    totals = counts.sum(axis=1, keepdims=True)
    dense *= np.diff(np.log(counts / totals + 1 / totals.min()), axis=0)
    for group_mask in (feature_ids >> (FEATURE_BITS - 1) == group for group in (0, 1)):
        dense[:, group_mask] /= np.linalg.norm(
            dense[:, group_mask], axis=1, keepdims=True
        ).clip(1e-9)
    signed_kernel = (dense @ dense[~held_out].T + 1) * (
        signs := np.where(labels, 1, -1)[~held_out]
    )
    dual = signed_kernel[~held_out] * signs[:, None]
    multipliers = np.zeros(len(signs))
    step_size = 1 / np.linalg.norm(dual, 2)
    for _ in range(20_000):
        multipliers = (multipliers + step_size * (1 - dual @ multipliers)).clip(0, 1)

    scored = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert list(scored.held_out) == list(held_out)
    assert list(scored.predicted) == list(scored.score >= 0.7)
    log_odds = np.log(scored.score / (1 - scored.score))
    assert np.corrcoef(log_odds, signed_kernel @ multipliers)[0, 1] > 0.999


def test_decontamination_flags_all_verbatim_matches(spark, data_dir, database):
    verbatim_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    verbatim_ids = {doc_id for (doc_id,) in database.sql(verbatim_sql).fetchall()}
    flagged = (
        queries.benchmark_contamination(spark, data_dir).where("contaminated").collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in flagged}
    assert len(flagged) <= 1.1 * len(verbatim_ids)


@pytest.mark.parametrize(
    "query, plain_version, kinds",
    [
        (
            queries.personal_data_spans,
            personal_data_in,
            ("email", "ip", "card", "phone"),
        ),
    ],
)
def test_base_spans_match_reference_patterns(
    spark, data_dir, texts, query, plain_version, kinds
):
    rows = query(spark, data_dir).collect()
    n_base = 0
    n_added = 0
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_version(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert list(row[1:-1]) == [*counts, sha256(",".join(expected))]
        actual = set(row.spans.split(",")) - {""}
        assert set(expected) <= actual
        n_base = n_base + len(expected)
        n_added = n_added + len(actual) - len(expected)
    assert n_base and n_added


def test_shards_have_expected_sizes_checksums_and_slots(spark, data_dir, texts):
    rows = queries.balanced_shards(spark, data_dir).collect()
    shard_bytes = Counter()
    next_slots = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in sorted(rows, key=lambda row: row.slot):
        data = texts[row.doc_id].encode()
        slot = next_slots[row.shard]
        assert row[1:] == (
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
            row.shard,
            slot,
            None,
        )
        shard_bytes[row.shard] += row.size
        next_slots[row.shard] += 1
    assert sorted(shard_bytes) == list(range(24)) and max(
        shard_bytes.values()
    ) < 1.01 * min(shard_bytes.values())
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.without_template_lines,
        queries.temperature_mix,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, data_dir, monkeypatch, query
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    record_plan_and_checkpoint(query(spark, data_dir))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
