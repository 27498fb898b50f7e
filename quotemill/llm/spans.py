"""Find, format and redact text spans. Offsets are in code points, with an exclusive end."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    substring,
    transform,
    when,
)

from quotemill.llm.arrays import to_python_strings

SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, base: boolean>>"


class Span(NamedTuple):
    """A labeled text span.

    ``base`` is true for fixed-pattern matches and false for spans added by a model or cost rule.
    """

    kind: str
    start: int
    end: int
    base: bool = True


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` for each text matching the RE2 ``pattern``, using a single scan."""
    is_match = pc.match_substring_regex(texts.cast(pa.binary()), pattern)
    indices = np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
    return zip(indices.tolist(), to_python_strings(texts.take(indices)))


def filter_base_spans(spans: Column, kind: str | None = None) -> Column:
    """Return the spans matched by the fixed patterns, optionally restricted to one ``kind``."""
    return F.filter(
        spans, lambda span: span["base"] & (span["kind"] == (kind or span["kind"]))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans merge and use the first span's kind."""
    sorted_spans = array_sort(
        transform(spans, lambda s: struct(s["start"], s["end"], s["kind"]))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted_segment = concat(preceding_text, lit("["), span["kind"], lit("]"))
        appended_text = when(span["start"] >= acc["end"], redacted_segment).otherwise(
            ""
        )
        end = greatest(acc["end"], span["end"])
        return struct(
            concat(acc["text"], appended_text).alias("text"), end.alias("end")
        )

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )
