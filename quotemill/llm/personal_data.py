"""Personal data (PII) detection using regular expressions and a trained tagger.

The patterns match e-mail addresses, IP addresses, card numbers and international phone numbers. The
character-level tagger adds values with a similar shape and context that the patterns miss, such as
a mistyped card number or a phone number without its country code.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    explode_outer,
    lit,
    xxhash64,
)

from quotemill.llm.arrays import apply_text_kernel, to_python_strings
from quotemill.llm.columns import pack_row, unpack_row, text_or_empty
from quotemill.llm.spans import SPANS_SCHEMA, Span, find_matching_texts
from quotemill.llm.tagger import PADDING, WINDOW_WIDTH, Tagger, encode_text, train
from quotemill.session import checkpoint, create_local_df

PII_KINDS = ("email", "ip", "card", "phone")
# Training label for text that must not be used as either a positive or a negative example.
UNCERTAIN_LABEL = "unsure"

# The first two patterns consume a failed candidate in one match, leaving the capture group empty.
# Retrying from each of its characters would take quadratic time and find no further matches.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Every match of a kind contains its prefilter pattern, so one fast scan can skip the other texts.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9][ -]?[0-9]",
    "phone": r"\+[0-9]",
}
_MIN_CARD_DIGITS = 13
# Tagged spans are extended by up to this many adjacent digits on each side.
_BOUNDARY_TOLERANCE = 3
_TRIMMED_VALUE_PATTERN = re.compile(r"[+(]?\w(?:.*\w)?", re.DOTALL)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``spans`` of ``kind``, ``start``, ``end`` and ``base``, sorted by kind and then start.

    Base spans come from the patterns and are always kept. The ``tagger`` adds spans that do not
    overlap them. Each text is processed independently and without truncation, so ids and duplicate
    rows do not affect the result. A null or empty text has no spans. An existing ``spans`` column is
    overwritten. To mask the spans, use :func:`quotemill.llm.spans.redact_spans`. Empty input returns
    no rows.
    """
    spans_col = apply_text_kernel(partial(_detect_spans, tagger=tagger), SPANS_SCHEMA)[
        "spans"
    ]
    return unpack_row(pack_row(docs, spans=spans_col), spans=col("spans"))


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return ``text`` with pattern-derived training ``spans`` for an unlabelled corpus.

    Matches that pass validation become labels. Long matches that fail it are marked as uncertain.
    """

    def label_texts(texts: pa.Array) -> dict:
        valid_spans = [[] for _ in range(len(texts))]
        uncertain_spans = [[] for _ in range(len(texts))]
        for index, span, is_valid in _find_pattern_matches(texts):
            if is_valid:
                valid_spans[index].append(span)
            elif span.end - span.start >= _MIN_CARD_DIGITS:
                uncertain_spans[index].append(span._replace(kind=UNCERTAIN_LABEL))
        return {
            "spans": [
                uncertain + valid
                for valid, uncertain in zip(valid_spans, uncertain_spans)
            ]
        }

    return docs.select(
        "text", apply_text_kernel(label_texts, SPANS_SCHEMA)["spans"].alias("spans")
    )


def train_tagger(
    labelled_df: DataFrame,
    max_texts: int = 4_000,
    steps: int = 250,
    windows_per_text: int = 16,
) -> Tagger | None:
    """Train a tagger on ``text`` and labelled ``spans``, or return None if there are no usable spans.

    Up to ``max_texts`` distinct texts are sampled by hash, round-robin across texts with each kind
    of span and texts with none, so that rare kinds are represented. Executors extract up to
    ``windows_per_text`` windows per text, covering at most a quarter as many spans, and only these
    windows are collected to the driver. Null texts and null spans are treated as empty. Where spans
    overlap, the later one takes precedence.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = zip(to_python_strings(batch["text"]), batch["spans"].to_pylist())
            windows_by_text = (
                _sample_training_windows(text, spans or [], windows_per_text)
                for text, spans in examples
            )
            windows = [
                window for text_windows in windows_by_text for window in text_windows
            ]
            yield pa.record_batch({"window": pa.array(windows, pa.binary())})

    if windows_per_text < 4:
        raise ValueError(
            "A text needs four windows for one span and its counter-examples."
        )
    examples_df = labelled_df.select(text_or_empty().alias("text"), "spans")
    sample_df = _sample_by_kind(examples_df, max_texts)
    windows = sorted(
        sample_df.mapInArrow(extract_windows, "window binary").toArrow()[0].to_pylist()
    )
    symbols, tags = (
        np.frombuffer(b"".join(windows), np.uint8)
        .reshape(-1, 2, WINDOW_WIDTH)
        .swapaxes(0, 1)
    )
    return train(symbols, tags, len(PII_KINDS), steps) if tags.any() else None


def _sample_by_kind(examples_df: DataFrame, size: int) -> DataFrame:
    """Return a sample of up to ``size`` texts, stratified by PII kind.

    Each round takes one text per kind and an equal number of texts without PII spans. When a kind
    runs out, the others fill its quota. Only hashes are sorted and collected.
    """
    text_hash = xxhash64("text")
    kind = col("kind")
    kinds = explode_outer(array_intersect("spans.kind", lit(list(PII_KINDS))))
    hashes_df = checkpoint(
        examples_df.select(text_hash.alias("draw"), kinds.alias("kind"))
    )

    def collect_smallest_hashes(condition: Column) -> list[int]:
        smallest_df = (
            hashes_df.filter(condition)
            .select("draw")
            .distinct()
            .orderBy("draw")
            .limit(size)
        )
        return smallest_df.toArrow()[0].to_pylist()

    strata, negatives = [
        collect_smallest_hashes(kind == name) for name in PII_KINDS
    ], collect_smallest_hashes(kind.isNull())
    strata += [negatives[offset :: len(PII_KINDS)] for offset in range(len(PII_KINDS))]
    interleaved = dict.fromkeys(
        h
        for round_hashes in zip_longest(*strata)
        for h in round_hashes
        if h is not None
    )
    selected_hashes_df = create_local_df(
        examples_df.sparkSession, zip(islice(interleaved, size)), "draw bigint"
    )
    sample_df = examples_df.join(
        broadcast(selected_hashes_df), text_hash == col("draw"), "left_semi"
    )
    return sample_df.groupBy("text").agg(F.max("spans").alias("spans"))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )
    digits = _extract_digits(value)
    if kind == "card":
        luhn_terms = (
            sum(divmod(int(digit) << (n % 2), 10))
            for n, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _possible_kinds(value: str) -> list[str]:
    """Return the plausible kinds for a value. The tagger detects shapes but cannot count digits."""
    n_digits = len(_extract_digits(value))
    is_number = not re.search(r"[^\W\d]", value)
    is_possible = {
        "email": "@" in value.strip("@"),
        "ip": is_number and value.count(".") == 3 and 4 <= n_digits <= 12,
        "card": is_number and n_digits >= _MIN_CARD_DIGITS,
        "phone": is_number and 7 <= n_digits <= 15,
    }
    return [kind for kind in PII_KINDS if is_possible[kind]]


def _find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, Span, bool]]:
    """Yield the text index, span and validity of each leftmost, non-overlapping match per kind."""
    for kind, pattern in _PATTERNS.items():
        for index, text in find_matching_texts(texts, _PREFILTER_PATTERNS[kind]):
            for match in pattern.finditer(text):
                if match[1]:
                    yield index, Span(kind, *match.span()), _is_valid(kind, match[0])


def _extract_additional_spans(
    text: str, tagged_spans: list[Span], base: list[Span]
) -> Iterator[Span]:
    """Subtract ``base`` from ``tagged_spans`` and yield the plausible, word-bounded remainders.

    For example, the tagger treats a card number next to an IP address as one span, and the combined
    digits are too long for the card pattern.
    """
    char_kinds = np.zeros(len(text), np.uint8)
    for span in tagged_spans:
        before = text[max(span.start - _BOUNDARY_TOLERANCE, 0) : span.start]
        after = text[span.end : span.end + _BOUNDARY_TOLERANCE]
        start = span.start - len(before) + len(before.rstrip(string.digits))
        end = span.end + len(after) - len(after.lstrip(string.digits))
        char_kinds[start:end] = PII_KINDS.index(span.kind) + 1
    for span in base:
        char_kinds[span.start : span.end] = 0
    for run in re.finditer(rb"[^\0]+", char_kinds.tobytes()):
        value_match = _TRIMMED_VALUE_PATTERN.search(text, *run.span())
        if value_match is None:
            continue
        start, end = value_match.span()
        candidate_kinds = _possible_kinds(value_match[0])
        kind = PII_KINDS[char_kinds[start] - 1]
        if candidate_kinds and not (
            text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        ):
            yield Span(
                kind if kind in candidate_kinds else candidate_kinds[0],
                start,
                end,
                base=False,
            )


def _detect_spans(texts: pa.Array, tagger: Tagger | None) -> dict:
    spans = [[] for _ in range(len(texts))]
    tagged_by_text = defaultdict(list)
    for index, span, is_valid in _find_pattern_matches(texts):
        if is_valid:
            spans[index].append(span)
    if tagger:
        strings = to_python_strings(texts)
        for index, kind_index, start, end in tagger.spans(
            [encode_text(text) for text in strings]
        ):
            tagged_by_text[index].append(Span(PII_KINDS[kind_index], start, end))
        for index, tagged_spans in tagged_by_text.items():
            spans[index] += list(
                _extract_additional_spans(strings[index], tagged_spans, spans[index])
            )
    return {
        "spans": [
            sorted(text_spans, key=lambda s: (PII_KINDS.index(s.kind), s.start))
            for text_spans in spans
        ]
    }


def _augment_format(kind: str, value: str, rng: random.Random) -> str:
    """Rewrite a value in another common format so that the tagger generalizes across formats."""
    digits = _extract_digits(value)
    separator = rng.choice(" -")
    if kind == "card":
        return separator.join(
            digits[start : start + 4] for start in range(0, len(digits), 4)
        )
    if kind == "phone":
        template = rng.choice(["{}-{}-{}", "({}) {}-{}", "{} {} {}"])
        return template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
    return value.upper()


def _sample_training_windows(
    text: str, labels: list[dict], max_windows: int
) -> Iterator[bytes]:
    """Yield up to ``max_windows`` training windows, each encoded as its symbols followed by its tags.

    Windows are sampled around labelled spans, around unlabelled digits and ``@`` signs (hard
    negatives), and at a random position.
    """
    rng = random.Random(text)
    symbols = encode_text(text)
    tags = np.zeros(len(text), np.int16)
    for label in labels:
        is_pii = label["kind"] in PII_KINDS
        tags[label["start"] : label["end"]] = (
            2 * PII_KINDS.index(label["kind"]) + 2 if is_pii else -1
        )
        tags[label["start"] : label["start"] + 1] -= is_pii

    def extract_window(
        symbols: np.ndarray, tags: np.ndarray, center: int
    ) -> Iterator[bytes]:
        window_start = (
            center
            + WINDOW_WIDTH // 2
            + rng.randrange(-WINDOW_WIDTH // 3, WINDOW_WIDTH // 3)
        )
        window_slice = slice(window_start, window_start + WINDOW_WIDTH)
        window_tags = np.pad(tags, WINDOW_WIDTH)[window_slice]
        if window_tags.min() >= 0:
            window_symbols = np.pad(symbols, WINDOW_WIDTH, constant_values=PADDING)[
                window_slice
            ]
            yield window_symbols.tobytes() + window_tags.astype(np.uint8).tobytes()

    pii_labels = [label for label in labels if label["kind"] in PII_KINDS]
    for label in rng.sample(pii_labels, min(len(pii_labels), max_windows // 4)):
        kind = label["kind"]
        start = label["start"]
        end = label["end"]
        yield from extract_window(symbols, tags, start)
        augmented_symbols = encode_text(_augment_format(kind, text[start:end], rng))
        augmented_tags = np.full(
            len(augmented_symbols), 2 * PII_KINDS.index(kind) + 2, np.int16
        )
        augmented_tags[:1] -= 1
        yield from extract_window(
            np.concatenate([symbols[:start], augmented_symbols, symbols[end:]]),
            np.concatenate([tags[:start], augmented_tags, tags[end:]]),
            start,
        )
    hard_negatives = np.flatnonzero(
        np.isin(symbols, list(b"0123456789@")) & (tags == 0)
    ).tolist()
    for center in rng.sample(
        hard_negatives, min(len(hard_negatives), max_windows // 2 - 1)
    ):
        yield from extract_window(symbols, tags, center)
    yield from extract_window(symbols, tags, rng.randrange(len(text) + 1))
