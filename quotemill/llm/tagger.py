"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Each character is encoded as the first byte of its UTF-8 form. Tags follow the BIO scheme: tag 0 is
outside any span, and span kind k has begin tag 2k + 1 and inside tag 2k + 2. Arrays are time-major
with the batch axis last, so each step is a few contiguous operations for all windows and both
directions.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quotemill.llm.arrays import run_start_mask, run_offsets

EMBEDDING, HIDDEN = 6, 8
CORE, MARGIN = 144, 24
WINDOW_WIDTH = CORE + 2 * MARGIN
# A UTF-8 continuation byte never starts a character, so it is safe to use as padding.
PADDING = 0x80
_WINDOW_BATCH_SIZE = 768
_FORBIDDEN_SCORE = -1e4


def encode_text(text: str) -> np.ndarray:
    """Encode each code point of ``text`` as its leading UTF-8 byte."""
    encoded = np.frombuffer(text.encode(), np.uint8)
    return encoded[(encoded & 0xC0) != 0x80]


def _build_character_classes() -> np.ndarray:
    """Map each byte to a character class, whose shared embedding covers unseen characters."""
    predicates = (
        bytes.islower,
        bytes.isupper,
        bytes.isdigit,
        bytes.isspace,
        bytes.isascii,
    )
    matches = np.array(
        [[check(bytes([byte])) for check in predicates] + [True] for byte in range(256)]
    )
    classes = matches.argmax(axis=1)
    classes[PADDING] = len(predicates) + 1
    return classes


_CHARACTER_CLASSES = _build_character_classes()


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF tagger with named embedding, LSTM gate, emission and transition weights."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_kinds: int, rng: np.random.Generator) -> "Tagger":
        n_tags = 2 * n_kinds + 1
        weights = {
            "classes": rng.normal(0, 1, (_CHARACTER_CLASSES.max() + 1, EMBEDDING)),
            "symbols": np.zeros((256, EMBEDDING)),
            "gates": rng.normal(0, 0.2, (2, 4 * HIDDEN, EMBEDDING + HIDDEN + 1)),
            "emit": rng.normal(0, 0.2, (n_tags, 2 * HIDDEN)),
            "prior": np.append(2.0, np.zeros(n_tags - 1))[:, None],
            "moves": np.zeros((n_tags, n_tags)),
        }
        weights["gates"][:, HIDDEN : 2 * HIDDEN, -1] = 0.5
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def transitions(self) -> np.ndarray:
        """Return tag transition scores (row to column), with invalid BIO transitions masked."""
        scores = self.weights["moves"]
        from_tag, to_tag = np.indices(scores.shape)
        allowed = (
            (to_tag == 0)
            | (to_tag % 2 == 1)
            | (from_tag == to_tag)
            | (from_tag == to_tag - 1)
        )
        return np.where(allowed, scores, _FORBIDDEN_SCORE).astype(scores.dtype)

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs, gates, cell, tanh(cell) and output of both directions per time step."""
        embedding_table = (
            self.weights["classes"][_CHARACTER_CLASSES] + self.weights["symbols"]
        ).T
        embedded = np.ascontiguousarray(embedding_table).take(windows, axis=1)
        inputs = np.zeros(
            (2, EMBEDDING + HIDDEN + 1, windows.shape[1]), embedding_table.dtype
        )
        inputs[:, -1] = 1
        cell = np.zeros_like(inputs[:, :HIDDEN])
        for time in range(len(windows)):
            inputs[0, :EMBEDDING], inputs[1, :EMBEDDING] = (
                embedded[:, time],
                embedded[:, -1 - time],
            )
            gates = self.weights["gates"] @ inputs
            np.tanh(gates, out=gates)
            # The sigmoid is a scaled and shifted tanh, so one tanh call covers all four gates.
            gates[:, : 3 * HIDDEN] += 1
            gates[:, : 3 * HIDDEN] *= 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell
            cell += input_gate * candidate
            cell_tanh = np.tanh(cell)
            output = output_gate * cell_tanh
            yield inputs, gates, cell, cell_tanh, output
            inputs[:, EMBEDDING:-1] = output

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Return the emission scores for ``windows``, with shape (time, tag, window)."""
        emission_weights = self.weights["emit"]
        states = np.empty(
            (len(windows), 2 * HIDDEN, windows.shape[1]), emission_weights.dtype
        )
        for time, (*_, output) in enumerate(self._steps(windows)):
            states[time, :HIDDEN], states[-1 - time, HIDDEN:] = output
        scores = emission_weights @ states
        scores += self.weights["prior"]
        return scores

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict]:
        """Return the mean negative log-likelihood of ``tags`` per window, and its gradients.

        Gradients are computed by backpropagation through time.
        """
        steps = [(inputs.copy(), *rest) for inputs, *rest in self._steps(windows)]
        inputs, gates, cells, cell_tanh, outputs = map(np.stack, zip(*steps))
        states = np.concatenate([outputs[:, 0], outputs[::-1, 1]], axis=1)
        scores = self.weights["emit"] @ states + self.weights["prior"]
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, self.transitions(), tags
        )
        d_scores = d_scores.astype(scores.dtype)
        d_states = self.weights["emit"].T @ d_scores
        d_outputs = np.stack([d_states[:, :HIDDEN], d_states[::-1, HIDDEN:]], axis=1)

        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        d_gates = np.concatenate(
            [candidate, prev_cells, cell_tanh, input_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, : 3 * HIDDEN] *= 2 * (gates * (1 - gates))[:, :, : 3 * HIDDEN]
        d_output_d_cell = output_gate * (1 - cell_tanh**2)
        transposed_weights = self.weights["gates"].transpose(0, 2, 1)
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_recurrent = 0
        for time in reversed(range(len(windows))):
            d_output = d_outputs[time] + d_recurrent
            d_cell = d_cell + d_output * d_output_d_cell[time]
            d_gates[time] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            d_inputs[time] = transposed_weights @ d_gates[time]
            d_cell = d_cell * forget_gate[time]
            d_recurrent = d_inputs[time, :, EMBEDDING:-1]

        d_embedded = d_inputs[:, 0, :EMBEDDING] + d_inputs[::-1, 1, :EMBEDDING]
        by_dimension = d_embedded.transpose(1, 0, 2).reshape(EMBEDDING, -1)
        d_symbols = np.stack(
            [np.bincount(windows.ravel(), row, 256) for row in by_dimension], 1
        )
        return loss, {
            "classes": np.eye(_CHARACTER_CLASSES.max() + 1)[_CHARACTER_CLASSES].T
            @ d_symbols,
            "symbols": d_symbols,
            "gates": (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
            "emit": (d_scores @ states.transpose(0, 2, 1)).sum(axis=0),
            "prior": d_scores.sum(axis=(0, 2))[:, None],
            "moves": d_transitions,
        }

    def spans(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, kind, start and end of every span in the encoded ``texts``.

        Each text is split into overlapping windows, and each window is decoded. Adjacent windows
        that contain spans are then merged: every character takes its scores from the window whose
        core contains it, and Viterbi decoding runs once over the merged scores. This avoids
        splitting spans at window boundaries.
        """
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // CORE)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        window_numbers = np.arange(len(text_ids)) - run_offsets(window_counts)[text_ids]
        text_offsets = run_offsets(window_counts * CORE + MARGIN)
        buffer = np.full(
            (window_counts * CORE + MARGIN).sum() + MARGIN, PADDING, np.uint8
        )
        for text_start, text in zip(text_offsets + MARGIN, texts):
            buffer[text_start : text_start + len(text)] = text
        window_offsets = text_offsets[text_ids] + window_numbers * CORE
        transitions = self.transitions()

        core_scores = {}
        for batch_start in range(0, len(window_offsets), _WINDOW_BATCH_SIZE):
            batch_offsets = window_offsets[
                batch_start : batch_start + _WINDOW_BATCH_SIZE
            ]
            scores = self.emissions(
                buffer[np.arange(WINDOW_WIDTH)[:, None] + batch_offsets]
            )
            for window in np.flatnonzero(_has_spans(scores, transitions)):
                core_scores[batch_start + window] = scores[
                    MARGIN:-MARGIN, :, window
                ].copy()

        matched = np.array(list(core_scores), int)
        run_starts = np.flatnonzero(
            run_start_mask(text_ids[matched], matched - np.arange(len(matched)))
        )
        runs_by_length = defaultdict(list)
        for run in np.split(matched, run_starts)[1:]:
            runs_by_length[len(run)].append(run)
        for runs in runs_by_length.values():
            scores = np.stack(
                [np.concatenate([core_scores[w] for w in r]) for r in runs], axis=2
            )
            for run, path in zip(runs, viterbi(scores, transitions).T):
                text_id = int(text_ids[run[0]])
                offset = int(window_numbers[run[0]]) * CORE
                for kind, start, end in _decode_spans(
                    path[: lengths[text_id] - offset]
                ):
                    yield text_id, kind, offset + start, offset + end


def train(
    windows: np.ndarray,
    tags: np.ndarray,
    n_kinds: int,
    steps: int,
    batch_size: int = 32,
) -> Tagger:
    """Fit a tagger to ``windows`` and ``tags`` (one row each) with Adam and learning rate decay."""
    rng = np.random.default_rng(0)
    tagger = Tagger.untrained(n_kinds, rng)
    first_moments = {
        name: np.zeros(values.shape) for name, values in tagger.weights.items()
    }
    second_moments = {
        name: np.zeros(values.shape) for name, values in tagger.weights.items()
    }
    # Balance the classes: every span kind, and windows without spans, are sampled equally often.
    strata = tags.max(axis=1)
    sample_weights = 1 / np.bincount(strata)[strata]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(windows), batch_size, p=sample_weights / sample_weights.sum()
        )
        _, gradients = tagger.loss_and_gradients(windows[batch].T, tags[batch].T)
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        learning_rate = 0.05 * min(1, 2 * (1 - step / steps) + 0.02)
        for name, values in tagger.weights.items():
            gradient = gradients[name] / max(1, grad_norm / 5)
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            values -= learning_rate * first_moments[name] / (1 - 0.9**step) / grad_rms
        # Weight decay keeps a character's embedding close to its class embedding unless the labels
        # consistently distinguish them.
        tagger.weights["symbols"] *= 1 - learning_rate / 2
    return tagger


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequences, with shape (time, sequence)."""
    best, backpointers = scores[0], []
    for step_scores in scores[1:]:
        candidates = best[:, None] + transitions[:, :, None]
        backpointers.append(candidates.argmax(axis=0))
        best = candidates.max(axis=0) + step_scores
        best -= best.max(axis=0)
    path = [best.argmax(axis=0)]
    sequence_ids = np.arange(scores.shape[2])
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1], sequence_ids])
    return np.array(path[::-1])


def _has_spans(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether each window's best path scores higher than the path with no spans."""
    best, no_span_score = scores[0], scores[0, 0]
    for step_scores in scores[1:]:
        best = (best[:, None] + transitions[:, :, None]).max(axis=0)
        best += step_scores
        no_span_score = no_span_score + transitions[0, 0] + step_scores[0]
    return best.max(axis=0) > no_span_score


def _decode_spans(path: np.ndarray) -> Iterator[tuple[int, int, int]]:
    kinds = (path + 1) // 2
    starts = np.flatnonzero(run_start_mask(kinds) | (path % 2 == 1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(path)]):
        if kinds[start]:
            yield int(kinds[start]) - 1, start, end


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(gates[..., n * HIDDEN : (n + 1) * HIDDEN, :] for n in range(4))


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean CRF loss and its gradients, using the forward-backward algorithm.

    The gradients are the expected counts minus the observed counts.
    """
    n_steps, n_tags, n_windows = scores.shape
    shifted = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, n_windows))
    incoming = 1
    for time in range(n_steps):
        forward[time] = incoming * exp_scores[time]
        scales[time] = forward[time].sum(axis=0)
        forward[time] /= scales[time]
        incoming = exp_transitions.T @ forward[time]
    exp_scores /= scales
    for time in reversed(range(n_steps - 1)):
        backward[time] = exp_transitions @ (exp_scores[time + 1] * backward[time + 1])
    one_hot = np.eye(n_tags)[tags].transpose(0, 2, 1)
    expected = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    observed = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * shifted).sum()
        - (observed * transitions).sum()
    )
    return tuple(
        total / n_windows
        for total in (loss, forward * backward - one_hot, expected - observed)
    )
