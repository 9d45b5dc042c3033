"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy.

The gates use piecewise linear hard sigmoid and hard tanh activations, and the cell state is
clipped, which makes inference cheap enough to run on a full corpus. Arrays are laid out as
[time, ..., batch]. Tag 0 means outside any entity, and tag k + 1 means inside an entity of kind k.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import find_run_starts

NON_ASCII, PADDING = 128, 129
EMBEDDING, HIDDEN = 7, 8
# Each window scores its central STRIDE characters, with MARGIN characters of context on each side.
STRIDE, MARGIN = 448, 32
WINDOWS_PER_BATCH = 1024
# Maximum score gap, in log-odds, between a candidate path and the best path.
SCORE_MARGIN = 2.0
TRAINING_WINDOW, TRAINING_BATCH = 96, 64
LEARNING_RATE = 0.02


class Entity(NamedTuple):
    """A span of code points, end exclusive, and the index of its kind."""

    start: int
    end: int
    kind: int


LabelledText = tuple[str, Sequence[Entity]]


class Weights(NamedTuple):
    """`gates` and `output` have one matrix per direction; the last column of `gates` is the bias."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """Finds entities in texts of any length."""

    weights: Weights

    @classmethod
    def train(
        cls,
        examples: Sequence[LabelledText],
        num_kinds: int,
        num_steps: int,
        seed: int = 0,
    ) -> "Tagger":
        """Train with Adam to maximise the CRF likelihood of random windows of the examples."""
        rng = np.random.default_rng(seed)
        weights = init_weights(num_kinds + 1, rng)
        encoded = [_encode_example(*example) for example in examples]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        for step in range(1, num_steps + 1):
            _, gradients = compute_loss_and_gradients(
                weights, *_sample_training_batch(encoded, rng)
            )
            norm = max(
                1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            )
            lr = LEARNING_RATE * min(1.0, step / 20, 2.5 * (1 - step / num_steps))
            for param, gradient, (mean, mean_sq) in zip(
                weights, gradients, moments, strict=True
            ):
                mean += 0.1 * (gradient / norm - mean)
                mean_sq += 0.02 * (np.square(gradient / norm) - mean_sq)
                param -= (
                    lr
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.98**step)) + 1e-8)
                )
        return cls(weights)

    def find(self, texts: Sequence[str]) -> list[list[Entity]]:
        """Return the entities in each text.

        Overlapping windows are scored and decoded in batches, and each character is assigned to the
        window whose central region contains it. Its scores are kept if that window's best path, or
        one within SCORE_MARGIN of it, tags it as part of an entity. Each contiguous run of these
        candidates is then decoded in a single Viterbi pass, regardless of window boundaries.
        """
        entities: list[list[Entity]] = [[] for _ in texts]
        candidates = list(self._contested(texts))
        if not candidates:
            return entities
        text_indices, positions, scores = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        run_starts = find_run_starts(
            (text_indices << 32) + positions - np.arange(len(positions))
        )
        for start, end in pairwise([*run_starts, len(positions)]):
            tags = viterbi_decode(scores[start:end], self.weights.transitions)
            entities[text_indices[start]] += tags_to_entities(
                tags, int(positions[start])
            )
        return entities

    def _contested(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, positions and scores of characters that may be in an entity."""
        windows = _iter_windows(texts)
        while batch := list(islice(windows, WINDOWS_PER_BATCH)):
            text_indices, starts, lengths, char_ids = map(
                np.array, zip(*batch, strict=True)
            )
            scores = emission_scores(self.weights, char_ids.T)
            max_marginals = compute_max_marginals(scores, self.weights.transitions)[
                MARGIN:-MARGIN
            ]
            is_candidate = (
                max_marginals[:, 1:].max(axis=1) + SCORE_MARGIN >= max_marginals[:, 0]
            )
            window, offset = np.nonzero(
                is_candidate.T & (np.arange(STRIDE) < lengths[:, None])
            )
            yield text_indices[window], starts[window] + offset, scores[
                MARGIN + offset, :, window
            ]


def init_weights(num_tags: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights, with a forget gate bias of 1."""
    gates = rng.normal(0, 0.25, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gates[:, :, -1] = np.repeat([0, 1, 0, 0], HIDDEN)
    params = (
        rng.normal(0, 0.3, (EMBEDDING, PADDING + 1)),
        gates,
        rng.normal(0, 0.3, (2, num_tags, HIDDEN)),
        np.zeros((num_tags, 1)),
        np.zeros((num_tags, num_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def encode_text(text: str) -> np.ndarray:
    """Map each code point to its input character id."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), NON_ASCII).astype(
        np.uint8
    )


def emission_scores(
    weights: Weights, char_ids: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute emission scores [time, tag, batch] for `char_ids` [time, batch].

    If `tape` is given, the activations needed for backpropagation are appended to it.
    """
    seq_len, batch_size = char_ids.shape
    # The hard sigmoid is clip(x / 4 + 1 / 2, 0, 1). Fold its scale and offset into the weights.
    gate_weights = weights.gates.copy()
    gate_weights[:, : 3 * HIDDEN] /= 4
    gate_weights[:, : 3 * HIDDEN, -1] += 0.5
    inputs = np.zeros((2, HIDDEN + EMBEDDING + 1, batch_size), gate_weights.dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, :HIDDEN]
    cell = np.zeros((2, HIDDEN, batch_size), gate_weights.dtype)
    scores = np.empty(
        (seq_len, 2, len(weights.transitions), batch_size), gate_weights.dtype
    )
    embedded = weights.embedding.take(char_ids, axis=1)
    for t in range(seq_len):
        inputs[0, HIDDEN:-1], inputs[1, HIDDEN:-1] = embedded[:, t], embedded[:, -1 - t]
        gates = (gate_weights @ inputs).reshape(2, 4, HIDDEN, batch_size).swapaxes(0, 1)
        gates[:3].clip(0, 1, out=gates[:3])
        gates[3].clip(-1, 1, out=gates[3])
        input_gate, forget_gate, output_gate, candidate = gates
        prev_cell = cell
        cell = (forget_gate * cell + input_gate * candidate).clip(-1, 1)
        if tape is not None:
            tape.append((inputs.copy(), gates, prev_cell, cell))
        np.multiply(output_gate, cell, out=hidden)
        np.matmul(weights.output, hidden, out=scores[t])
    return scores[:, 0] + scores[::-1, 1] + weights.output_bias


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log likelihood of `tags` [time, batch] and its gradients."""
    tape: list = []
    loss, d_scores, d_transitions = _crf_loss(
        emission_scores(weights, char_ids, tape), weights.transitions, tags
    )
    d_bidir_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
        weights.gates.dtype
    )
    inputs, gates, prev_cell, cell = map(np.stack, zip(*tape, strict=True))
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    local_grads = np.concatenate(
        [
            candidate * ((0 < input_gate) & (input_gate < 1)) / 4,
            prev_cell * ((0 < forget_gate) & (forget_gate < 1)) / 4,
            cell * ((0 < output_gate) & (output_gate < 1)) / 4,
            input_gate * (np.abs(candidate) < 1),
        ],
        axis=2,
    )
    d_hidden = weights.output.mT @ d_bidir_scores
    is_unclipped = np.abs(cell) < 1
    d_gates = np.empty_like(local_grads)
    d_inputs = np.empty_like(inputs)
    d_hidden_next, d_cell = 0, 0
    for t in reversed(range(len(char_ids))):
        d_out = d_hidden[t] + d_hidden_next
        d_cell = (d_cell + d_out * output_gate[t]) * is_unclipped[t]
        d_gates[t] = (
            np.concatenate([d_cell, d_cell, d_out, d_cell], axis=1) * local_grads[t]
        )
        d_inputs[t] = weights.gates.mT @ d_gates[t]
        d_hidden_next = d_inputs[t, :, :HIDDEN]
        d_cell = d_cell * forget_gate[t]
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, HIDDEN:-1].swapaxes(0, 1)
    return loss, Weights(
        np.stack(
            [
                np.bincount(char_ids.ravel(), grad.ravel(), PADDING + 1)
                for grad in d_embedded
            ]
        ),
        (d_gates @ inputs.mT).sum(axis=0),
        (d_bidir_scores @ (output_gate * cell).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def compute_max_marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the score of the best complete path through each time step and tag, per window."""
    bidir_transitions = np.stack([transitions, transitions.T], axis=1)[
        ..., None
    ].repeat(scores.shape[2], 3)
    messages = np.zeros((len(scores), *bidir_transitions.shape[1:]), scores.dtype)
    path_scores = np.empty_like(bidir_transitions)
    bidir_scores = np.stack([scores, scores[::-1]], axis=1)
    for t in range(1, len(scores)):
        np.copyto(
            path_scores,
            (messages[t - 1] + bidir_scores[t - 1]).swapaxes(0, 1)[:, :, None],
        )
        path_scores += bidir_transitions
        path_scores.max(axis=0, out=messages[t])
    return messages[:, 0] + scores + messages[::-1, 1]


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the best tag sequence for `scores` [time, tag], assuming tag 0 before and after it."""
    best_scores = transitions[0] + scores[0].astype(float)
    backpointers = []
    for emission in scores[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + emission
    path = [int((best_scores + transitions[:, 0]).argmax())]
    for prev_tags in reversed(backpointers):
        path.append(int(prev_tags[path[-1]]))
    return path[::-1]


def tags_to_entities(tags: Sequence[int], offset: int = 0) -> list[Entity]:
    """Convert a tag sequence starting at position `offset` to entity spans."""
    runs = pairwise([*find_run_starts(np.array(tags)).tolist(), len(tags)])
    return [
        Entity(offset + start, offset + end, tags[start] - 1)
        for start, end in runs
        if tags[start]
    ]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients with the forward-backward algorithm."""
    seq_len, num_tags, batch_size = scores.shape
    scores = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        unscaled = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    exp_scores /= scales
    for t in range(seq_len - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(float)
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected = exp_transitions * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum() - (scores * one_hot).sum() - (transitions * observed).sum()
    )
    return (
        loss / batch_size,
        (forward * backward - one_hot) / batch_size,
        (expected - observed) / batch_size,
    )


def _encode_example(
    text: str, entities: Sequence[Entity]
) -> tuple[np.ndarray, np.ndarray]:
    padding = MARGIN // 2, max(MARGIN // 2, TRAINING_WINDOW - len(text))
    tags = np.zeros(len(text), np.uint8)
    for start, end, kind in entities:
        tags[start:end] = kind + 1
    return np.pad(encode_text(text), padding, constant_values=PADDING), np.pad(
        tags, padding
    )


def _sample_training_batch(
    encoded: Sequence[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
) -> np.ndarray:
    windows = []
    for index in rng.integers(len(encoded), size=TRAINING_BATCH):
        start = rng.integers(len(encoded[index][0]) - TRAINING_WINDOW + 1)
        windows.append(
            [array[start : start + TRAINING_WINDOW] for array in encoded[index]]
        )
    return np.array(windows).transpose(1, 2, 0)


def _iter_windows(texts: Sequence[str]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield (text index, central region start, remaining text length, character ids) per window."""
    for text_index, text in enumerate(texts):
        padded = np.full(len(text) + STRIDE + 2 * MARGIN, PADDING, np.uint8)
        padded[MARGIN : MARGIN + len(text)] = encode_text(text)
        for start in range(0, len(text), STRIDE):
            yield text_index, start, len(text) - start, padded[
                start : start + STRIDE + 2 * MARGIN
            ]
