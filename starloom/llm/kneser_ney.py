"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

A character is a UTF-16 code unit, so an n-gram of up to four characters packs into 64 bits, with
the last character in the lowest bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import lookup_sorted, mix64, lengths_to_offsets

ORDER = 4
UNIT_BITS = 16
ALPHABET = 1 << UNIT_BITS
CHARACTERS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class HashTable:
    """A lookup table from n-gram to value, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashTable":
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        return lookup_sorted(self.hashes, self.values, mix64(ngrams), default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    orders: tuple[tuple[HashTable, HashTable], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the counts of distinct highest-order n-grams."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        orders = []
        for order in range(ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_ids = np.unique(ngrams >> UNIT_BITS, return_inverse=True)
            totals = np.bincount(context_ids, counts)
            num_successors = np.bincount(context_ids)
            discounted = HashTable.of(ngrams, (counts - discount) / totals[context_ids])
            orders.append(
                (discounted, HashTable.of(contexts, discount * num_successors / totals))
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(_last(ngrams, order - 1), return_counts=True)
        return cls(tuple(reversed(orders)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET)
        for order, (discounted, backoff) in enumerate(self.orders, 1):
            suffixes = _last(ngrams, order)
            probs = (
                discounted.get(suffixes, 0.0)
                + backoff.get(suffixes >> UNIT_BITS, 1.0) * probs
            )
        return probs


def iter_ngram_blocks(
    texts: Iterable[str],
) -> Iterator[tuple[np.ndarray, list[int], np.ndarray]]:
    """Yield the n-gram ending at each character of each text, in blocks of bounded size.

    Each block includes the source text index and start offset of each of its segments.
    Text is lowercased, digits are normalized to zero, and control characters to spaces.
    """
    char_map = np.arange(ALPHABET, dtype=">u2")
    char_map[: ord(" ")], char_map[ord("0") : ord("9") + 1] = ord(" "), ord("0")
    parts, text_indices, size = [], [], 0
    for index, text in enumerate(texts):
        padded = (" " * (ORDER - 1) + text.lower()).encode("utf-16-le")
        for start in range(0, len(padded) // 2 - ORDER + 1, CHARACTERS_PER_STEP):
            units = np.frombuffer(padded, "<u2")[
                start : start + CHARACTERS_PER_STEP + ORDER - 1
            ]
            parts.append(
                np.ndarray(len(units) - ORDER + 1, ">u8", char_map[units], strides=(2,))
            )
            text_indices.append(index)
            size += len(parts[-1])
            if size >= CHARACTERS_PER_STEP:
                yield _block(parts, text_indices)
                parts, text_indices, size = [], [], 0
    if parts:
        yield _block(parts, text_indices)


def _block(
    parts: list[np.ndarray], text_indices: list[int]
) -> tuple[np.ndarray, list[int], np.ndarray]:
    return (
        np.concatenate(parts, dtype=np.uint64),
        text_indices,
        lengths_to_offsets(list(map(len, parts)))[:-1],
    )


def _last(ngrams: np.ndarray, num_chars: int) -> np.ndarray:
    return ngrams & np.uint64((1 << UNIT_BITS * num_chars) - 1)
