"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.arrays import expand_ranges, lengths_to_offsets

# Limits memory usage per tokenizer call.
WORDS_PER_CALL = 256
WORDS_PER_BATCH = 1 << 18

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
IS_PRINTABLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
IS_LETTER_LEAD_BYTE = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges a non-whitespace character with following whitespace, or a letter
    with following punctuation. Texts can therefore be split into words at these boundaries and the
    ids of the words concatenated. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(_is_safe_for_word_split(token) for token in added_tokens)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as a uint32 array. Texts must not be null."""
        if not self._by_word:
            yield from (self._ids([text.as_py()]) for text in texts)
            return
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, starts, lengths = self._encode_distinct(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        for start, end in pairwise(word_offsets):
            batches = (
                word_indices[i : min(end, i + WORDS_PER_BATCH)]
                for i in range(start, end, WORDS_PER_BATCH)
            )
            yield np.concatenate(
                [
                    ids[:0],
                    *(
                        ids[expand_ranges(starts[batch], lengths[batch])]
                        for batch in batches
                    ),
                ]
            )

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        data, offsets = _get_buffers(words)
        # Words that start with whitespace and end with non-whitespace tokenize independently when
        # concatenated, so they can be encoded as a single string.
        is_joinable = IS_WHITESPACE[data[offsets[:-1]]] & _ends_with_non_whitespace(
            data, offsets[1:]
        )
        order = np.argsort(~is_joinable, kind="stable")
        num_joinable = int(is_joinable.sum())
        ordered_words = words.take(order)
        data, offsets = _get_buffers(ordered_words)
        joined_ranges = pairwise(
            offsets[[*range(0, num_joinable, WORDS_PER_CALL), num_joinable]]
        )
        id_chunks = [
            self._ids([str(data[start:end], "utf-8")]) for start, end in joined_ranges
        ]
        for start in range(num_joinable, len(words), WORDS_PER_CALL):
            id_chunks.append(
                self._ids(ordered_words[start : start + WORDS_PER_CALL].to_pylist())
            )
        ids = np.concatenate([np.empty(0, np.uint32), *id_chunks])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        inverse_order = np.argsort(order)
        return ids, token_offsets[inverse_order], np.diff(token_offsets)[inverse_order]

    def _ids(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )


def _is_safe_for_word_split(token) -> bool:
    has_only_safe_bytes = (IS_PRINTABLE & ~IS_PUNCTUATION)[
        list(token.content.encode())
    ].all()
    return has_only_safe_bytes and not (
        token.lstrip or token.rstrip or token.single_word
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of the words in all texts, and the index of each text's first word."""
    data, offsets = _get_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero((IS_WHITESPACE | IS_PUNCTUATION)[data[2:]]) + 2
    follows_alnum = IS_ALPHANUMERIC[data[candidates - 1]]
    is_boundary[candidates] = follows_alnum | IS_WHITESPACE[
        data[candidates]
    ] & _ends_with_non_whitespace(data, candidates)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each end offset is guaranteed not to be whitespace."""
    return IS_PRINTABLE[data[ends - 1]] | IS_LETTER_LEAD_BYTE[data[ends - 2]]


def _get_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
