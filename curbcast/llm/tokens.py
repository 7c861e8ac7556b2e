"""Tokenize texts into a single stream of token ids with document and sentence boundaries."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbcast.llm.buffers import get_string_buffers, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_SENTENCE_END = "[.!?。！？][\"')”]*"
_SENTENCE_BREAK = re.compile(rf"(?a){_SENTENCE_END}(?=\s)|\n")
_SPACING_PROBE = " It's  one,\ttwo.\n\n3 x\r\ny\x0b\x0cz "
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?*#$%&)"
_SPELLING_PROBE = [_LETTERS + _MARKS, *(f"Word{mark}" for mark in _MARKS)]
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 1_024


class TokenStream(NamedTuple):
    """Token ids of consecutive documents.

    ``bounds`` holds each document's start offset, then the last document's end. The first offset may be negative.
    """

    ids: np.ndarray
    doc_ids: pa.Array
    bounds: np.ndarray
    sentence_ends: np.ndarray

    def after(self, position: int) -> TokenStream:
        first_doc = np.searchsorted(self.bounds, position, "right") - 1
        sentence_ends = self.sentence_ends[self.sentence_ends > position] - position
        return TokenStream(
            self.ids[position:],
            self.doc_ids[first_doc:],
            self.bounds[first_doc:] - position,
            sentence_ends,
        )

    def followed_by(self, other: TokenStream) -> TokenStream:
        return TokenStream(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.bounds, other.bounds[1:] + len(self.ids)]),
            np.concatenate([self.sentence_ends, other.sentence_ends + len(self.ids)]),
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split Latin-letter words into an ASCII-lowercased stem and a suffix of trailing punctuation.

    Other words are returned unchanged, with an empty suffix.
    """
    stems = pc.ascii_rtrim(words, _MARKS)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return pc.if_else(is_splittable, pc.ascii_lower(stems), words), pc.if_else(
        is_splittable, suffixes, ""
    )


class Encoder:
    """Encodes texts using a ``tokenizers`` file, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Words are then encoded
    once and stored in a size-limited cache, which is several times faster. If the tokenizer is also case-insensitive
    and splits off trailing punctuation, "Word," is cached as "word" and ",". Probe strings detect these properties;
    other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        full_text_ids = np.array(
            self._tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids,
            TOKEN_ID_DTYPE,
        )
        self._by_word = full_text_ids.tobytes() == b"".join(
            self._encode_words(_SPACING_PROBE.split())
        )
        stems, suffixes = (
            self._encode_words(parts.to_pylist())
            for parts in _split_trailing_punctuation(pa.array(_SPELLING_PROBE))
        )
        self._by_stem = self._encode_words(_SPELLING_PROBE) == [
            stem + suffix for stem, suffix in zip(stems, suffixes)
        ]

    def encode(self, doc_ids: pa.Array, texts: pa.Array) -> TokenStream:
        """Encode each text and append the EOS id.

        Sentences end at line breaks and after words with sentence-final punctuation.
        """
        ids, text_ends, sentence_ends = (
            self._word_by_word if self._by_word else self._text_by_text
        )(texts)
        is_sentence_end = np.zeros(len(ids) + 1, bool)
        is_sentence_end[sentence_ends] = True
        is_sentence_end[0] = is_sentence_end[text_ends] = False
        interior_ends = np.flatnonzero(is_sentence_end)
        return TokenStream(
            np.insert(ids, text_ends, self._end_id),
            doc_ids,
            lengths_to_offsets(np.diff(text_ends, prepend=0) + 1),
            interior_ends + np.searchsorted(text_ends, interior_ends),
        )

    def _text_by_text(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sentence_ends, token_offset = [], [], 0
        for text in texts.to_pylist():
            encoded = self._tokenizer.encode(text, add_special_tokens=False)
            breaks = [match.end() for match in _SENTENCE_BREAK.finditer(text)]
            sentence_ends.append(
                token_offset
                + np.searchsorted([start for start, _ in encoded.offsets], breaks)
            )
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
            token_offset += len(encoded)
        return (
            np.concatenate(ids),
            np.cumsum([len(text_ids) for text_ids in ids]),
            np.concatenate(sentence_ends),
        )

    def _word_by_word(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.flatten())
        dict_array = words.flatten().dictionary_encode()
        data, offsets = get_string_buffers(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        word_bounds = offsets // TOKEN_ID_DTYPE.itemsize
        line_bounds = word_bounds[words.offsets.to_numpy()]
        is_sentence_end = pc.match_substring_regex(
            dict_array.dictionary, f"{_SENTENCE_END}$"
        ).to_numpy(zero_copy_only=False)
        sentence_ends = np.concatenate(
            [
                line_bounds,
                word_bounds[1:][is_sentence_end[dict_array.indices.to_numpy()]],
            ]
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            line_bounds[lines.offsets.to_numpy()[1:]],
            sentence_ends,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self._by_stem:
            return self._recalled(words)
        stems, suffixes = (
            parts.dictionary_encode() for parts in _split_trailing_punctuation(words)
        )
        ids = (
            self._recalled(dict_array.dictionary).take(dict_array.indices)
            for dict_array in (stems, suffixes)
        )
        return pc.binary_join_element_wise(*ids, pa.scalar(b"", pa.large_binary()))

    def _recalled(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = [words[index] for index in indices]
            new_ids = self._encode_words(new_words)
            for index, ids in zip(indices, new_ids):
                encoded[index] = ids
            if self._known_bytes < _MAX_CACHE_BYTES:
                self._known.update(zip(new_words, new_ids))
                self._known_bytes += (
                    sum(map(len, new_words + new_ids))
                    + len(new_words) * _BYTES_PER_ENTRY
                )
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        data = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
        byte_offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
