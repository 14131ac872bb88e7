"""Encode batches of text as token ids."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_CACHE_SIZE = 900_000
_WORDS_PER_STEP = 10_000

# Latin letters with optional trailing punctuation, which covers nearly all Latin-script words.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*)]*)")


class TextEncoder:
    """Encode Arrow string arrays with a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids do not depend on
    its context. Each distinct word is then encoded only once, and the first 900,000 are cached.
    All other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = getattr(
            self._model, "end_of_word_suffix", None
        ) and not self._ids(" \n")
        self._spelling = self._plain_spelling() if self._by_word else {}
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_word:
            ids_per_text = pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids_per_text.values.to_numpy(), ids_per_text.offsets.to_numpy()[1:]

        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        cached_count = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words.values]))
        id_chunks = [self._word_ids]
        for start in range(cached_count, len(encoded.dictionary), _WORDS_PER_STEP):
            new_words = encoded.dictionary.slice(start, _WORDS_PER_STEP).to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                pa.array(map(self._ids_of_word, new_words), _TOKEN_IDS_TYPE)
            )
        word_ids = pa.concat_arrays(id_chunks)
        self._words, self._word_ids = (
            encoded.dictionary[:_WORD_CACHE_SIZE],
            word_ids[:_WORD_CACHE_SIZE],
        )

        ids_per_word = word_ids.take(encoded.indices[cached_count:])
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.take(words.offsets[1:]).to_numpy(),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a single word.

        Plain words skip normalisation and pre-tokenization, which cost twice as much as the model.
        """
        plain_match = self._spelling and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            return self._ids(word)
        letters, punctuation = plain_match.groups()
        tokens = self._model.tokenize(letters.translate(self._spelling))
        if punctuation:
            tokens += self._model.tokenize(punctuation)
        return [token.id for token in tokens]

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table from each plain letter to its normalised, pre-tokenized form.

        The table is empty if the tokenizer's preprocessing cannot be applied letter by letter.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        plain_chars = [
            chr(code)
            for code in range(256)
            if _PLAIN_WORD_PATTERN.fullmatch(f"a{chr(code)}")
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if None in (normalizer, pre_tokenizer) or any(
            set(token.content) <= set(plain_chars) for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = "".join(filter(str.isalpha, plain_chars))
        punctuation = "".join(char for char in plain_chars if char not in letters)
        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in letters}
        return (
            char_map
            if pre_tokenize(letters + punctuation)
            == [letters.translate(char_map), punctuation]
            else {}
        )
