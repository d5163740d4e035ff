"""Executor-side encoding of texts as packed token ids, using the tokenizers library."""

from __future__ import annotations

from array import array
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from smeltery.llm.arrays import to_byte_strings, to_strings

# Entry count and word length limits that keep each worker's word cache to about 150 MB.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

_TRAILING_PUNCTUATION = b".,;:!?"


class TextEncoder:
    """Encodes full texts using ``width`` bytes per token id and appends ``end_id`` to each text."""

    def __init__(self, definition: bytes, end_id: int):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.code = (
            "H" if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self.end = array(self.code, [end_id]).tobytes()
        self.width = len(self.end)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self.ids(text) + self.end for text in to_strings(texts)]

    def ids(self, text: str) -> bytes:
        return array(
            self.code, self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class WordEncoder(dict[bytes, bytes]):
    """Word-by-word equivalent of ``TextEncoder`` for tokenizers that discard whitespace.

    The dict caches token ids by word. Most tokenization time is spent on normalisation and
    pre-tokenization. If those steps only lowercase ASCII letters and split off trailing
    punctuation, alphabetic ASCII words skip them and go directly to the model.
    """

    def __init__(self, whole: TextEncoder):
        self._whole = whole
        self._model = whole.tokenizer.model
        self.width = whole.width
        probe = "One  two,\n3 four\t"
        if whole.ids(probe) != b"".join(map(whole.ids, probe.split())):
            raise ValueError(
                "This tokenizer keeps white space, so it cannot encode by word"
            )
        added_tokens = [
            t.content.encode()
            for t in whole.tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_simple = all(
            whole.ids(f"UnQuotable{punct}")
            == self._model_ids(b"UnQuotable") + whole.ids(punct)
            for punct in _TRAILING_PUNCTUATION.decode()
        ) and not any(
            token.isalpha() or set(token) & set(_TRAILING_PUNCTUATION)
            for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = (text.split() for text in to_byte_strings(texts))
        return [
            b"".join(map(self.__getitem__, words)) + self._whole.end
            for words in word_lists
        ]

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        if self._is_simple and word.isalpha():
            ids = self._model_ids(word)
        elif self._is_simple and stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = self._whole.ids(word.decode(errors="replace"))
        if len(self) >= MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _model_ids(self, word: bytes) -> bytes:
        tokens = self._model.tokenize(word.lower().decode())
        return array(self._whole.code, [token.id for token in tokens]).tobytes()


@lru_cache(maxsize=1)
def worker_encoder(
    definition: bytes, end_id: int, by_word: bool
) -> TextEncoder | WordEncoder:
    """Return an encoder cached per worker process, so later tasks reuse its word cache."""
    text_encoder = TextEncoder(definition, end_id)
    return WordEncoder(text_encoder) if by_word else text_encoder
