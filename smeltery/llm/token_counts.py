"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text can change how its last word is encoded, so prefix counts cannot be derived from
the tokens of the full text. However, a token sequence is a valid BPE encoding if and only if each
adjacent pair is the encoding of its own text. The last token of a prefix is therefore the unique
piece ending there that is compatible with the preceding token, and the prefix's count is the count
at that piece's start plus one.

Once the counts are stored, truncation and token budget queries are array lookups in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import attrgetter, getitem
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from smeltery.llm.arrays import chunk_slices, to_list_array, to_strings
from smeltery.llm.frames import text_or_empty
from smeltery.llm.vocabularies import broadcast_vocabulary
from smeltery.workers import ship_library

# The symbol SentencePiece uses for a space.
SPACE_MARKER = "▁"

# Per-worker cache limits for prefix states and piece pairs, about 200 MB in total.
CACHED_ENDINGS = 300_000
MAX_CACHED_PAIRS = 200_000


class _Ending(dict[str, "_Ending"]):
    """The state needed to extend a prefix. Its dict entries cache transitions by next character.

    ``tail`` is the longest suffix that could still be extended into a piece. For each position from
    its start to its end, ``last`` holds the token ending there, and ``behind`` holds the prefix's
    token count minus the count there. ``change`` is the count delta from the final character.
    """

    __slots__ = "behind", "change", "counter", "last", "tail"

    def __missing__(self, character: str) -> _Ending:
        self[character] = next_state = self.counter.step(self, character)
        return next_state


class PrefixTokenCounter:
    """Count prefix tokens for a SentencePiece BPE model with byte fallback and no normalisation.

    A transition depends only on the last few characters, so prefixes with the same suffix share
    cached states.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        # Fragments are prefixed with a sentinel that never merges, to absorb the leading space.
        self._fence = next(
            c for c in "\n\0\1" if not any(c in piece for piece in pieces)
        )
        self._fence_tokens = len(self._model.encode(self._fence))
        self._tokens = lru_cache(MAX_CACHED_PAIRS)(self._encode)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._keeps_apart)
        self._pieces = {piece for piece in pieces if len(self._encode(piece)) == 1}
        self._beginnings = {
            piece[:end] for piece in self._pieces for end in range(len(piece))
        }
        self._neighbours = {a + b for piece in self._pieces for a, b in pairwise(piece)}
        self._endings: dict[tuple, _Ending] = {}
        probe = " Two  ﬁne, unbelievably\tlengthy words\n\U0001f9ff "
        expected = [
            len(self._model.encode(probe[:end])) for end in range(len(probe) + 1)
        ]
        if self.counts(probe).tolist() != expected:
            raise ValueError(
                "This is not a BPE model with byte fallback and no normalisation"
            )

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element i is the token count of ``text[:i]``."""
        # The model prepends a space to every non-empty text.
        initial_state = self._ending("", ("",), (0,), 0)[SPACE_MARKER]
        states = accumulate(
            text.replace(" ", SPACE_MARKER), getitem, initial=initial_state
        )
        counts = np.fromiter(map(attrgetter("change"), states), np.int32).cumsum(
            dtype=np.int32
        )
        counts[0] = 0
        return counts

    def step(self, state: _Ending, character: str) -> _Ending:
        """Return the next state after appending ``character`` to the prefix."""
        tail, start = state.tail + character, 0
        while (piece := tail[start:]) != character:
            if piece in self._pieces and self._compatible(state.last[start], piece):
                break
            start += 1
        delta = len(self._tokens(piece)) - state.behind[start]

        tail_start = next(
            i for i in range(len(tail) + 1) if tail[i:] in self._beginnings
        )
        first, *rest = (*state.last, intern(piece))[tail_start:]
        # A token affects the following text only if some piece spans the boundary between them.
        first = (
            first
            if first[-1:] + tail[tail_start : tail_start + 1] in self._neighbours
            else ""
        )
        lags = (*(lag + delta for lag in state.behind[tail_start:]), 0)
        return self._ending(intern(tail[tail_start:]), (first, *rest), lags, delta)

    def _ending(self, *fields: object) -> _Ending:
        if fields not in self._endings:
            if len(self._endings) >= CACHED_ENDINGS:
                while self._endings:
                    self._endings.popitem()[1].clear()
            self._endings[fields] = state = _Ending()
            state.counter, (state.tail, state.last, state.behind, state.change) = (
                self,
                fields,
            )
        return self._endings[fields]

    def _encode(self, fragment: str) -> list[int]:
        return self._model.encode(self._fence + fragment)[self._fence_tokens :]

    def _keeps_apart(self, left: str, right: str) -> bool:
        return self._encode(left + right) == self._tokens(left) + self._tokens(right)


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> PrefixTokenCounter:
    """Return the worker process's counter, so that tasks reuse previously cached states."""
    return PrefixTokenCounter(model)


def count_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add token counts for every prefix (``prefix_tokens``) and the full ``text`` (``n_tokens``).

    Element i of the array is the token count of the first i characters. ``model_path`` points to a
    SentencePiece model, and counts match that library's, excluding BOS and EOS tokens.

    Null and empty texts produce ``[0]``. Texts are never truncated. Rows are processed
    independently, so ids and duplicates have no effect. Empty input returns an empty result.
    """
    ship_library(docs.sparkSession)
    model = broadcast_vocabulary(docs.sparkSession, model_path)

    @F.arrow_udf("array<int>")
    def prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_cached_counter(model.value)
        for batch in batches:
            for chunk in chunk_slices(batch):
                counts = [counter.counts(text) for text in to_strings(batch[chunk])]
                yield to_list_array(np.concatenate(counts), list(map(len, counts)))

    counts_df = docs.withColumn("prefix_tokens", prefix_tokens(text_or_empty()))
    return counts_df.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("bigint")
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters in ``prefix_tokens``."""
    text_length = F.array_size("prefix_tokens") - 1
    return F.get("prefix_tokens", F.least(F.lit(num_chars), text_length).cast("int"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, using ``prefix_tokens``.

    Counts can decrease when a character completes a long piece, so the search starts from the end.
    """
    size = F.array_size("prefix_tokens")
    within_budget = F.transform(
        "prefix_tokens", lambda count: count <= F.greatest(F.lit(budget), F.lit(0))
    )
    max_length = (size - F.array_position(F.reverse(within_budget), True)).cast("int")
    return F.when(F.element_at("prefix_tokens", -1) <= budget, size - 1).otherwise(
        max_length
    )


def truncated_text(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix within ``budget`` tokens, using ``prefix_tokens``."""
    return F.left("text", max_prefix_length(budget))
