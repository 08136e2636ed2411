"""Vectorized word extraction and feature hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickertide.llm.batches import to_code_points

FEATURE_BITS = 17
_AFFIX_LENGTHS = (2, 3, 4)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, each with a code identifying its set of languages."""

    words: np.ndarray
    listed_in: np.ndarray

    @classmethod
    def of_frequent(
        cls, words_by_language: Sequence[np.ndarray], top_n: int
    ) -> Lexicon:
        """Build a lexicon of each language's ``top_n`` most frequent words seen more than once."""
        codes = {0: 0}
        for language_id, hashes in enumerate(words_by_language, start=1):
            words, counts = np.unique(hashes, return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[
                : min(top_n, (counts > 1).sum())
            ]
            for word in words[top_indices].tolist():
                codes[word] = (codes.get(word, 0) * _HASH_BASE + language_id) % 2**64
        return cls(*np.array(sorted(codes.items()), np.uint64).T.copy())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's language set code, or 0 if the word is not in the lexicon."""
        indices = self.words.searchsorted(hashes, "right") - 1
        return self.listed_in[indices] * (self.words[indices] == hashes)


class Words:
    """The lowercased words (runs of letters and combining marks) in a batch of texts.

    ``per_text`` holds word counts; ``starts`` and ``ends`` are word offsets within each text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._chars = chars = _normalize_chars(
            to_code_points(" ".join(["", *texts, ""]))
        )
        self._firsts, self._stops = (
            np.flatnonzero(np.diff(chars != 0)).reshape(-1, 2).T + 1
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.per_text = np.diff(self._firsts.searchsorted(text_starts))
        self.lengths = self._stops - self._firsts
        self.starts = self._firsts - np.repeat(text_starts[:-1], self.per_text)
        self.ends = self.starts + self.lengths
        self._sums = np.cumsum(
            chars * np.full(len(chars), _HASH_BASE, np.uint64).cumprod()
        )
        self._shifts = np.full(
            len(chars), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hash(self._firsts, self._stops)

    def letter_features(self) -> Iterator[np.ndarray]:
        """Yield hashed character unigrams, bigrams and trigrams, including word boundaries."""
        positions = np.flatnonzero(self._chars)
        ngram = np.uint64(0)
        for feature_type, char_indices in enumerate(
            (positions, positions + 1, positions - 1)
        ):
            ngram = ngram << np.uint64(21) | self._chars[char_indices]
            yield _hash_to_bucket(ngram, feature_type)

    def word_features(self, lexicon: Lexicon) -> Iterator[np.ndarray]:
        """Yield hashed features for each word, its language set, and its prefixes and suffixes."""
        starts = self._firsts
        ends = self._stops
        word_hashes = self.hashes()
        yield _hash_to_bucket(word_hashes, 3)
        yield _hash_to_bucket(lexicon.look_up(word_hashes), 4)
        for length in _AFFIX_LENGTHS:
            affix_lengths = np.minimum(self.lengths, length)
            yield _hash_to_bucket(
                self._hash(starts, starts + affix_lengths), 10 + length
            )
            yield _hash_to_bucket(self._hash(ends - affix_lengths, ends), 20 + length)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent polynomial hash of each range from prefix sums."""
        return (self._sums[ends - 1] - self._sums[starts - 1]) * self._shifts[starts]


def _normalize_chars(chars: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and map all other characters to 0."""
    lookup = np.zeros(chars.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(chars)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(chars)


def _hash_to_bucket(values: np.ndarray, feature_type: int) -> np.ndarray:
    mixed = values + np.uint64((feature_type + 1) * _HASH_BASE % 2**64)
    mixed *= np.uint64(_HASH_MULTIPLIER)
    mixed >>= np.uint64(64 - FEATURE_BITS)
    return mixed.view(np.int64)
