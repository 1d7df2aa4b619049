"""Find approximate matches of known passages in a batch of texts by seed-and-extend alignment.

An inverted index maps a text's word n-grams to positions in the passages. Hits on nearby diagonals
(i.e. with a similar offset between text and passage) form a candidate. Candidates are aligned by
banded Smith-Waterman around their diagonals, vectorized across candidates.

Any number of passages may share a seed. Seed hits are processed in batches, and passages that
differ only in words absent from a text are aligned with that text only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskqueue.llm.words import Words, mix64, ranges

MATCH, MISMATCH, GAP = 2, -1, -1
# Candidate width in diagonals. The alignment band extends by the same amount on each side.
DRIFT_WORDS = 32
MAX_PASSAGE_WORDS = (1 << 20) - 3 * DRIFT_WORDS

_BAND_OFFSETS = np.arange(3 * DRIFT_WORDS)
_CANDIDATE_BATCH_SIZE = 2048
_HITS_AT_ONCE = 1 << 18
_PREFILTER_BITS = 22
# Each DP cell bit-packs its score, matched word count and start position in the text.
_SCORE, _MATCHED = 1 << 40, 1 << 20


class Alignments(NamedTuple):
    """Aligned word spans [`first`, `end`) in a batch of texts, with the passages they match."""

    passage: np.ndarray
    first: np.ndarray
    end: np.ndarray
    score: np.ndarray
    matched: np.ndarray

    def take(self, indexer: np.ndarray) -> "Alignments":
        """Select alignments by index array or boolean mask."""
        return Alignments(*(column[indexer] for column in self))


@dataclass(frozen=True)
class PassageIndex:
    """Passage word hashes, plus an inverted index from sorted seeds to passage and position."""

    hashes: np.ndarray
    bounds: np.ndarray
    seed_words: int
    seeds: np.ndarray
    seed_passages: np.ndarray
    seed_places: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls, passages: Words, seed_words: int, seed_mask: np.ndarray
    ) -> "PassageIndex":
        """Index the n-grams of `passages.ngrams(seed_words)` selected by `seed_mask`."""
        if passages.counts.max(initial=0) > MAX_PASSAGE_WORDS:
            raise ValueError(f"A passage may have at most {MAX_PASSAGE_WORDS} words")
        seeds, starts = (column[seed_mask] for column in passages.ngrams(seed_words))
        order = np.argsort(seeds)
        passage_ids = passages.owners[starts[order]]
        offsets = starts[order] - passages.bounds[passage_ids]
        prefilter = _build_prefilter(seeds)
        return cls(
            passages.hashes,
            passages.bounds,
            seed_words,
            seeds[order],
            passage_ids,
            offsets,
            prefilter,
        )

    def lengths(self, passages: np.ndarray) -> np.ndarray:
        """Return the word count of each of `passages`."""
        return self.bounds[passages + 1] - self.bounds[passages]

    def align(self, words: Words, min_hits: np.ndarray | int = 1) -> Alignments:
        """Return the best alignment of each candidate with `min_hits` (scalar or per passage)."""
        batches = [
            np.column_stack(batch) for batch in self.align_in_batches(words, min_hits)
        ]
        empty = np.empty((0, len(Alignments._fields)), np.int64)
        return Alignments(*np.unique(np.concatenate([empty, *batches]), axis=0).T)

    def align_in_batches(
        self,
        words: Words,
        min_hits: np.ndarray | int = 1,
        min_score: np.ndarray | int = 0,
    ) -> Iterator[Alignments]:
        """Yield batches of alignments reaching their passage's `min_score`; duplicates may occur."""
        min_hits, min_score = (
            np.broadcast_to(minimum, len(self.bounds) - 1)
            for minimum in (min_hits, min_score)
        )
        word_prefilter = None
        for candidates, n_hits in self._candidates(words):
            candidates = candidates[n_hits >= min_hits[candidates[:, 1]]]
            if not len(candidates):
                continue
            if word_prefilter is None:
                word_prefilter = _build_prefilter(
                    _hash_with_text_index(words.hashes, words.owners)
                )
            candidates = candidates[
                np.argsort(-self.lengths(candidates[:, 1]), kind="stable")
            ]
            upper_bounds, signatures = self._outlines(word_prefilter, *candidates.T)
            is_viable = upper_bounds >= min_score[candidates[:, 1]]
            aligned = self._align_once_each(
                words, candidates[is_viable], signatures[is_viable]
            )
            yield aligned.take(aligned.score >= min_score[aligned.passage])

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text, passage, lowest diagonal) rows with their hit counts."""
        if not len(self.seeds) or not len(words.hashes):
            return
        ngrams, ngram_starts = words.ngrams(self.seed_words)
        possible = np.flatnonzero(self.sieve.take(_prefilter_indices(ngrams)))
        low, high = (
            self.seeds.searchsorted(ngrams[possible], side)
            for side in ("left", "right")
        )
        ngram_starts = np.append(ngram_starts[possible], len(words.hashes))
        sizes = high - low
        splits = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // _HITS_AT_ONCE, prepend=-1)
        )
        shift = MAX_PASSAGE_WORDS // DRIFT_WORDS
        shape = (
            len(words.counts),
            len(self.bounds),
            shift + words.counts.max() // DRIFT_WORDS + 1,
        )
        keys, n_hits = np.empty(0, np.int64), np.empty(0)
        for start, stop in pairwise([*splits, len(sizes)]):
            entries = ranges(low[start:stop], sizes[start:stop])
            positions = np.repeat(ngram_starts[start:stop], sizes[start:stop])
            texts = words.owners[positions]
            bands = (
                positions - words.bounds[texts] - self.seed_places[entries]
            ) // DRIFT_WORDS
            hits = np.ravel_multi_index(
                (texts, self.seed_passages[entries], bands + shift), shape
            )
            keys, inverse = np.unique(np.append(keys, hits), return_inverse=True)
            n_hits = np.bincount(inverse, np.append(n_hits, np.ones(len(hits))))
            texts, passages, bands = np.unravel_index(keys, shape)
            diagonals = (bands - shift) * DRIFT_WORDS
            # Carry a candidate over to the next batch while later words can still add hits to it.
            span_ends = (
                words.bounds[texts] + diagonals + DRIFT_WORDS + self.lengths(passages)
            )
            done = np.minimum(span_ends, words.bounds[texts + 1]) <= ngram_starts[stop]
            yield np.column_stack([texts, passages, diagonals])[done], n_hits[done]
            keys, n_hits = keys[~done], n_hits[~done]

    def _outlines(
        self,
        prefilter: np.ndarray,
        texts: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's score upper bound and a signature hash of its alignment inputs.

        Both are derived from the passage words that the text may contain, according to
        `prefilter`. Candidates must be sorted by descending passage length.
        """
        lengths = self.lengths(passages)
        starts = self.bounds[passages]
        scores, upper_bounds = np.zeros((2, len(texts)), np.int64)
        signatures = _hash_with_text_index(mix64(diagonals.astype(np.uint64)), texts)
        for row in range(lengths.max(initial=0)):
            n = np.count_nonzero(lengths > row)
            word_keys = _hash_with_text_index(self.hashes[starts[:n] + row], texts[:n])
            may_match = prefilter.take(_prefilter_indices(word_keys))
            scores = np.maximum(
                scores[:n] + np.where(may_match, MATCH, max(MISMATCH, GAP)), 0
            )
            np.maximum(upper_bounds[:n], scores, out=upper_bounds[:n])
            signatures[:n] += mix64(word_keys + row) * may_match
        return upper_bounds, signatures

    def _align_once_each(
        self, words: Words, candidates: np.ndarray, signatures: np.ndarray
    ) -> Alignments:
        """Align the first candidate per signature and reuse its result for the duplicates."""
        _, indices, inverse = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        results = np.empty((len(candidates), len(Alignments._fields)), np.int64)
        for batch in np.array_split(
            np.sort(indices), len(indices) // _CANDIDATE_BATCH_SIZE + 1
        ):
            results[batch] = self._smith_waterman(words, *candidates[batch].T)
        return Alignments(*results[indices[inverse]].T)._replace(
            passage=candidates[:, 1]
        )

    def _smith_waterman(
        self,
        words: Words,
        texts: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return `Alignments` rows for candidates sorted by descending passage length."""
        lengths = self.lengths(passages)
        origins = words.bounds[texts] + diagonals - DRIFT_WORDS
        text_starts = words.bounds[texts, None]
        text_ends = words.bounds[texts + 1, None]
        cells = np.zeros((len(texts), len(_BAND_OFFSETS)), np.int64)
        best = np.zeros(len(texts), np.int64)
        best_ends = np.zeros(len(texts), np.int64)
        gap_costs = -GAP * _SCORE * _BAND_OFFSETS
        for row in range(lengths.max(initial=0)):
            n = np.count_nonzero(lengths > row)
            prev_row = cells[:n]
            positions = origins[:n, None] + row + _BAND_OFFSETS
            passage_hashes = self.hashes[self.bounds[passages[:n]] + row, None]
            is_match = words.hashes.take(positions, mode="clip") == passage_hashes
            is_match &= (positions >= text_starts[:n]) & (positions < text_ends[:n])
            cells = np.where(prev_row >= _SCORE, prev_row, row + _BAND_OFFSETS)
            cells += np.where(is_match, MATCH * _SCORE + _MATCHED, MISMATCH * _SCORE)
            np.maximum(cells[:, :-1], prev_row[:, 1:] + GAP * _SCORE, out=cells[:, :-1])
            # With linear gap costs, skipping text words reduces to a running maximum along the row.
            cells = np.maximum.accumulate(cells + gap_costs, axis=1) - gap_costs
            peaks = cells.argmax(axis=1)
            improved = np.flatnonzero(
                cells[np.arange(n), peaks] // _MATCHED > best[:n] // _MATCHED
            )
            best[improved] = cells[improved, peaks[improved]]
            best_ends[improved] = positions[improved, peaks[improved]] + 1
        best_starts = origins + best % _MATCHED
        matched = best % _SCORE // _MATCHED
        return np.column_stack(
            [passages, best_starts, best_ends, best // _SCORE, matched]
        )


def window_minima(values: np.ndarray, group_ids: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of each group's sliding-window minima; a short group is a single window."""
    is_minimum = np.zeros(len(values), bool)
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    for start, group in zip(starts, np.split(values, starts[1:]), strict=False):
        windows = np.lib.stride_tricks.sliding_window_view(
            group, min(window, len(group))
        )
        is_minimum[start + np.arange(len(windows)) + windows.argmin(axis=1)] = True
    return is_minimum


def _hash_with_text_index(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return mix64(hashes + texts.astype(np.uint64))


def _build_prefilter(hashes: np.ndarray) -> np.ndarray:
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_indices(hashes)] = True
    return prefilter


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
