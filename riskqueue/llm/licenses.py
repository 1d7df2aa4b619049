"""Find license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the
minimum hash in each sliding window of word n-grams. An inverted index of the fingerprints is
broadcast. Where a document has enough of a template's fingerprints in the right order, a banded
alignment determines the coverage and position of the match. Fragments that continue one another
are then chained, regardless of the gap between them. No shuffle is required.

Matching ignores case, punctuation and comment markers. Null and empty texts have no matches. Rows
are scanned independently, regardless of `doc_id`, so duplicate rows produce duplicate matches. When
matches overlap, the best is kept, with ties going to the earlier template. Texts are never
truncated, and other columns are ignored.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskqueue.llm.alignment import (
    MATCH,
    MISMATCH,
    Alignments,
    PassageIndex,
    window_minima,
)
from riskqueue.llm.frames import select_id_and_text
from riskqueue.llm.license_templates import TEMPLATES
from riskqueue.llm.words import Batches, Words, map_batches, plain_words, text_blocks
from riskqueue.operators.batches import broadcast_model

FINGERPRINT_WORDS = 3
WINNOWING_WINDOW = 3
MAX_TEMPLATE_CHARACTERS = 32 << 20
# Penalty per gap in a chain, in matched words, so that scattered phrases never add up to a match.
MAX_GAP_WORDS = 8

_MATCH_DDL = "doc_id long, license string, coverage double, matched_words long, start long, end long"
_MIN_FINGERPRINT_SHARE = 0.1
# A verbatim fragment that outweighs the gap penalty has at least this many fingerprints.
_MIN_HITS_PER_FRAGMENT = (MAX_GAP_WORDS + 2 - FINGERPRINT_WORDS) // WINNOWING_WINDOW
_KEY_PHRASE_PATTERN = re.compile(r"\[(.*?)]", re.DOTALL)


@dataclass(frozen=True)
class _TemplateCatalog:
    """The template index, with each template's license, minimum hit count and key phrases."""

    index: PassageIndex
    licenses: pa.Array
    min_hits: np.ndarray
    key_phrases: list[list[bytes]]


class _AlignmentChain(NamedTuple):
    """Spans of one text that together contain `matched` words of a template, in order."""

    passage: int
    score: int
    matched: int
    stretches: tuple[slice, ...]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    partial_words: int = 64,
) -> DataFrame:
    """Return one row per match: `doc_id`, `license`, `coverage`, `matched_words`, `start`, `end`.

    `templates` are (license, text) pairs. `coverage` is the fraction of the template's words that
    were matched in order. Offsets are in code points, and `end` is exclusive.

    A match must contain the template's key phrases and reach either `min_coverage` or
    `partial_words` matched words. A match with gaps spans from its first fragment to its last.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Expected at most {MAX_TEMPLATE_CHARACTERS} characters of templates"
        )
    catalog_bc = broadcast_model(docs.sparkSession, _build_catalog(templates))
    scan_fn = partial(_scan, catalog_bc, min_coverage, partial_words)
    return map_batches(select_id_and_text(docs), scan_fn, _MATCH_DDL)


def _build_catalog(templates: Sequence[tuple[str, str]]) -> _TemplateCatalog:
    template_texts = [text for _, text in templates]
    words = Words.of(template_texts, plain_words())
    if words.counts.min(initial=FINGERPRINT_WORDS) < FINGERPRINT_WORDS:
        raise ValueError(f"A template needs at least {FINGERPRINT_WORDS} words")
    hashes, ngram_starts = words.ngrams(FINGERPRINT_WORDS)
    winnowed = window_minima(hashes, words.owners[ngram_starts], WINNOWING_WINDOW)
    index = PassageIndex.of(words, FINGERPRINT_WORDS, winnowed)
    key_phrases = [
        [
            Words.of([phrase], plain_words()).hashes.tobytes()
            for phrase in _KEY_PHRASE_PATTERN.findall(text)
        ]
        for text in template_texts
    ]
    min_hits = np.ceil(_MIN_FINGERPRINT_SHARE * np.bincount(index.seed_passages))
    min_hits = np.minimum(min_hits, _MIN_HITS_PER_FRAGMENT)
    licenses = pa.array([name for name, _ in templates], pa.string())
    return _TemplateCatalog(index, licenses, min_hits, key_phrases)


def _scan(
    shared: Broadcast, min_coverage: float, partial_words: int, batches: Batches
) -> Batches:
    catalog = shared.value
    for rows, texts in text_blocks(batches):
        words = Words.of(texts, plain_words())
        alignments = catalog.index.align(words, catalog.min_hits)
        chains = [
            *_pieces(alignments),
            *_build_chains(alignments, words, catalog.index),
        ]
        matches = _select_non_overlapping(
            chains, words, catalog, min_coverage, partial_words
        )
        starts, ends = words.spans(matches.first, matches.end)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(words.owners[matches.first]),
                "license": catalog.licenses.take(matches.passage),
                "coverage": _template_coverage(matches, catalog),
                "matched_words": matches.matched,
                "start": starts,
                "end": ends,
            }
        )


def _template_coverage(alignments: Alignments, catalog: _TemplateCatalog) -> np.ndarray:
    return alignments.matched / catalog.index.lengths(alignments.passage)


def _pieces(alignments: Alignments) -> Iterator[_AlignmentChain]:
    for passage, start, end, score, matched in np.column_stack(alignments).tolist():
        yield _AlignmentChain(passage, score, matched, (slice(start, end),))


def _build_chains(
    alignments: Alignments, words: Words, index: PassageIndex
) -> Iterator[_AlignmentChain]:
    """Yield chains that combine multiple alignments of the same template within one text."""
    candidates = alignments.take(alignments.score > MATCH * MAX_GAP_WORDS)
    sorted_fragments = _pieces(
        candidates.take(np.lexsort((candidates.end, candidates.passage)))
    )
    groups = groupby(
        sorted_fragments,
        lambda fragment: (fragment.passage, words.owners[fragment.stretches[0].start]),
    )
    for (passage, _), group in groups:
        if len(fragments := list(group)) > 1:
            template = index.hashes[index.bounds[passage] : index.bounds[passage + 1]]
            yield from _chain_fragments(fragments, words, template)


def _chain_fragments(
    fragments: list[_AlignmentChain], words: Words, template: np.ndarray
) -> Iterator[_AlignmentChain]:
    """Yield the best chain ending in each fragment, if it outscores both its prefix and the fragment.

    Fragments are processed by ascending end offset. Matched words are counted with a bit-parallel
    longest common subsequence (Hyyro, 2004), whose state has a zero bit per matched word, so
    repeated or reordered fragments never count a template word twice.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(template.tolist()):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(template)) - 1

    def advance_lcs(state: int, span: slice) -> int:
        for word in words.hashes[span].tolist():
            hits = state & match_masks.get(word, 0)
            state = ((state + hits) | (state - hits)) & full_mask
        return state

    # Among chains with the same LCS state, only the most recent one is extended.
    chains_by_state: dict[int, _AlignmentChain] = {}
    for fragment in fragments:
        (span,) = fragment.stretches
        best_chain = fragment
        best_state = advance_lcs(full_mask, span)
        for state, chain in reversed(chains_by_state.items()):
            *earlier_spans, last_span = chain.stretches
            upper_bound = chain.score + MATCH * (state.bit_count() - MAX_GAP_WORDS)
            if last_span.stop >= span.stop or upper_bound <= max(
                chain.score, best_chain.score
            ):
                continue
            new_span = slice(max(last_span.stop, span.start), span.stop)
            next_state = advance_lcs(state, new_span)
            n_new_matches = state.bit_count() - next_state.bit_count()
            n_mismatches = new_span.stop - new_span.start - n_new_matches
            score = (
                chain.score
                + MATCH * (n_new_matches - MAX_GAP_WORDS)
                + MISMATCH * n_mismatches
            )
            if score > max(chain.score, best_chain.score):
                tail = (
                    [last_span, new_span]
                    if last_span.stop < span.start
                    else [slice(last_span.start, span.stop)]
                )
                matched = len(template) - next_state.bit_count()
                best_chain = _AlignmentChain(
                    fragment.passage, score, matched, (*earlier_spans, *tail)
                )
                best_state = next_state
        chains_by_state.pop(best_state, None)
        chains_by_state[best_state] = best_chain
        if best_chain is not fragment:
            yield best_chain


def _select_non_overlapping(
    chains: list[_AlignmentChain],
    words: Words,
    catalog: _TemplateCatalog,
    min_coverage: float,
    partial_words: int,
) -> Alignments:
    """Greedily select non-overlapping matches by descending score, ranking partial matches last."""
    template_lengths = np.diff(catalog.index.bounds)

    def is_partial(chain: _AlignmentChain) -> bool:
        return chain.matched / template_lengths[chain.passage] < min_coverage

    def sort_key(chain: _AlignmentChain) -> tuple:
        coverage = chain.matched / template_lengths[chain.passage]
        return is_partial(chain), -chain.score, -coverage, chain.passage

    candidates = (
        chain
        for chain in chains
        if chain.matched >= partial_words or not is_partial(chain)
    )
    is_covered = np.zeros(len(words.hashes), bool)
    selected = []
    for passage, score, matched, spans in sorted(candidates, key=sort_key):
        positions = np.r_[spans]
        content = words.hashes[positions].tobytes()
        has_key_phrases = all(
            phrase in content for phrase in catalog.key_phrases[passage]
        )
        if has_key_phrases and not is_covered[positions].any():
            is_covered[positions] = True
            selected.append((passage, spans[0].start, spans[-1].stop, score, matched))
    return Alignments(
        *np.array(selected, np.int64).reshape(-1, len(Alignments._fields)).T
    )
