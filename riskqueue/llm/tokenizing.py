"""Batch tokenization using a tokenizer file from the `tokenizers` library.

Special tokens are never added, and any that appear in the input are encoded as ordinary text.
"""

import json
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# GPT-2 byte-level BPE: the pre-tokenization regex, and the bytes that map to their own code point.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Lookup table of UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORD_BATCH_SIZE = 8192
_LONG_WORD_THRESHOLD = 1 << 15

type Encoder = Callable[[Sequence[str]], list[np.ndarray]]


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build a function that encodes texts as token IDs from the contents of a tokenizer file.

    Plain byte-level BPE uses a fast path that encodes each distinct word in a block once with
    `tiktoken`. It produces the same IDs several times faster.
    """
    if ranks := _byte_level_ranks(json.loads(definition)):
        encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return partial(_encode_by_word, encoding, definition)
    return partial(_encode_full_texts, _load_tokenizer(definition))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order; otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _encode_full_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[np.ndarray]:
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array(encoding.ids, np.uint32) for encoding in encodings]


def _encode_words(
    encoding: tiktoken.Encoding, definition: str, words: Sequence[str]
) -> pa.Array:
    """Encode words with `tiktoken`, falling back to `tokenizers` for very long ones.

    The fallback is needed because `tiktoken` overflows its stack on long runs of whitespace.
    """
    token_ids = [
        (
            encoding.encode_ordinary(word)
            if len(word) < _LONG_WORD_THRESHOLD
            else _load_tokenizer(definition).encode(word, add_special_tokens=False).ids
        )
        for word in words
    ]
    return pa.array(token_ids, _ID_LIST_TYPE)


def _encode_by_word(
    encoding: tiktoken.Encoding, definition: str, texts: Sequence[str]
) -> list[np.ndarray]:
    """Tokenize texts by splitting them into words and encoding each distinct word once.

    Texts are split before each space that precedes a word, since no token spans that boundary.
    """
    _, offsets, data_buffer = pa.array(texts, pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    raw_bytes = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    space_indices = np.flatnonzero(raw_bytes[:-1] == ord(" "))
    is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[raw_bytes[space_indices + 1]]
    # Don't split at the last byte of a text: the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    words = words.dictionary_encode()

    batch_starts = range(0, len(words.dictionary), _WORD_BATCH_SIZE)
    word_batches = (
        words.dictionary.slice(start, _WORD_BATCH_SIZE).to_numpy(False)
        for start in batch_starts
    )
    encoded_batches = [
        _encode_words(encoding, definition, batch) for batch in word_batches
    ]
    ids_per_word = (
        pa.chunked_array(encoded_batches, _ID_LIST_TYPE)
        .combine_chunks()
        .take(words.indices)
    )
    text_starts = ids_per_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, offsets[1:-1])
    ]
    return np.split(ids_per_word.values.to_numpy(), text_starts)
