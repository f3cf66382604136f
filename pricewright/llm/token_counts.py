"""Exact token counts for texts of any length, computed by encoding and aligning overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory, so large texts are encoded in chunks.
Chunk counts cannot simply be summed, because splitting changes the tokens near the split. Chunks are
instead merged at a *safe boundary* (a seam): a position that no token can span, whatever text comes
before or after the chunk.

- A `tokenizers` model pre-tokenizes the text into words using a regex with no lookbehind, and encodes
  each word independently. The earlier chunk is correct from its own boundary onward, except near its
  truncated end. Once the later chunk starts a word at the same offset, it matches the full-text encoding.
- A SentencePiece model has no pre-tokenization, but no piece can span two characters that are never
  adjacent in any vocabulary piece.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from pricewright.llm.arrays import find_group_bounds
from pricewright.llm.frames import (
    Batches,
    repartition_small_input,
    computed,
    require,
    with_struct_fields,
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
# Maximum lookahead of the pre-tokenizer regex past a matched word, e.g. for the suffix "'ll".
_LOOK_AHEAD_CHARS = 4
# The byte-level pre-tokenizer always ends a word where a space or line feed follows a non-whitespace character.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\s*+\S*+(?:[^ \n]\s*+\S*+)*+")
_REMEMBERED_TEXTS, _REMEMBERED_CHARS = 600_000, 40


class EncodedChunk(NamedTuple):
    """A chunk's token ids, and a map from each safe boundary (full-text offset, next token id) to its token index."""

    ids: Sequence[int]
    seams: dict[tuple[int, int], int]


class _TokenIdCache(dict[str, array]):
    """Bounded cache of token ids for short texts. There is no eviction, since frequent words appear early."""

    def __init__(self, model: tokenizers.Tokenizer):
        self._encode = model.encode_batch_fast

    def __missing__(self, text: str) -> array:
        ids = array("I", self._encode([text], add_special_tokens=False)[0].ids)
        if len(text) <= _REMEMBERED_CHARS and len(self) < _REMEMBERED_TEXTS:
            self[text] = ids
        return ids


class HuggingFaceTokenizer:
    """A Hugging Face `tokenizers` model, loaded from the bytes of its JSON file."""

    def __init__(self, model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        # A special token split across chunks is encoded as ordinary words.
        self.margin = (
            max((len(token.content) for token in added_tokens), default=0)
            + _LOOK_AHEAD_CHARS
        )
        pre_tokenizer = self._model.pre_tokenizer
        self._has_sure_seams = (
            self._model.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or re.search(r"\s", token.content)
                for token in added_tokens
            )
        )
        self._remembered = _TokenIdCache(self._model)

    def count(self, text: str) -> int:
        return sum(map(len, map(self._remembered.__getitem__, self._stretches(text))))

    def encode(self, chunk: str, offset: int) -> EncodedChunk:
        """Encode a chunk, recording safe boundaries between segments and between words in long (e.g. CJK) segments."""
        ids, boundaries = array("I"), {}
        for segment in self._stretches(chunk):
            if len(segment) <= _REMEMBERED_CHARS:
                segment_ids = self._remembered[segment]
            else:
                encoding = self._model.encode(segment, add_special_tokens=False)
                segment_ids = encoding.ids
                spans = encoding.offsets
                for i in find_group_bounds(np.array(encoding.word_ids))[1:-1].tolist():
                    boundaries[offset + spans[i][0], segment_ids[i]] = len(ids) + i
            if ids and segment_ids:
                boundaries[offset, segment_ids[0]] = len(ids)
            ids.extend(segment_ids)
            offset += len(segment)
        return EncodedChunk(ids, boundaries)

    def _stretches(self, text: str) -> list[str]:
        """Split the text at known safe boundaries. Most segments are single words, whose token ids are cached."""
        return _SAFE_BOUNDARY_PATTERN.findall(text) if self._has_sure_seams else [text]


class SentencePieceTokenizer:
    """A SentencePiece model, loaded from the bytes of its model file."""

    margin = _LOOK_AHEAD_CHARS

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self._inner_pairs = {pair for piece in pieces for pair in pairwise(piece)}

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def encode(self, chunk: str, offset: int) -> EncodedChunk:
        encoding = self._model.encode(chunk, out_type="offset_mapping")
        ids = encoding["ids"]
        pieces = encoding["pieces"]
        spans = encoding["offsets"]
        boundaries = {
            (offset + spans[i][0], ids[i]): i
            for i in range(1, len(ids))
            if spans[i][0] > spans[i - 1][0]
            and (pieces[i - 1][-1], pieces[i][0]) not in self._inner_pairs
        }
        return EncodedChunk(ids, boundaries)


TOKENIZERS_BY_SUFFIX = {".json": HuggingFaceTokenizer, ".model": SentencePieceTokenizer}


@dataclass
class _TokenizerFile:
    """A lazily loaded tokenizer. Workers reuse a broadcast across tasks, so the tokenizer and its cache persist."""

    kind: type[HuggingFaceTokenizer | SentencePieceTokenizer]
    content: bytes

    @cached_property
    def loaded(self) -> HuggingFaceTokenizer | SentencePieceTokenizer:
        return self.kind(self.content)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the token count that the tokenizer library would return for the full text.

    No BOS or EOS token is added, truncation and padding are disabled, and special tokens in the text
    get the library's default handling. Null or empty text has 0 tokens; invalid UTF-8 is replaced with
    U+FFFD. Each row is counted independently, regardless of its id. Chunk sizes affect only runtime
    and memory. The `.json` or `.model` file is read on the driver and broadcast to the executors.
    """
    model_cls = TOKENIZERS_BY_SUFFIX.get(Path(tokenizer_file).suffix)
    require(
        model_cls is not None, f"{tokenizer_file} is neither a .json nor a .model file"
    )
    require(
        min(chunk_chars, overlap_chars) >= 1,
        "chunks and overlaps must be at least one character long",
    )
    model = docs.sparkSession.sparkContext.broadcast(
        _TokenizerFile(model_cls, Path(tokenizer_file).read_bytes())
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        tokenizer = model.value.loaded

        def count_text_tokens(text: str) -> int:
            if len(text) <= chunk_chars:
                return tokenizer.count(text)
            return sum(
                map(len, encode_in_chunks(tokenizer, text, chunk_chars, overlap_chars))
            )

        for batch in batches:
            counts = [
                count_text_tokens(text.decode(errors="replace"))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    return with_struct_fields(
        repartition_small_input(docs), computed(count_batch_tokens, "n_tokens bigint")
    )


def encode_in_chunks(
    tokenizer: HuggingFaceTokenizer | SentencePieceTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> Iterator[Sequence[int]]:
    """Yield the token ids of the full text, one chunk at a time.

    If two chunks share no safe boundary, their overlap is doubled until they do. Only a segment with
    no safe boundary, such as a single very long word, therefore has to be encoded all at once.
    """
    start = 0
    stop = chunk_chars
    overlap = overlap_chars
    chunk, merge_offset, consumed_tokens = tokenizer.encode(text[:stop], 0), 0, 0
    while stop < len(text):
        next_start = max(stop - overlap, merge_offset)
        next_chunk = tokenizer.encode(text[next_start : stop + chunk_chars], next_start)
        safe_range = range(next_start + tokenizer.margin, stop - tokenizer.margin)
        boundary = max(
            (b for b in chunk.seams.keys() & next_chunk.seams if b[0] in safe_range),
            default=None,
        )
        if boundary is None:
            stop, overlap = stop + overlap, 2 * overlap
            chunk = tokenizer.encode(text[start:stop], start)
        else:
            yield chunk.ids[consumed_tokens : chunk.seams[boundary]]
            chunk, merge_offset, consumed_tokens = (
                next_chunk,
                boundary[0],
                next_chunk.seams[boundary],
            )
            start = next_start
            stop = stop + chunk_chars
            overlap = overlap_chars
    yield chunk.ids[consumed_tokens:]
