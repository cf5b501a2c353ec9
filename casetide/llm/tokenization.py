"""Tokenize texts with a given byte-pair encoding (BPE) vocabulary."""

import base64
import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

from casetide.llm.execution import pack_binary_array, unpack_binary_array

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on much longer runs of a single character class.
_MAX_CHUNK_LENGTH = 100_000


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, filter(None, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "corpus", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tiktoken rank file. The id after its highest rank marks end of document."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load the vocabulary at ``path``, or the default one from ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def encoding(self) -> tiktoken.Encoding:
        return _load_encoding(self.rank_file)

    @property
    def end_id(self) -> int:
        return self.encoding.max_token_value + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.rank_file).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the end offsets.

        A space next to a visible ASCII character always starts a token, so texts are split there
        and each distinct segment is encoded once. Segments over 100,000 characters are encoded in
        chunks, which still decode to the original text.
        """
        data, text_offsets = unpack_binary_array(texts, np.uint8)
        is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
        is_boundary = np.append(
            (data == 0x20) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary_array(data, boundaries).dictionary_encode()
        encode = self.encoding.encode_ordinary
        segment_tokens = [
            (
                encode(segment)
                if len(segment) <= _MAX_CHUNK_LENGTH
                else self._encode_long(segment)
            )
            for segment in segments.dictionary.cast(pa.string()).to_numpy(
                zero_copy_only=False
            )
        ]
        encoded = pa.array(
            segment_tokens, pa.list_(pa.from_numpy_dtype(self.dtype))
        ).take(segments.indices)
        end_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets[1:])
        ]
        token_ids = np.insert(encoded.flatten().to_numpy(), end_offsets, self.end_id)
        return token_ids, end_offsets + np.arange(1, len(texts) + 1)

    def _encode_long(self, segment: str) -> list[int]:
        starts = range(0, len(segment), _MAX_CHUNK_LENGTH)
        chunks = (segment[start : start + _MAX_CHUNK_LENGTH] for start in starts)
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, chunks)))
