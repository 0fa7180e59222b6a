"""A byte-level BPE tokenizer, loaded from a published rank file."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from barlake.llm.batches import get_bytes_and_offsets, counts_to_offsets, chunk_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that this tokenizer family applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE is quadratic in the length of an unbroken run, so text is chunked at word boundaries.
# Tokens are unaffected, except in runs of over 4,096 characters, which are split.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?:(?<=\S)(?=[ \n])|\Z)|.{1,4096}", re.DOTALL)
_LONG_WORD_BYTES = 4096
# Leading bytes of all UTF-8 whitespace. A space followed by any other byte always starts a token.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Splitting uses many times a text's size in memory, so each batch is processed in slices.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """Holds a rank file's contents and is serialized with tasks, so executors need no copy."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load the rank file at ``path``, defaulting to ``DEFAULT_RANK_FILE`` in $TOKENIZER_DIR."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    @property
    def end_token(self) -> int:
        """The end-of-document and padding token, which is the first id after the ranks."""
        return len(self.rank_file.splitlines())

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_token)

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a text and appends the end token. Build one per task."""
        encode = self._encoding().encode_ordinary
        end_token = self.end_token
        return lambda text: [
            *chain.from_iterable(map(encode, _CHUNK_PATTERN.findall(text))),
            end_token,
        ]

    def batch_encoder(self) -> Callable[[pa.Array], pa.ChunkedArray]:
        """Like ``encoder``, for an array of non-null texts. Each distinct word is encoded once.

        A text's token ids are independent of the rest of the batch and have dtype ``id_type``.
        """
        encode_words = self._word_encoder()
        end_token = self.end_token
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))

        def gather_ids(
            encoded: pa.ListArray, indices: np.ndarray, starts: np.ndarray
        ) -> pa.Array:
            word_tokens = encoded.take(indices)
            offsets = word_tokens.offsets.to_numpy()[starts]
            ids = np.insert(word_tokens.flatten().to_numpy(), offsets[1:], end_token)
            return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

        def encode(texts: pa.Array) -> pa.ChunkedArray:
            words, slices = _distinct_words(texts)
            encoded = encode_words(words)
            return pa.chunked_array(
                [gather_ids(encoded, *chunk) for chunk in slices], list_type
            )

        return encode

    def batch_counter(self) -> Callable[[pa.Array], pa.ChunkedArray]:
        """Return a function that counts ``batch_encoder`` tokens without building per-text ids."""
        encode_words = self._word_encoder()

        def count_tokens(texts: pa.Array) -> pa.ChunkedArray:
            words, slices = _distinct_words(texts)
            counts = encode_words(words).value_lengths().to_numpy()
            totals = [
                np.diff(counts_to_offsets(counts[indices])[starts]) + 1
                for indices, starts in slices
            ]
            return pa.chunked_array(totals, pa.int64())

        return count_tokens

    def _word_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        encoding, id_type = self._encoding(), self.id_type
        tokens = encoding.decode_tokens_bytes(range(self.end_token))
        token_sizes = np.fromiter(map(len, tokens), np.int32)

        def encode(words: pa.Array) -> pa.ListArray:
            content, offsets = get_bytes_and_offsets(words)
            id_chunks = map(
                encoding.encode_to_numpy, _concatenate_words(content, offsets)
            )
            ids = np.concatenate([np.zeros(0, np.uint32), *id_chunks]).astype(id_type)
            return pa.ListArray.from_arrays(
                counts_to_offsets(token_sizes[ids]).searchsorted(offsets), ids
            )

        return lambda words: pa.concat_arrays(
            [encode(chunk) for chunk in (words[:0], *chunk_texts(words, _SLICE_BYTES))]
        )

    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _distinct_words(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words and, per slice, its dictionary indices and text start offsets."""
    dictionaries = [pa.array([], pa.binary())]
    slices = []
    for chunk in chunk_texts(texts, _SLICE_BYTES):
        content, offsets = get_bytes_and_offsets(chunk)
        is_boundary = _word_starts(content, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(content),
        ]
        words = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        dictionaries.append(words.dictionary)
        slices.append((words.indices.to_numpy(), boundaries.searchsorted(offsets)))
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    remap = merged.indices.to_numpy()
    bases = np.cumsum([*map(len, dictionaries)])
    return merged.dictionary, [
        (remap[n:][idx], starts) for n, (idx, starts) in zip(bases, slices)
    ]


def _word_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word in the same string.

    The mask has one entry per byte, plus one for the end offset.
    """
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_start = np.zeros(len(content) + 1, bool)
    is_start[spaces] = ~_MAY_BE_SPACE[content[spaces + 1]]
    is_start[offsets - 1] = False
    return is_start


def _concatenate_words(content: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
    """Join words into as few strings as possible without changing any word's tokenization."""
    is_long = np.diff(offsets) > _LONG_WORD_BYTES
    needs_split = (
        ~_word_starts(content, offsets)[offsets[1:-1]] | is_long[1:] | is_long[:-1]
    )
    for start, end in pairwise(
        np.unique([0, *(np.flatnonzero(needs_split) + 1), len(is_long)])
    ):
        text = content[offsets[start] : offsets[end]].tobytes().decode()
        yield from _CHUNK_PATTERN.findall(text) if is_long[start] else [text]
