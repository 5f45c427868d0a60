"""Byte-level BPE token ids of whole texts.

A text is cut before every single space between two words.  No token of the
vocabulary spans such a cut, so each piece is encoded once and its ids are then
taken from a table that the worker keeps between batches.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by one worker, at about 150 bytes each.
REMEMBERED = 400_000

_encoders: dict[str, BytePairEncoder] = {}


class BytePairEncoder(dict):
    """Text piece -> its token ids as little-endian 32-bit bytes."""

    def __init__(self, ranks_file: bytes) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id."""
        return list(map(self._bpe.decode_single_token_bytes, range(self._bpe.n_vocab)))

    def ids(self, text: str) -> list[int]:
        return self._bpe.encode_ordinary(text)

    def _ids(self, text: str) -> bytes:
        return np.array(self.ids(text), "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self._ids(piece)
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if "  " in text or text[-1:].isspace():  # a run of spaces is split as a whole
            return self._ids(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))


def encoder(name: str, ranks_file: bytes) -> BytePairEncoder:
    """The worker's encoder of that name, built on first use."""
    if name not in _encoders:
        _encoders[name] = BytePairEncoder(ranks_file)
    return _encoders[name]


def read_vocabulary(folder: str | None, name: str) -> bytes:
    """A tokenizer file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
