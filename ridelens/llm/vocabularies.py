"""Public tokenizer files, ready for encoding many texts in a task."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from ridelens.llm.byte_bpe import SPLIT_PATTERN


def read_file(path: str) -> bytes:
    """A tokenizer file (a few MB at most), read where the job is started."""
    with open(path, "rb") as f:
        return f.read()


def _byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """A byte-level BPE tokenizer from its JSON file.

    The ids are those of the ``tokenizers`` library, several times faster: a
    token's id is its merge rank, so a rank-based encoder gives the same."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
                 if token not in special}
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Token ids. With ``special``, strings of special tokens in the text become those tokens."""
        return self._encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


class PieceVocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.size = self._model.get_piece_size()
        self.tokens = [self._bytes(i) for i in range(self.size)]
        self.lengths = np.array([len(t) for t in self.tokens])

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def byte_vocabulary(file: bytes) -> ByteVocabulary:
    return ByteVocabulary(file)


@lru_cache(maxsize=2)
def piece_vocabulary(file: bytes) -> PieceVocabulary:
    return PieceVocabulary(file)
