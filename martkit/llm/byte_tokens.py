"""Tokenizers as byte splitters: the ids of a text and the bytes that each id stands for."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

# How the byte-level tokenizer files split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_MARK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 stands for itself, the
    other bytes for the code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def merges_by_id(model: dict) -> bool:
    """Whether a model's merges rise with the ids of what they make."""
    made = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"]["".join(m)] for m in made]
    return ids == sorted(ids)


def _is_plain(spec: dict) -> bool:
    """Whether a tokenizer file splits text into bytes as they are and ranks its merges by id."""
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or model["end_of_word_suffix"]:
        return False
    return merges_by_id(model)


def is_byte_level(path: str) -> bool:
    """Whether `ByteTokens` can read a .json file as byte-level tokens."""
    if path.endswith(".model"):
        return False
    with open(path, encoding="utf-8") as file:
        return _is_plain(json.load(file))


class ByteTokens:
    """One tokenizer file: `ids(texts)`, and in `entries` the bytes of every id.

    With `own_space` the tokenizer puts a space before each text itself. In `ids`, special strings within
    a text are plain text, or single tokens if `special` is given.
    """

    def __init__(self, path: str):
        self.own_space = path.endswith(".model")
        if self.own_space:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.entries = [self._piece_bytes(model.id_to_piece(i)) for i in range(model.vocab_size())]
            self._encode = lambda texts, special: model.encode(texts, num_threads=1)
        else:
            self._read_byte_level(path)
        self.sizes = np.array([len(e) for e in self.entries], dtype=np.int64)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace(SPACE_MARK, " ").encode()

    def _read_byte_level(self, path: str) -> None:
        """Merges of such files are ranked by their ids, which is all that tiktoken needs to encode by them."""
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain(spec):
            raise ValueError(f"{path} is not a plain byte-level tokenizer with merges ranked by id")
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in added}
        coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.entries = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for entry, i in [*ranks.items(), *((content.encode(), i) for content, i in added.items())]:
            self.entries[i] = entry
        self._encode = lambda texts, special: [
            coder.encode(t, allowed_special="all") if special else coder.encode_ordinary(t) for t in texts
        ]

    def ids(self, texts: list[str], special: bool = False) -> list[list[int]]:
        return self._encode(texts, special)


@lru_cache(maxsize=None)
def byte_tokens(path: str) -> ByteTokens:
    """This process's tokenizer for a file."""
    return ByteTokens(path)
