"""Exact tokenisation of whole texts, by the fastest way that a tokenizer file allows.

Files of two common kinds are encoded by tiktoken. For others, a text's tokens are those of its pieces
in a row, since no token goes across certain white space. Pieces repeat endlessly, so each task encodes a piece once and looks it up
from then on. Texts that hold one of the tokenizer's special strings are encoded as a whole instead,
since special strings are cut out of a text before anything else.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

from martkit.llm.byte_tokens import byte_letters, byte_tokens, is_byte_level, merges_by_id

# Unicode's White_Space, which tokenizers mean by \s; Python's own \s has four more characters.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# No token spans a letter and the punctuation after it, but for apostrophes ("it's").
LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
PUNCTUATION = "!-&(-/:-@\\[-`{-~"
# A word with the blank before it, cut before punctuation that follows its first letters, or a run of
# white space up to the last character before a word.
BLANK_AND_WORD = re.compile(
    f" ?[{LETTERS}]++(?=[{WHITE}{PUNCTUATION}]|\\Z)| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

CACHED_PIECES = 1_000_000
CACHED_PIECE_CHARS = 40


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str, ends: bool = False):
    """(encode, special strings) of a `tokenizers` .json file or a `sentencepiece` .model file.

    Encoding gives each text's token ids or, with `ends`, how many code points it has up to each token's end.
    Begin and end tokens are never added, nothing is truncated or padded.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if ends:
            coded = lambda texts: model.encode(texts, return_type="offset_mapping", num_threads=1)
            return lambda texts: [[end for _, end in text["offsets"]] for text in coded(texts)], []
        return lambda texts: model.encode(texts, num_threads=1), []
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if ends:
        return lambda texts: [[end for _, end in e.offsets] for e in tokenizer.encode_batch(texts, add_special_tokens=False)], special
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], special


def largest_id(path: str) -> int:
    """The largest token id that a tokenizer file can give."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).vocab_size() - 1
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values())


class TextEncoder:
    """Encodes texts by their pieces with the tokenizer's library and remembers the pieces.

    The memory holds a bounded number of short pieces and starts anew when full; longer pieces are
    encoded each time.
    """

    def __init__(self, path: str):
        self.encode, self.special = load_tokenizer(path)
        self.whole = path.endswith(".model")
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str | None) -> list[str]:
        """Splits a text (null: empty) so that its tokens are those of the pieces in a row."""
        if not text:
            return []
        if self.whole or any(s in text for s in self.special):
            return [text]
        return BLANK_AND_WORD.findall(text)

    def ids(self, pieces: list[str]) -> list[bytes]:
        """The token ids of each piece, as little-endian unsigned 32-bit integers."""
        found = list(map(self.known.get, pieces))
        if None not in found:
            return found
        new = list({p for p, v in zip(pieces, found, strict=True) if v is None})
        coded = {p: array("I", ids).tobytes() for p, ids in zip(new, self.encode(new), strict=True)}
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.known.update((p, v) for p, v in coded.items() if len(p) <= CACHED_PIECE_CHARS)
        return [coded[p] if v is None else v for p, v in zip(pieces, found, strict=True)]


def is_common(char: str) -> bool:
    """Whether Python and all Unicode versions treat a character alike: it is assigned, no newer combining
    mark, and not one of the control characters at which only Python splits words."""
    return not "\x1c" <= char <= "\x1f" and unicodedata.category(char) != "Cn" and (not unicodedata.combining(char) or char < "\u0370")


class WordEncoder:
    """Encodes texts with a tokenizer whose words end with a mark, such as `</w>`, by tiktoken.

    Texts are normalised and split into words as the file says, and a blank after each word stands for the
    mark: the merges then take it up with the word's last byte first, just as the file's own tokens do.
    """

    MARK = "</w>"

    def __init__(self, path: str, spec: dict):
        import regex
        import tiktoken

        self.library, self.special = load_tokenizer(path)
        self.common: set[str] = set()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters, ranks = byte_letters(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(self.MARK)
                ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
        self.coder = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def fits(cls, spec: dict) -> bool:
        """Whether a tokenizer file lower-cases its texts, splits them by one pattern and marks the ends of words."""
        kinds = lambda part, several: [p["type"] for p in (spec[part] or {}).get(several, [])]
        return (
            spec["model"].get("end_of_word_suffix") == cls.MARK
            and kinds("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"]
            and kinds("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
            and merges_by_id(spec["model"])
        )

    def __call__(self, text: str) -> list[int]:
        # Each letter is lower-cased by itself, also a sigma that ends a word.
        plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        unseen = set(plain) - self.common
        self.common.update(filter(is_common, unseen))
        if not unseen <= self.common or any(s in plain for s in self.special):
            return self.library([text])[0]
        # Words never go across white space, and most are letters only.
        words = [w if w.isalpha() else " ".join(self.words.findall(w)) for w in plain.split()]
        return self.coder.encode_ordinary(" ".join(words) + " ") if words else []


@lru_cache(maxsize=None)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """Gives a text's token ids as little-endian unsigned 32-bit integers, as the tokenizer's library does."""
    packed = lambda ids: array("I", ids).tobytes()
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if WordEncoder.fits(spec):
            encode = WordEncoder(path, spec)
            return lambda text: packed(encode(text))
        if is_byte_level(path):
            tokens = byte_tokens(path)
            return lambda text: packed(tokens.ids([text], special=True)[0])
    pieces = TextEncoder(path)
    return lambda text: b"".join(pieces.ids(pieces.pieces(text)))
