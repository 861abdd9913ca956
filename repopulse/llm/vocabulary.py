"""Encode single pre-tokens with a tokenizer file of the ``tokenizers`` library.

A tokenizer normalises a text, splits it into pre-tokens and encodes each of
them alone. Equal pre-tokens therefore have equal ids, which callers keep in a
cache. Words of plain Latin letters, digits and signs are split here with the
tokenizer's own pattern, several times faster than a call for each word; all
other text goes through the library's parts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# What byte-level splitting uses where the file has no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that no normaliser step but lower-casing changes.
PLAIN = re.compile(r"[ -~\xc0-\xff]*")


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies spell each character up to U+00FF, by code point.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    of_byte = {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}
    return {code: "".join(of_byte[byte] for byte in chr(code).encode()) for code in range(256)}


class Vocabulary:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        parts = json.loads(self.tokenizer.to_str())
        patterns = re.findall(r'"pattern": {"Regex": ("(?:[^"\\]|\\.)*")}', json.dumps(parts["pre_tokenizer"]))
        self.split = regex.compile(json.loads(patterns[0]) if patterns else BYTE_LEVEL_PATTERN).findall
        self.lower_cases = '"Lowercase"' in json.dumps(parts["normalizer"])
        self.spelling = byte_characters()
        # Signs and frequent words come up again and again inside words that are new as a whole.
        self.piece_ids = lru_cache(maxsize=50_000)(lambda piece: [token.id for token in self.model.tokenize(piece)])

    def has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def pre_tokens(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            pieces = self.split(text.lower() if self.lower_cases else text)
            return pieces if text.isascii() and " " not in text else [piece.translate(self.spelling) for piece in pieces]
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)]

    def ids(self, text: str) -> list[int]:
        """The ids of ``text``, by the library's own encoding where it holds special tokens."""
        if self.has_special(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return [i for piece in self.pre_tokens(text) for i in self.piece_ids(piece)]


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """One copy of each vocabulary per Python worker."""
    return Vocabulary(path)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder of tokenizers that TOKENIZER_DIR names, on every machine alike."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
