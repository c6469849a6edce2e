"""Token ids of a lower-casing BPE vocabulary with word ends, looked up word by word."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits lower-cased text; white space separates words and is dropped.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Latin text with common punctuation. Anything else goes through the tokenizers library as a whole.
PLAIN = re.compile("[\t\n\r -~¡-¬®-įı-ɏ–—‘-„…]*")
WORD_END = "</w>"


class WordIds(dict[str, bytes]):
    """Encodes texts to little-endian 32-bit ids, the same as the tokenizers library gives.

    White space always separates tokens, so the ids of a text are those of its words in a row.
    Words seen before come from a table of at most ``remembered`` entries. New words are merged by
    tiktoken: ranks are the vocabulary's ids, and a zero byte, which no plain text holds, stands for
    the end of a word.
    """

    def __init__(self, vocabulary_file: str, remembered: int = 1_000_000):
        super().__init__()
        self.library = Tokenizer.from_file(vocabulary_file)
        with open(vocabulary_file, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [token["content"] for token in model["added_tokens"]]
        letters = _byte_letters()
        ranks = {}
        for token, rank in model["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in word) + b"\0" * (word != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        lowered = word.lower()
        parts = [lowered] if lowered.isascii() and lowered.isalpha() else SPLIT.findall(lowered)
        self[word] = ids = _packed(self.merge.encode_ordinary("".join([part + "\0" for part in parts])))
        return ids

    def encode(self, text: str) -> bytes:
        if (text.isascii() or unicodedata.is_normalized("NFC", text)) and PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, text.split()))
        return _packed(self.library.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    """Little-endian, as on every platform that Spark's Arrow exchange supports."""
    return array("I", ids).tobytes()


def _byte_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable Latin-1 itself, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def word_ids(vocabulary_file: str) -> WordIds:
    """One encoder a worker, so that words stay known from task to task."""
    return WordIds(vocabulary_file)
