"""Token ids of whole texts, encoded word by word with the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from operator import attrgetter
from struct import Struct

import numpy as np

#: A space between two visible characters: no token of either kind of tokenizer reaches across it.
_GAP = re.compile(r"(?<=\S)(?= \S)")
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")  # an apostrophe can begin a token such as 's
_ID = attrgetter("id")


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as the library does without adding special tokens.

    It is a cache from a piece of text to the bytes of its ids. Byte-level and
    word-level BPE never merge across a gap between words, so a text's ids are
    its pieces' ids joined; each distinct piece is encoded once per task. With other
    tokenizers, and where a text spells out an added token such as an end mark,
    the text is encoded as a whole. At ``limit`` pieces the cache starts
    anew, which bounds its memory.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self.packed = [Struct(f"<{n}I").pack for n in range(64)]  # ids to bytes, by their number
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
        byte_level = spec.get("normalizer") is None and (spec["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        self.keeps_space = byte_level and spec["pre_tokenizer"]["use_regex"] and not spec["pre_tokenizer"]["add_prefix_space"]
        # How the model spells each letter, and a leading space: bytes as printable characters, normalised.
        self.tokenize, self.spelling = self.tokenizer.model.tokenize, {}
        for letter in map(chr, [32, *range(65, 91), *range(97, 123), *range(192, 256)]):
            plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if self.tokenizer.pre_tokenizer else []
            self.spelling[ord(letter)] = "".join(piece for piece, _ in pieces)
        self.keeps_case = all(self.spelling[c] == chr(c) for c in range(65, 91))
        self.lowers = all(self.spelling[c] == chr(c + 32) for c in range(65, 91))
        self.drops_space = '"Lowercase"' in steps and r'[^\\s\\p{L}\\p{N}]+' in steps and '"Removed"' in steps

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        word = piece[1:] if piece[:1] == " " else piece
        if self.lowers and word.isalpha() and word.isascii() and not word.islower():
            ids = self[piece.lower()]  # often known
        elif word.isalpha() and (word.isascii() or _LETTERS.fullmatch(word)):
            # One word is one piece for the model too, so the steps before it can be left out.
            spelled = piece.replace(" ", self.spelling[32]) if word.isascii() and (self.keeps_case or word.islower()) else piece.translate(self.spelling)
            found = list(map(_ID, self.tokenize(spelled)))
            ids = self.packed[len(found)](*found) if len(found) < 64 else np.array(found, dtype="<u4").tobytes()
        elif (start := piece.rstrip(_MARKS)) != piece and _LETTERS.fullmatch(start[-1:]):
            # Marks that follow a letter are a token of their own, and the word before them is often known.
            ids = self[start] + self[piece[len(start) :]]
        else:
            ids = self.whole(piece)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self.whole(text)
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if not self.keeps_space:
            return self.whole(text)
        words = text.replace("\n", " ")
        if "\0" in text or words.split(" ") != words.split():
            return b"".join(map(self.__getitem__, _GAP.split(text)))
        # Only single spaces and line breaks between words, which are faster to split at.
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))

    def ids_ending_in(self, marks: str) -> np.ndarray:
        """For each id, whether its token ends in one of ``marks``."""
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        table = np.zeros(max(vocab.values()) + 1, dtype=bool)
        for token, i in vocab.items():
            table[i] = token.removesuffix("</w>")[-1:] in tuple(marks)
        return table
