"""Token ids as packed bytes, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Distinct words that a worker remembers before it starts afresh: up to 200 megabytes.
REMEMBERED_WORDS = 1_000_000
#: Signs that often follow a word; a run of them is a piece of its own in either split pattern.
TAIL = ".,;:!?"
#: White space to Python, but not to the split patterns.
SEPARATORS = "\x1c\x1d\x1e\x1f"

#: The split pattern of byte-level vocabularies whose pieces keep the space before a word.
SPACED_PIECES = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for vocabularies that lower-case texts and drop white space.
LOWERED_PIECES = r"\p{L}+|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|\p{N}|[^\s\p{L}\p{N}]+"


def _byte_letters() -> list[str]:
    """Byte-level vocabularies spell a printable byte as itself and the others as letters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class _Remembered(dict):
    """Ids of ``most`` words or pieces at most, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self._encode, self._most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= self._most:
            self.clear()
        self[word] = ids
        return ids


class _WiderSpace(Exception):
    """A run of white space is more than one space."""


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file and returns ids as little-endian unsigned 32-bit integers.

    A vocabulary never merges across the pieces of its split pattern, and a space behind a word starts a piece. A
    text's ids are thus those of its space-separated words in order, and a word's those of its pieces. The library's
    model encodes each distinct piece once; the rest is look-up, several times faster on long corpora. Normalizing
    vocabularies see composed characters, as one may span two pieces, and words in lower case, divided by any white
    space, so that a word at the start or end of a line is no other word. The library itself encodes texts that hold the
    string of an added token, which has its own id there. ``None`` counts as empty. ``remembered`` bounds the words
    whose ids are kept, within a text too.
    """

    def __init__(self, path: str, pieces: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._lowers = self._tokenizer.normalizer is not None
        self._gap = "" if self._lowers else " "
        self._split = regex.compile(pieces).findall
        self._letters = _byte_letters()
        self._space = self._letters[ord(" ")]
        self._ids = [i.to_bytes(4, "little") for i in range(max(self.vocabulary.values()) + 1)]
        self._pieces = _Remembered(self._encode_piece, max(1, remembered // 4))  # words share them
        self._words = _Remembered(self._encode_word, remembered)

    @property
    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def _encode_piece(self, piece: str) -> bytes:
        word = piece.lower() if self._lowers else piece
        if word.isascii() and word.isprintable():
            spelled = word.replace(" ", self._space)
        elif self._lowers and (len(word) != len(piece) or "ς" in word):  # letters whose lower case depends on context
            return self._encode_whole(piece)
        else:
            spelled = "".join(map(self._letters.__getitem__, word.encode()))
        return b"".join([self._ids[token.id] for token in self._tokenize(spelled)])

    def _encode_whole(self, text: str) -> bytes:
        return b"".join([self._ids[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word and the space before it. Letters are always one piece, which spares most words the split."""
        if word.isalpha():
            return self._encode_piece(self._gap + word)
        letters = word.rstrip(TAIL)
        if letters.isalpha():
            return self._words[letters] + self._pieces[word[len(letters):]]
        if self._gap and (not word or word.strip() != word):
            raise _WiderSpace
        return self._encode_pieces(self._gap + word)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(token in text for token in self._added):
            return self._encode_whole(text)
        if self._lowers:
            text = unicodedata.normalize("NFC", text)
            if any(sign in text for sign in SEPARATORS):
                return self._encode_pieces(text)
            if not any(letter in text for letter in "Σİ"):  # the others' lower case depends on themselves alone
                text = text.lower()
            return b"".join(map(self._words.__getitem__, text.split()))
        first, *words = text.split(" ")
        if first.strip() == first:
            try:
                return self._encode_pieces(first) + b"".join(map(self._words.__getitem__, words))
            except _WiderSpace:  # the pattern divides it
                pass
        return self._encode_pieces(text)


@lru_cache(2)
def shared_encoder(path: str, pieces: str, remembered: int = REMEMBERED_WORDS) -> PieceEncoder:
    """One encoder for all tasks of a worker process, which thus knows the words that earlier tasks have met."""
    return PieceEncoder(path, pieces, remembered)
