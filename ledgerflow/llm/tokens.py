"""Fast exact tokenization: split texts into words and look the words' tokens up.

A word's tokens do not depend on its neighbours, so the tokenizer library
encodes each distinct word once per worker.  Plain western text is split here,
many texts at a time as arrays of characters, and each distinct word among them
is looked up once; any other text is normalized and split by the library itself.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm.words import U64, Words, hash_words, mix

#: Words whose tokens are kept, about 30 bytes each.
CACHED_WORDS = 600_000
#: The same for text that is not plain, about 200 bytes each.
CACHED_FOREIGN_WORDS = 50_000

#: Lower-casing keeps these characters' number and form, and the two splits below agree on them.
PLAIN = re.compile("[\t-\r -~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ–-…€]*")
#: The vocabulary's split pattern in the library's notation, and the same for plain text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")

#: Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


#: Plain characters by kind: 0 white space, 1 letter, 2 digit, 3 any other.
_plain_codes = [code for code in range(0x20AD) if PLAIN.fullmatch(chr(code))]
KINDS = np.zeros(0x20AD, np.uint8)
for _code in _plain_codes:
    KINDS[_code] = 0 if chr(_code).isspace() else 1 if chr(_code).isalpha() else 2 if chr(_code).isdigit() else 3
_code_values = mix(np.arange(len(KINDS), dtype=U64), 8)


def split_plain(codes: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of plain lower-case texts, given as characters one text after another, as ``PLAIN_SPLIT`` finds them."""
    kinds = KINDS[codes]
    new = np.ones(len(codes), bool)  # whether a word, or white space, starts here
    new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
    new[offsets[:-1][offsets[:-1] < len(codes)]] = True
    # An apostrophe that starts a word takes a short ending with it; what follows is a word of its own.
    quotes = np.flatnonzero(new & (codes == ord("'")))
    last = offsets[np.searchsorted(offsets, quotes, "right")]
    padded = np.concatenate([codes, [0, 0]])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = (quotes + 1 < last) & np.isin(one, [ord(c) for c in "stmd"])
    long = (quotes + 2 < last) & np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])
    new[quotes[short | long] + 1] = False
    after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    new[after[after < len(codes)]] = True
    edges = np.append(np.flatnonzero(new), len(codes))
    filled = kinds[edges[:-1]] > 0
    starts = edges[:-1][filled]
    return Words(starts, edges[1:][filled], np.searchsorted(starts, offsets))


class KnownWords:
    """Tokens of words by hashes of the words.

    Arrays hold them in a tenth of the memory that Python objects would take.
    When they are full, all are forgotten; words in use are soon known again.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.lengths = np.empty(0, U64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def find(self, hashes: np.ndarray, word: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the tokens of each word begin, and how many there are; ``word(i)`` is the word of ``hashes[i]``, which ascend."""
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            learned = [self.encode(word(i)) for i in np.flatnonzero(new).tolist()]
            lengths = np.array([len(ids) // 4 for ids in learned])
            self.begin = np.insert(self.begin, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(learned), "<u4")])
            at = np.searchsorted(self.hashes, hashes)
        return self.begin[at], self.lengths[at]


class WordTokenizer:
    """Tokens of texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer, self.splitter = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        self.added_split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        # Python shows the pattern with its backslashes doubled.
        self.plain = SPLIT.replace("\\", "\\\\") in str(self.splitter) or SPLIT in str(self.splitter)
        self.words = KnownWords(self._encode_plain)
        self.mapped = lru_cache(CACHED_FOREIGN_WORDS)(self._encode)

    def _encode(self, mapped: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(mapped)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, word: str) -> bytes:
        return self._encode(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS))

    def _encode_any_text(self, text: str) -> bytes:
        if self.added_split and self.added_split.search(text):
            parts = self.added_split.split(text)
            return b"".join(self.added[part] if part in self.added else self._encode_any_text(part) for part in parts)
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return b"".join(self.mapped(mapped) for mapped, _ in self.splitter.pre_tokenize_str(normal))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text."""
        special = self.added_split.search if self.added_split else lambda text: None
        plain = [self.plain and PLAIN.fullmatch(text) is not None and special(text) is None for text in texts]
        known = iter(self._encode_plain_texts([text.lower() for text, here in zip(texts, plain) if here]))
        return [next(known) if here else self._encode_any_text(text) for text, here in zip(texts, plain)]

    def _encode_plain_texts(self, texts: list[str]) -> list[bytes]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)])
        words = split_plain(codes, offsets)
        if not len(words.starts):
            return [b""] * len(texts)
        hashes, place, which = np.unique(hash_words(codes, words, _code_values), return_index=True, return_inverse=True)
        begin, lengths = self.words.find(hashes, lambda i: joined[words.starts[place[i]] : words.ends[place[i]]])
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        ids = self.words.ids[np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], lengths[which])]
        edges = ends[words.first]
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that tasks share its known words."""
    return WordTokenizer(path)
