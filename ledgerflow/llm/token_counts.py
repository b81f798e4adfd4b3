"""Exact token counts for texts and for all of their prefixes.

Words are encoded alone, so a prefix has as many tokens as the text before its last
word, and those of the part of that word.  This recurrence fills a table of all
prefixes.  It tells how many tokens any beginning of a text has, or how much of it fits
a budget, without encoding again.

Within a word too long to encode each of its parts, a second recurrence does the same:
tokens in a row are the encoding of their text exactly if each two neighbours are the
encoding of theirs, so a part has one token more than a shorter part that it may follow.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache, cached_property
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import models, normalizers

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.tokens import BYTE_CHARACTERS, PLAIN, PLAIN_SPLIT, WordTokenizer

#: Words and pairs of tokens that a worker remembers.
KNOWN_WORDS, KNOWN_PAIRS = 400_000, 200_000
#: Bytes of a long word, which is worked out from pairs of tokens and not remembered.
LONG_WORD = 40
WHITE = "\t\n\v\f\r "
PIECES = re.compile(f"{PLAIN_SPLIT.pattern}|[{WHITE}]+")
#: These are words of their own only when complete; before, the apostrophe and the letter are two.
CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts of prefixes, for a vocabulary that lower-cases texts, drops white space and encodes each word alone."""

    def __init__(self, path: str):
        tokenizer = WordTokenizer(path)
        if not tokenizer.plain:
            raise ValueError(f"{path} does not split texts at white space")
        self.splitter, self.added_split = tokenizer.splitter, tokenizer.added_split
        self.path, self.at_end = path, tokenizer.model
        self.pairs: dict[tuple[str, str, bool], bool] = {}
        self.words: dict[str, bytes] = {}

    @cached_property
    def long_words(self) -> tuple[dict[str, int], str, models.BPE, int]:
        """The vocabulary, the mark at words' ends, an encoder that leaves the mark out, and the longest token's length."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        inside = models.BPE(model["vocab"], [tuple(merge) for merge in model["merges"]])
        return model["vocab"], model["end_of_word_suffix"] or "", inside, max(map(len, model["vocab"]))

    def _may_follow(self, last: str, token: str, at_end: bool) -> bool:
        """Whether ``last`` and ``token`` are the encoding of their text, at the end of a word or inside."""
        key = (last, token, at_end)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            vocabulary, mark, inside, _ = self.long_words
            found = [t.id for t in (self.at_end if at_end else inside).tokenize(last + token)]
            wanted = [vocabulary[last]] if last else []
            known = self.pairs[key] = found == [*wanted, vocabulary[token + mark if at_end else token]]
        return known

    def _long_word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of ``word``, which is written in byte characters."""
        vocabulary, mark, _, longest = self.long_words
        last, inside, counts = [""], [0], []
        for end in range(1, len(word) + 1):
            starts = range(max(0, end - longest), end)
            start = next(i for i in starts if word[i:end] + mark in vocabulary and self._may_follow(last[i], word[i:end], True))
            counts.append(inside[start] + 1)
            start = next(i for i in starts if word[i:end] in vocabulary and self._may_follow(last[i], word[i:end], False))
            last.append(word[start:end])
            inside.append(inside[start] + 1)
        return counts

    def _steps(self, word: str) -> bytes:
        """By how much each character of ``word`` changes the count, as 32-bit numbers."""
        if word[0] in WHITE:
            return bytes(4 * len(word))
        if word.isascii() and word.isprintable():
            symbols, ends = word, range(1, len(word) + 1)
        else:
            symbols = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ends = list(accumulate(len(character.encode()) for character in word))
        if len(symbols) < LONG_WORD:
            counts = [len(self.at_end.tokenize(symbols[:end])) for end in ends]
        else:
            all_counts = self._long_word_counts(symbols)
            counts = [all_counts[end - 1] for end in ends]
        if word in CONTRACTIONS:
            counts[1] = counts[0] + len(self.at_end.tokenize(word[1]))
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _known_steps(self, word: str) -> bytes:
        steps = self.words.get(word)
        if steps is None:
            steps = self._steps(word)
            if len(word) < LONG_WORD:
                if len(self.words) >= KNOWN_WORDS:
                    self.words.clear()
                self.words[word] = steps
        return steps

    def _ordinary(self, text: str) -> np.ndarray:
        """The table of a text in which no added token is recognized."""
        if PLAIN.fullmatch(text):
            return np.frombuffer(b"".join(map(self._known_steps, PIECES.findall(text.lower()))), "<i4").cumsum()
        lowered = normalizers.Lowercase().normalize_str(text)
        steps, done = [], 0
        for _, (start, end) in self.splitter.pre_tokenize_str(lowered):
            steps += [bytes(4 * (start - done)), self._known_steps(lowered[start:end])]
            done = end
        table = np.frombuffer(b"".join([*steps, bytes(4 * (len(lowered) - done))]), "<i4").cumsum()
        if len(lowered) != len(text):  # a capital became two characters
            table = table[np.cumsum([len(character.lower()) for character in text]) - 1]
        return table

    def table(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of ``text`` in composed form (NFC)."""
        if not text.isascii():
            text = normalizers.NFC().normalize_str(text)
        if not self.added_split or not self.added_split.search(text):
            return self._ordinary(text)
        # An added token is one token when complete; until then its characters are ordinary text.
        parts, tables, before = self.added_split.split(text), [], 0
        for ordinary, added in zip(parts[::2], [*parts[1::2], ""]):
            table = self._ordinary(ordinary + added)
            if added:
                table[-1] = 1 + (table[len(ordinary) - 1] if ordinary else 0)
            if len(table):
                tables.append(table + before)
                before += table[-1]
        return np.concatenate(tables)


@cache
def prefix_counter(path: str) -> PrefixCounter:
    """One counter for each worker process, so that tasks share its known words."""
    return PrefixCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, keep_prefixes: bool = False) -> DataFrame:
    """``documents`` with ``n_tokens``, and with ``keep_prefixes`` the table ``prefix_tokens`` as an array.

    Element n - 1 of the table is the number of tokens of the first n characters;
    characters are those of the text in composed form (NFC), in which nearly all texts are.
    ``tokenizer_path`` names a tokenizer file that every executor can read.  No
    begin or end tokens are added, and nothing is truncated.  Null and empty
    texts have 0 tokens and an empty table.  Rows that repeat are all kept, and
    input columns with the new names are replaced.
    """
    fields = [T.StructField("n_tokens", T.LongType())]
    if keep_prefixes:
        fields.append(T.StructField("prefix_tokens", T.ArrayType(T.IntegerType())))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        totals, tables = [], []
        for text in batch["text"].to_pylist():
            table = prefix_counter(tokenizer_path).table(text or "")
            totals.append(int(table[-1]) if len(table) else 0)
            if keep_prefixes:
                tables.append(table.astype(np.int32))
        columns = [pa.array(totals, pa.int64())]
        if keep_prefixes:
            columns.append(pa.array(tables, pa.list_(pa.int32())))
        return columns

    return add_columns(documents, T.StructType(fields), compute)


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.transform(prefix_tokens, lambda count, i: F.when(count <= budget, i + 1))), F.lit(0))
