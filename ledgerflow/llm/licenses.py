"""Find license notices in texts, also when they are misspelt.

A notice with at most ``k`` errors contains at least one of ``k + 1`` pieces of
it unchanged.  So exact search for these pieces finds every candidate place, and
only there does a bounded-error pattern check the whole notice.  The search runs
over the words of a text joined by single spaces, so that line breaks, case and
punctuation between words make no difference.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.words import LETTERS_AND_DIGITS, LOWER

#: Notices and the license or status that each one names.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "licensed under cc by": "creative-commons",
    "creative commons": "creative-commons",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
MATCH = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("notice", T.StringType()),
        T.StructField("found", T.StringType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("errors", T.IntegerType()),
    ]
)
FIELDS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("notices", T.ArrayType(MATCH))])
#: Every byte outside words becomes a space, and A-Z become lower case.
TO_WORDS = bytes(np.where(LETTERS_AND_DIGITS, LOWER, 0x20).astype(np.uint8))


@dataclass
class Notice:
    text: bytes
    label: str
    errors: int

    def __post_init__(self):
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(at, self.text[at:end]) for at, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(self.text), self.errors), regex.BESTMATCH)

    def places(self, words: bytes) -> list[tuple[int, int, int]]:
        """(start, end, errors) of the notice in a text of single-spaced words with a space at either end."""
        exact, near = set(), []
        for shift, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                start = at - shift
                end = start + len(self.text)
                if start > 0 and words[start - 1 : end + 1] == b" %s " % self.text:
                    exact.add((start, end, 0))
                else:
                    near.append((max(0, start - self.errors - 1), min(len(words), end + self.errors + 1)))
                at = words.find(seed, at + 1)
        exact, misspelt = sorted(exact), set()
        for low, high in near if self.errors else []:
            match = self.pattern.search(words, low, high)
            if match and sum(match.fuzzy_counts):
                misspelt.add((match.start(), match.end(), sum(match.fuzzy_counts)))
        apart, free = [], 0  # of places that overlap, exact ones count, then the first
        for start, end, errors in sorted(misspelt):
            before = bisect_left(exact, (end,))
            if start >= free and not (before and exact[before - 1][1] > start):
                apart.append((start, end, errors))
                free = end
        return sorted(exact + apart)


def find_notices(documents: DataFrame, notices: dict[str, str] = NOTICES, letters_per_error: int = 10) -> DataFrame:
    """``documents`` with ``n_words`` and ``notices``: each notice found, its label, words, place and errors.

    ``notices`` maps lower-case words joined by single spaces to a label.  A
    notice may have one inserted, missing or changed letter for every
    ``letters_per_error`` of its own.  Places count words from 0.  Null and empty
    texts have no words and no notices.  Input columns with these names are
    replaced.
    """
    wanted = [Notice(text.encode(), label, len(text) // letters_per_error) for text, label in notices.items()]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, found = [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            own = (text or b"").translate(TO_WORDS).split()
            words = b" %s " % b" ".join(own)
            counts.append(len(own))
            places = sorted((place, i) for i, notice in enumerate(wanted) for place in notice.places(words))
            matches, at, first = [], 0, -1
            for (start, end, errors), i in places:
                first += words.count(b" ", at, start)
                at = start
                here = words[start:end].decode(errors="replace")
                matches.append((wanted[i].label, wanted[i].text.decode(), here, first, first + here.strip().count(" "), errors))
            found.append(sorted(matches, key=lambda m: (m[3], m[4], m[0])))
        names = MATCH.fieldNames()
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32())))))
        return [pa.array(counts, pa.int64()), pa.array([[dict(zip(names, m)) for m in row] for row in found], kind)]

    return add_columns(documents, FIELDS, compute)
