"""Small made-up texts with copies, ties and odd rows, and plain versions of the word rules."""

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_texts(seed=5):
    """(doc_id, text): exact and near copies, shared passages, null, empty, blank, short and very long texts."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ba", "Ké", "mo", "xu", "7a") for b in ("n", "ß", "r", "l", "st", "")]

    def prose(n):
        return [rng.choice(vocabulary) + rng.choice(["", "", "", ",", "."]) for _ in range(n)]

    passage, rows = prose(60), []
    for _ in range(60):
        words = prose(rng.choice([3, 25, 90, 200]))
        kind = rng.random()
        if kind < 0.3:
            words = words[:20] + passage[rng.randrange(20) : rng.randrange(35, 60)] + words[20:]
        if kind > 0.6 and rows:
            words = rng.choice(rows).split(" ")
            if kind > 0.75:
                words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words).replace(". ", ".\n", 1))
    rows += ["a b", "A  b", "same same " * 40, " ".join(prose(30_000))]
    return [*enumerate(rows), (900, None), (901, ""), (902, " \n\t"), (903, "one")]
