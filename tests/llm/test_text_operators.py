"""Operators on texts against brute-force versions."""

import os
import unicodedata
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus import LETTERS, SPACED, lower, made_up_texts
from ledgerflow.llm import decontamination as D
from ledgerflow.llm import licenses, near_dedup, packing, sharding, substring_dedup, token_counts, tokens

TEXTS = made_up_texts()
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def documents(spark):
    """With extra columns that are named like the operators' own."""
    return spark.createDataFrame(TEXTS, SCHEMA).withColumns({"n_words": F.lit("x"), "rank": F.lit(1), "size": F.lit(None).cast("int")})


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_passages(spark, documents, nothing):
    seen, expected = set(), {}
    for doc_id, text in TEXTS:
        words = SPACED.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    cut = substring_dedup.remove_repeated_passages(spark, documents, cells=1 << 16)
    assert {r.doc_id: (r.n_words, r.n_removed, SPACED.findall(r.text or "")) for r in cut.collect()} == expected
    assert any(removed for _, removed, _ in expected.values())
    assert substring_dedup.remove_repeated_passages(spark, nothing, cells=1 << 16).count() == 0


def test_repeated_rows_are_cut_alike(spark):
    twice = spark.createDataFrame([(1, "w " * 30), (1, "w " * 30), (None, None)], SCHEMA)
    cut = substring_dedup.remove_repeated_passages(spark, twice, cells=1 << 16).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in cut) == [(0, 0, 0), (1, 30, 29), (1, 30, 29)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_matches(spark, documents, nothing, block_bytes):
    source = LETTERS.findall(lower(TEXTS[3][1]) + " " + lower(TEXTS[5][1]))
    items = [("a", " ".join(source[:40])), ("b", " ".join(source[30:45]).upper()), ("c", source[0] + " " + source[1]), ("d", None), (None, ""), ("e", "one")]
    windows = {}
    for name, text in items:
        words = LETTERS.findall(lower(text))
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + n]), set()).add(name)
    expected = {}
    for doc_id, text in TEXTS:
        words = LETTERS.findall(lower(text))
        hit, names = [0] * len(words), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit[at : at + n] = [1] * n
                    names |= found
        expected[doc_id] = (len(words), sum(hit), names)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = D.find_benchmark_matches(documents, benchmark, block_bytes=block_bytes).withColumn("hit", D.words_hit(F.col("matches")))
    assert {r.doc_id: (r.n_words, r.hit, {m.item_id for m in r.matches}) for r in found.collect()} == expected
    assert D.drop_contaminated(nothing, benchmark).count() == 0
    assert D.find_benchmark_matches(documents, benchmark.limit(0)).filter("size(matches) > 0").count() == 0
    clean = {i for i, (n_words, hit, _) in expected.items() if hit == 0 or hit * 20 < n_words}
    named_alike = documents.withColumn("n_words", F.lit("own")).withColumn("Matches", F.lit(7))
    kept = D.drop_contaminated(named_alike, benchmark)
    assert kept.columns == named_alike.columns
    assert {(r.doc_id, r.n_words, r.Matches) for r in kept.collect()} == {(i, "own", 7) for i in clean}


def exact_groups(texts):
    """Each document's shingles and the smallest document that it is linked with, directly or through others."""
    sets = {}
    for doc_id, text in texts:
        words = SPACED.findall(lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return sets, group


def test_near_duplicate_groups(spark, documents, nothing):
    sets, group = exact_groups(TEXTS)
    found = near_dedup.near_duplicate_groups(spark, documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    kept = near_dedup.drop_near_duplicates(spark, documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, g in group.items() if g == i)
    assert near_dedup.near_duplicate_groups(spark, nothing).count() == 0


def test_rows_that_share_an_id_are_judged_apart(spark):
    first, clean, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, first), (1, first), (2, first + " more"), (2, clean), (3, other), (3, other), (None, other)]
    kept = near_dedup.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, other), (1, first), (2, clean), (3, other)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    base = [f"w{i}" for i in range(100)]
    copies = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1 :])) for i in range(30)]
    # Each of these differs a little from the next, and much from those further on.
    drifting = [(100 + i, " ".join([f"x{j}" for j in range(5 * i)] + base[5 * i :])) for i in (3, 0, 9, 6, 2, 8, 1, 5, 7, 4)]
    # These share half of their words, which is too little.
    apart = [(200 + i, " ".join(base[:50] + [f"y{i}-{j}" for j in range(50)])) for i in range(20)]
    for texts in (copies, drifting + apart, copies[1:] + drifting + apart):
        found = near_dedup.near_duplicate_groups(spark, spark.createDataFrame(texts, SCHEMA)).collect()
        assert {r.doc_id: r.component_id for r in found} == exact_groups(texts)[1]


def test_token_counts_and_packing_round_trip(spark, documents, nothing, tokenizer_path):
    odd = [(950, "Don't I'LL <|endoftext|> ²³ x\x1cy 日本語 ΣΑΣ é İx a_b “q” … 12½"), (951, "a" * 9_000)]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(odd, SCHEMA))
    library = Tokenizer.from_file(tokenizer_path)
    ids = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in TEXTS + odd}
    counted = token_counts.count_tokens(texts, tokenizer_path, keep_prefixes=True).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(x) for i, x in ids.items()}
    assert all((r.prefix_tokens or [0])[-1] == r.n_tokens for r in counted)
    pieces = packing.pack_documents(spark, texts, tokenizer_path, size=512).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        whole = b"".join(own.ids)
        assert [int.from_bytes(whole[i : i + 4], "little") for i in range(0, len(whole), 4)] == ids[doc_id] + [2]
    assert pieces.doc_id.nunique() == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length) and sequence.length.sum() <= 512
    assert pieces.length.sum() > 0.9 * 512 * pieces.sequence_id.nunique()
    assert packing.pack_documents(spark, nothing, tokenizer_path).count() == 0


def test_tokens_of_many_texts_equal_those_of_the_library(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)  # words are forgotten and learned again
    tokenizer, library = tokens.WordTokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    draw = Random(5)
    parts = ["a", "S", "'", "'s", "'re", "'l", "t", "v", "e", " ", "\n", "_", "!", "7", "é", "ß", "…", "İ", "字", "ж", "<|endoftext|>"]
    for size in (8, 21):  # plain texts only, then all kinds
        texts = ["", "'", "don't", "'ve'll"] + ["".join(draw.choices(parts[: 2 * size], k=draw.randint(0, 12))) for _ in range(2000)]
        for at in range(0, len(texts), 100):
            some = texts[at : at + 100]
            exact = [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in some]
            assert tokenizer.encode(some) == exact
    assert tokenizer.encode([]) == []


def test_prefix_table_equals_counts_of_the_prefixes(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    random = Random(3)
    texts = ["", " \n ", "They'll say we've 12 rats, 'really'!", "a<|endoftext|><|endoftext|> <|end", "İki e\u0301te\u0301 漢字 Σ \x1c\x85x\u0301", "한국어 😂😂 naïve"]
    # Made-up words, some longer than those that are encoded part by part.
    for letters in ("ab", "aeinst", "lo ", "the ing've", "!?.'<|>", "é😂🇺🇸ß"):
        texts += ["".join(random.choice(letters) for _ in range(length)) for length in (20, 90) for _ in range(8)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = token_counts.count_tokens(rows, tokenizer_path, keep_prefixes=True)
    for r in counted.withColumn("fits", token_counts.characters_within(F.col("prefix_tokens"), 5)).collect():
        composed = unicodedata.normalize("NFC", r.text)
        exact = [count(composed[:n]) for n in range(1, len(composed) + 1)]
        assert r.prefix_tokens == exact, r.text
        assert r.fits == max([n for n, tokens in enumerate(exact, 1) if tokens <= 5], default=0)
    # A run of 50,000 letters takes linear time.
    assert token_counts.prefix_counter(tokenizer_path).table("ab" * 25_000)[-1] == count("ab" * 25_000)


def test_license_notices(spark, nothing):
    rows = [(1, None), (2, "MIT License. mit\n license"), (3, "the mitt license, GENERAL  public.License"), (4, "smith license"), (5, "x " * 9_999 + "Apache license")]
    found = {r.doc_id: [(m.label, m.errors, m.first_word) for m in r.notices] for r in licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: [], 2: [("mit", 0, 0), ("mit", 0, 2)], 3: [("mit", 1, 1), ("gpl", 0, 3)], 4: [], 5: [("apache", 0, 9_999)]}
    many = licenses.find_notices(spark.createDataFrame([(1, "mit license mit licence " * 40_000)], SCHEMA)).first().notices
    assert [(m.first_word, m.last_word, m.errors) for m in many] == [(2 * i, 2 * i + 1, i % 2) for i in range(80_000)]
    assert licenses.find_notices(nothing).count() == 0


def test_copies_share_a_shard_unless_they_exceed_it(spark):
    copies = {0: 300, 1: 90, 2: 90, 3: 40, 4: 7}  # of texts that are 100 bytes long with their ids
    rows = [(10_000 * text + i, f"{text:092}") for text, n in copies.items() for i in range(n)]
    rows += [(100_000 + i, f"{i:092}") for i in range(10, 483)]
    placed = sharding.shard_documents(spark, spark.createDataFrame(rows, SCHEMA), 10).toPandas()
    assert placed.groupby("text_crc32").shard.nunique().loc[lambda n: n > 1].size == 1
    assert placed[placed.doc_id < 10_000].shard.nunique() in (3, 4)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() < 0.2 * sizes.mean()


def test_shards_are_even_and_numbered(spark, nothing):
    rows = [(i, f"{i % 50:03d} " * (1 + i % 7)) for i in range(2_000)] + [(5_000, None)]
    placed = sharding.shard_documents(spark, spark.createDataFrame(rows, SCHEMA), 5).toPandas()
    assert sorted(placed.doc_id) == [i for i, _ in rows]
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert sharding.shard_documents(spark, nothing, 3).count() == 0
