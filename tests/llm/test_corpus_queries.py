"""What the corpus queries return over a folder of small made-up tables, against brute-force versions."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import types as T
from tokenizers import Tokenizer

from corpus import LETTERS, SPACED, lower, made_up_texts
from ledgerflow.llm import queries as Q
from ledgerflow.storage import new_work_dir

TEXTS = made_up_texts()
TEXTS += [(700, "the MIT License, or Apache\nlicense; not limited"), (701, "a <S> b"), (702, "𝒳é" * 2000), (703, "mit license " * 3), (704, TEXTS[3][1])]
LANGS = [None, "", "de", "en", "fr"]
DOCUMENTS = [(i, t, LANGS[min(4, i % 7)], None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in TEXTS]
ITEMS = [("q1", " ".join(LETTERS.findall(lower(TEXTS[2][1] + " " + TEXTS[3][1]))[5:40])), ("q2", "MIT license"), ("q3", None), ("q4", "")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(DOCUMENTS, schema).repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def found(spark, folder, query):
    rows = query(spark, folder).collect()
    assert len(rows) == len(DOCUMENTS)
    return {r.doc_id: r for r in rows}


def groups(ids, linked):
    """The smallest id that each one is connected to."""
    label = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = {i: low if at == high else at for i, at in label.items()}
    return label


def test_passages_removed(spark, folder):
    seen, rows = set(), found(spark, folder, Q.passages_removed)
    for doc_id, text in sorted(TEXTS):
        words = SPACED.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        row = rows[doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), sha(" ".join(kept)))


def test_benchmark_overlap(spark, folder):
    items = {i: LETTERS.findall(lower(t)) for i, t in ITEMS}
    windows = [(i, tuple(w[at : at + 13])) for i, w in items.items() if w for at in range(max(1, len(w) - 12))]
    for doc_id, row in found(spark, folder, Q.benchmark_overlap).items():
        words = LETTERS.findall(lower(dict(TEXTS)[doc_id]))
        hits, names = set(), set()
        for name, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and tuple(words[at : at + len(window)]) == window:
                    hits |= set(range(at, at + len(window)))
                    names.add(name)
        expected = (len(words), len(hits), len(names), sha(",".join(sorted(names))), len(hits) > 0 and 20 * len(hits) >= len(words))
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected


def test_document_shards(spark, folder):
    rows, texts = found(spark, folder, Q.document_shards), dict(TEXTS)
    slots = {}
    for doc_id, row in rows.items():
        text = (texts[doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.grown_shard) == (len(text) + 8, zlib.crc32(text), None)
        slots.setdefault(row.shard, []).append(row.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows[3].shard == rows[704].shard


def test_packed_pieces_hold_every_token_once(spark, folder):
    tokenizer = Tokenizer.from_file(Q.tokenizer_path())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in TEXTS}
    parts, sequences = {}, {}
    for r in Q.packed_pieces(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        parts.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, total in [*((parts[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == total if total else at <= 4096


def test_license_notices(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for doc_id, row in found(spark, folder, Q.license_notices).items():
        words = LETTERS.findall(lower(dict(TEXTS)[doc_id]))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_near_duplicates(spark, folder):
    sets = {}
    for doc_id, text in TEXTS:
        words = SPACED.findall(lower(text))
        sets[doc_id] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = groups(sets, linked)
    for doc_id, row in found(spark, folder, Q.near_duplicates).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[doc_id]), label[doc_id], label[doc_id] == doc_id)


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(Q.tokenizer_path())
    for doc_id, row in found(spark, folder, Q.token_counts).items():
        text = dict(TEXTS)[doc_id] or ""
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 2048)


def test_simhash_duplicates(spark, folder):
    prints = {}
    for doc_id, text in TEXTS:
        words = SPACED.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[at : at + 3]), 42) for at in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    label = groups(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    for doc_id, row in found(spark, folder, Q.simhash_duplicates).items():
        assert (row.fingerprint, row.component_id) == (f"{prints[doc_id]:016x}", label[doc_id])


def test_fill_in_middle_texts(spark, folder):
    forms = set()
    for doc_id, row in found(spark, folder, Q.fill_in_middle_texts).items():
        text, digest = dict(TEXTS)[doc_id] or "", sha(f"1:{doc_id}")
        chance = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
        low, high = sorted(h % (len(text) + 1) for h in chance[:2])
        prefix, middle, suffix = f"<P>{text[:low]}", f"<M>{text[low:high]}", f"<S>{text[high:]}"
        expected = ("spm", low, high - low, sha(suffix + prefix + middle)) if chance[3] % 100 < 20 else ("psm", low, high - low, sha(prefix + suffix + middle))
        if not text or re.search("<[PSM]>", text) or chance[2] % 100 >= 90:
            expected = ("plain", None, None, sha(text))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256, row.restored_sha256) == (len(text), *expected, sha(text))
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def climb(nodes, at):
    """The root over ``nodes``, and the siblings (left, right) above the one at place ``at``."""
    path = []
    while len(nodes) > 1:
        run = at - at % 8
        path.append((nodes[run:at], nodes[at + 1 : run + 8]))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], path


def test_manifest_check(spark, folder):
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows = {i: (i, source, lang, n, text) for i, text, lang, source, n in DOCUMENTS}
    trees = {}
    for i in sorted(rows):
        trees.setdefault(rows[i][2], []).append(i)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(rows[i]) for i in trees[lang]] for lang in langs}
    subroots = [climb(leaves[lang], 0)[0] for lang in langs]
    verified = set()
    for doc_id, row in found(spark, folder, Q.manifest_check).items():
        lang = rows[doc_id][2]
        subroot, path = climb(leaves[lang], trees[lang].index(doc_id))
        root, above = climb(subroots, langs.index(lang))
        folded = rows[doc_id]
        if zlib.crc32(str(doc_id).encode()) % 3 == 0 and folded[4] is not None:
            folded = (*folded[:4], lower(folded[4]))
        folded = leaf(folded)
        for left, right in path + above:
            folded = sha("".join([*left, folded, *right]))
        proof = sha("".join(x for left, right in path + above for x in left + right))
        expected = (leaf(rows[doc_id]), subroot, root, proof, folded, folded == root)
        assert (row.leaf, row.subroot, row.root, row.proof_sha256, row.folded_root, row.verified) == expected
        verified.add(row.verified)
    assert verified == {True, False}


def test_empty_tables(spark, folder):
    empty = new_work_dir(spark, "empty-corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    for query in (Q.simhash_duplicates, Q.fill_in_middle_texts, Q.manifest_check, Q.near_duplicates, Q.document_shards, Q.packed_pieces):
        assert query(spark, empty).count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    from ledgerflow.llm.fill_in_middle import rearrange
    from ledgerflow.llm.merkle import build_manifest, folded_root
    from ledgerflow.llm.simhash import simhash_groups
    from pyspark.sql import functions as F

    odd = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (4, None), (None, None), (5, "x " * 500_000)]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
    documents = spark.createDataFrame(odd, schema).withColumns({n: F.lit("own") for n in ("bits", "group", "n", "form", "tree", "size", "place", "path")})
    near = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(spark, documents).collect())
    assert near == [(0, 0), (0, 0), (4, 4), (5, 5), (5, 5), (5, 5)]
    assert sorted(r.n for r in rearrange(documents).collect()) == [0, 0, 7, 7, 7, 1_000_000]
    proofs = build_manifest(spark, documents, columns=("doc_id", "text"), group="doc_id", order="text", keep=("doc_id", "path"))
    assert proofs.count() == 6 and proofs.toDF("doc_id", "own", "leaf", "subroot", "root", "path").filter(folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 6


def test_page_verdicts(spark):
    path = new_work_dir(spark, "pages")
    hosts = ["example.net", "www.cheap-pills.example.net", "CASINO.example.com", "example.com", "spam.org", "spamless.org", "x.net", "adult"]
    urls = [f"http://{host}{rest}" for host in hosts for rest in ("", "/en/1?utm_source=a", "/de/", "/fr/x#y")] + [None, "", "casino.com/"]
    spark.createDataFrame([(i, url, "<p>") for i, url in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    rows = Q.page_verdicts(spark, path).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for r in rows:
        host, slash, rest = lower((urls[r.page_id] or "").partition("://")[2]).partition("/")
        judged_path = (slash + rest).split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in Q.URL_RULES if f".{host}".endswith(f".{h}") and judged_path.startswith(p)]
        unwanted = {"casino", "spam", "adult", "pills"} & set(host.replace("-", ".").split("."))
        _, rule, verdict = max(fits, default=(0, None, "block" if unwanted else "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, judged_path, rule, verdict), urls[r.page_id]
