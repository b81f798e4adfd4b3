"""URL rules and neighbours against brute force, and held-out accuracy of the toxicity model."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.nearest import hilbert_positions, nearest_vectors
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.org", "", "block")]


def test_url_rules(spark):
    hosts = ["NET", "a.net", "example.net", "x.example.net", "notexample.net", "org", "a.org", "b.a.org", "xorg", ""]
    urls = [f"{s}{h}{p}" for s in ("http://", "x://", "") for h in hosts for p in ("", "/", "/en/1?q", "/fr/#x", "?/en/")] + [None, "http://a.net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    for r in judge_urls(pages, rules).collect():
        host, path = "", ""
        if r.url and "://" in r.url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", r.url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(-len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = min(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *best[1:])
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_listed_urls_are_found_in_any_spelling(spark):
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    same = ["http://www.bad.com/a/?x=1&utm_source=feed#top", "https://m.BAD.com:443/a?ref=2&x=1", "x://bad.com/a//?x=1&&"]
    others = ["http://bad.com/a", "http://bad.com/a?x=2", "http://bad.com/A?x=1", "http://sub.bad.com/a?x=1", "bad.com/a?x=1", "", None]
    by_rule = ["http://example.net/en/1", "http://net/"]
    pages = spark.createDataFrame([(u, 1, 2) for u in same + others + by_rule], "url string, canonical int, _best int")
    blocked = spark.createDataFrame([(u,) for u in ["https://bad.com/a?x=1", "http://example.net/en/1", None, "no scheme"] + [f"http://{i}.com/" for i in range(30_000)]], "url string")
    for listed in (blocked, blocked.limit(4)):  # sent to every task, or joined by a shuffle
        found = judge_urls(pages, rules, listed)
        assert found.columns == ["url", "canonical", "_best", "host", "path", "rule", "verdict"]
        assert {r.url: r.verdict for r in found.collect()} == dict.fromkeys(same, "block") | dict.fromkeys(others, "allow") | {by_rule[0]: "allow", by_rule[1]: "block"}
    assert judge_urls(pages, rules, blocked.limit(0)).filter("verdict = 'block'").count() == 1


def test_hosts_with_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "net/x"), (2, "http://" + "." * 50_000 + "/x")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    assert {r.page_id: r.rule for r in judge_urls(pages, rules).collect()} == {1: "net/", 2: None}


def test_hilbert_curve_visits_neighbours():
    cells = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    positions = hilbert_positions(cells, 3)
    assert sorted(positions) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((3_000, 16))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-50, None), (-100, [0.0] * 16), (-150, [float("nan")] * 16), (-200, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table, F.col("vec_id") % 50 == 0, block=200).toPandas()
    hits = 0
    for query in range(0, 3_000, 50):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(1))
        distance[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, distance[own.vec_id], rtol=1e-14, atol=0) and len(own) == 10
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3_000), distance))[:10]))
    assert hits >= 0.9 * 600
    assert list(found[found.query_id == 100].sort_values("rank").vec_id) == list(range(101, 111))
    assert nearest_vectors(spark, table.limit(0), F.lit(True)).count() == 0


def exact_neighbours(vectors, query, k=10):
    distance = np.sqrt(np.square(vectors - vectors[query]).sum(1))
    distance[query] = np.inf
    return list(np.lexsort((np.arange(len(vectors)), distance))[:k])


def test_no_neighbour_is_lost_in_a_table_much_larger_than_a_block(spark):
    vectors = np.random.default_rng(3).standard_normal((20_000, 64))
    table = spark.createDataFrame(enumerate(vectors.tolist()), "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table, F.col("vec_id") % 500 == 0, block=50).toPandas().sort_values("rank")
    for query in range(0, 20_000, 500):
        assert list(found[found.query_id == query].vec_id) == exact_neighbours(vectors, query)


def test_neighbours_within_a_dense_group(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((6_000, 16))
    vectors[::3] = vectors[0] + 1e-9 * random.standard_normal((2_000, 16))
    table = spark.createDataFrame(enumerate(vectors.tolist()), "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table, F.col("vec_id") % 300 == 0, block=50).toPandas().sort_values("rank")
    for query in range(0, 6_000, 300):
        assert list(found[found.query_id == query].vec_id) == exact_neighbours(vectors, query)


def test_vectors_of_other_lengths_are_searched_apart(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(10, [0.0, 1.0, 2.0]), (11, [1.0, 1.0, 2.0]), (12, [1.0] * 4)]
    found = nearest_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=2)
    near = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    assert [near[0, 1], near[0, 2], near[4, 1], near[4, 2], near[10, 1], near[11, 1]] == [1, 2, 3, 2, 11, 10]
    assert len(near) == 12


def test_toxicity_on_held_out_texts(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(4)
    calm, rude = [f"word{i}" for i in range(300)], [f"grobian{c}" for c in "abcdefgh"]
    rows = []
    for i in range(3_000):
        words = rng.choices(calm, k=rng.randint(5, 80))
        if toxic := int(rng.random() < 0.2):
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(rude))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame([*rows, (9_000, None, None), (9_001, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(spark, table.select("doc_id", "text"), table.filter("doc_id % 3 > 0").select("doc_id", "toxic"))
    scored = model.score(table).toPandas()
    assert scored.toxicity.between(0, 1).all() and len(scored) == 3_002
    held = scored[(scored.doc_id % 3 == 0) & (scored.doc_id < 9_000)]
    assert ((held.toxicity >= 0.7) == (held.toxic == 1)).mean() > 0.97
    unlabelled = fit_toxicity(spark, table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert unlabelled.score(table).filter("toxicity = 0").count() == 3_002
