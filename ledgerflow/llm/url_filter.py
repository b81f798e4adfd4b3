"""Judge URLs by a list of blocked and allowed hosts and paths, and by a list of blocked URLs.

Each list may hold many millions of entries.  A blocked Bloom filter, one 64-bit
word for each key, discards nearly all URLs that no entry fits; an exact join
on the entries themselves decides about the rest, so no false positive is left.
URLs are listed and looked up in a canonical form, so that other spellings of a
listed URL are found too.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The filter has at most so many 64-bit words (2 MB with their numbers), whatever the list's size.
MAX_WORDS = 1 << 17
#: Lists up to this length are sent to every task; longer ones are joined by a shuffle.
SMALL_LIST = 20_000


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that lead to the same page; null without ``://``.

    Scheme, fragment, default port, a leading ``www.`` or ``m.``, slashes at the path's end
    and parameters that only track visitors (``utm_...`` and ``ref``) are left out.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), r":(80|443)?$", "")
    query = F.regexp_extract(_behind_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike("^(utm_[^=]*|ref)(=|$)"))
    parameters = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(F.instr(url, "://") > 0, F.concat(host, F.rtrim(url_path(url), F.lit("/")), parameters))


def _bits(host: Column, path: Column) -> Column:
    """Four of 64 bits, chosen by the key's hash."""
    mark = F.xxhash64(F.lit("bits"), host, path)
    chosen = [f"shiftleft(1L, cast(shiftrightunsigned(_mark, {6 * i}) & 63 as int))" for i in range(4)]
    return F.expr(" | ".join(chosen)), mark


def bloom_filter(rules: DataFrame, words: int) -> DataFrame:
    """One row for each used word of the filter: its number ``block`` and its ``bits``."""
    return _with_marks(rules, words).groupBy("_block").agg(F.bit_or("_bits").alias("_filter"))


def _with_marks(keys: DataFrame, words: int) -> DataFrame:
    bits, mark = _bits(F.col("rule_host"), F.col("rule_path"))
    block = F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(words))
    return keys.withColumns({"_block": block, "_mark": mark}).withColumn("_bits", bits).drop("_mark")


def _filter_words(entries: int) -> int:
    return min(MAX_WORDS, 1 << max(6, (entries // 4).bit_length()))


def _find_entries(keys: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """``keys`` joined with those of ``entries`` that have the same host and path: by the filter, then exactly."""
    words = _filter_words(length)
    possible = (
        _with_marks(keys, words)
        .join(F.broadcast(bloom_filter(entries, words)), "_block")
        .filter(F.col("_filter").bitwiseAND(F.col("_bits")) == F.col("_bits"))
        .select(*keys.columns)
    )
    return possible.join(F.broadcast(entries) if length <= SMALL_LIST else entries.hint("shuffle_hash"), ["rule_host", "rule_path"])


def find_listed_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The distinct canonical URLs of ``pages`` that are among those of ``listed``, as ``canonical``; both have ``url``."""
    def keys(rows: DataFrame) -> DataFrame:
        return rows.select(canonical_url(F.col("url")).alias("rule_host"), F.lit("").alias("rule_path")).filter("rule_host is not null").distinct()

    entries = keys(listed)
    return _find_entries(keys(pages), entries, entries.count()).select(F.col("rule_host").alias("canonical"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule_host``, ``rule_path`` and ``verdict``.  A rule
    fits its host and all subdomains, if the URL's path starts with the rule's.
    The longest rule wins, then the smallest as text; of repeated rules the
    smallest verdict.  Where none fits, ``rule`` is null, and ``verdict`` is ``block``
    if the table ``blocked`` lists the URL in its column ``url``, in any spelling with the
    same canonical form, and else ``default``.  A URL that is null or has no ``://`` has an empty host and path.
    Scheme, query and fragment never matter.  Input columns with the four names
    are replaced; rows that repeat are all kept.
    """
    rules = rules.filter("rule_host is not null and rule_path is not null").groupBy("rule_host", "rule_path").agg(F.min("verdict").alias("verdict"))
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path"))
    # One row: the list's length, the lengths of its paths and the number of labels in its hosts, which URLs are cut to.
    label_count = F.size(F.split("rule_host", r"\."))
    length, cuts, depths = rules.agg(F.count("*"), F.collect_set(F.length("rule_path")), F.collect_set(label_count)).first()

    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    urls, url = pages.select("url"), F.col("url")
    # The input's columns stay together in one, so that their names cannot clash with others.
    pages = pages.select(F.struct(*others).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    labels = F.split("host", r"\.")
    fitting_depths = F.filter(F.array(*[F.lit(n) for n in sorted(depths)]).cast("array<int>"), lambda n: n <= F.size(labels))
    hosts = F.transform(fitting_depths, lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    paths = F.filter(F.array(*[F.lit(n) for n in sorted(cuts)]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(hosts).alias("rule_host"))
        .select("host", "path", "rule_host", F.explode(F.transform(paths, lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("rule_path"))
    )
    fitting = _find_entries(keys, rules, length)
    best = F.min(F.struct(-F.length("rule"), "rule", "verdict"))
    verdicts = fitting.groupBy("host", "path").agg(best.alias("_best"))
    judged = pages.join(verdicts, ["host", "path"], "left")
    unlisted = F.lit(default)
    if blocked is not None:
        judged = judged.join(find_listed_urls(urls, blocked).withColumn("listed", F.lit(True)), "canonical", "left")
        unlisted = F.when(F.col("listed"), "block").otherwise(default)
    return judged.select("page.*", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", unlisted).alias("verdict"))
