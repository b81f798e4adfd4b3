"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places that its id decides.
``regexp_count`` says how many characters it has, and a pattern made for each row,
with counted possessive groups, captures all three parts in one match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of each hundred texts, how many are rearranged, and how many of these begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Characters are counted in blocks of this many first, so that a long text makes no match for each of them.
COUNTED = 1024


def _characters(text: Column) -> Column:
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{COUNTED}}}+")) * COUNTED
    return (blocks + F.regexp_count(F.substring(text, blocks + 1, F.lit(COUNTED)), F.lit("(?s)."))).cast("long")


def rearrange(documents: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars, output) of all ``documents``.

    ``n`` counts code points.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``.  A text stays plain if it is null, which
    counts as empty, or empty, holds one of the markers, or has no id, and by chance
    for every tenth id; the lengths of its parts are null then.  Rows that
    repeat an id and text get equal results.  Columns other than ``doc_id`` and
    ``text`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [chance[i] % (F.col("n") + 1) for i in range(2)]
    marked = F.expr(" or ".join(f"contains(text, '{mark}')" for mark in (PREFIX, SUFFIX, MIDDLE)))
    plain = F.coalesce((F.col("n") == 0) | marked | (chance[2] % 100 >= REARRANGED), F.lit(True))
    drawn = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest")).withColumn("n", _characters(F.col("text")))
    formed = drawn.withColumn("form", F.when(plain, "plain").when(chance[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    cut = formed.withColumns({"prefix_chars": F.when(~plain, F.least(*cuts)), "middle_chars": F.when(~plain, F.greatest(*cuts) - F.least(*cuts))})
    parts = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)\z", "prefix_chars", "middle_chars")
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", parts, order))
    return cut.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` made ``output`` from."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
