"""Licence scan by canonical digests.

A text is brought to a canonical form: lower case, no copyright lines, one
spelling for equivalent words, no punctuation, single blanks. The digest of
the entire form is joined to the digests of known licences, so a licence file
is recognised whatever its layout or copyright holder. Each line is looked up
in the same way, which finds notices such as "Released under the MIT License."
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.licence_texts import FULL_TEXTS, KNOWN

# Licence text that can stand at the start of a wrapped line, though it begins like the name of a holder.
LICENCE_TEXT = (
    r"[^\p{L}\p{N}]{1,3}(?:holders?|notices?|owners?|ownership|and|laws?|licen[cs]e|also|are|disclaimer|doctrines|if|interest|line|of th(?:e|is|at)|on|or"
    r"|patent|permission|resulting|statement|the (?:software|library|program)|those|treaty)\b"
    r"|(?s:.{0,200}?)everyone\s+is\s+permitted\s+to\s+copy|\s+\(c\)\s+\S{4,6}\s+<?(?:name\s+of\s+author|your\s+name)"
)
# A line that names a holder.
COPYRIGHT_LINE = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*(?:(?:portions )?copyright\b(?!{LICENCE_TEXT})"
    r"|\(c\) ?[0-9]{4}|©|all rights reserved)[^\n]*$"
)
# Words with several accepted spellings; of each, only the part in brackets is kept.
EQUIVALENT = (
    r"\b(?:(licen)[cs]e|(sub|non) |(acknowledg)e?ment|(favo|hono)u?r|(organi)[sz]ation|(fulfil)l?ment|(http)s?\b"
    r"|(merchant)[ai]bility|(per) ?cent\b|(copyright) (?:owner|holder))"
)


def canonical(text: Column) -> Column:
    """The form of a text on which digests are taken; empty if nothing is left of it."""
    form = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(form, EQUIVALENT, "".join(f"${k}" for k in range(1, 11)))


def digest(text: Column) -> Column:
    """Digest of the canonical form; empty for null."""
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def known_digests(spark: SparkSession) -> DataFrame:
    """``licence`` and ``digest`` of the licences and notices that this module knows."""
    table = lambda rows, value: spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(x).alias(value)) for name, x in rows))))
    known = table(KNOWN, "text").select("licence", digest(F.col("text")).alias("digest"))
    full = table([(name, x) for name, digests in FULL_TEXTS.items() for x in digests], "digest")
    return known.union(full).dropDuplicates(["digest"])


def find_licences(df: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each entire text or line that is a known licence or notice.

    ``known`` has ``licence`` and ``digest`` (see :func:`digest`), one row for
    each digest. Columns: ``key``, ``line`` (from 1; 0 for the entire text),
    ``licence``, ``digest``. A text of one line is reported as a text only.
    Null and empty texts match nothing; repeated documents are reported each
    time.
    """
    lines = F.split(F.col(text), r"\r?\n")
    parts = F.when(F.size(lines) > 1, F.concat(F.array(F.col(text)), lines)).otherwise(F.array(F.col(text)))
    units = df.select(F.col(key), F.posexplode(parts).alias("line", "part"))
    found = units.select(key, "line", digest(F.col("part")).alias("digest")).join(known.select("licence", "digest"), "digest")
    return found.select(key, "line", "licence", "digest")


def document_licences(documents: DataFrame) -> DataFrame:
    """Licences and notices found in the documents."""
    return find_licences(documents, F.broadcast(known_digests(documents.sparkSession)))
