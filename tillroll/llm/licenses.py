"""Find known licences by the digest of a whole text in canonical form.

Two texts are the same licence if they differ only in case, punctuation, white space,
copyright lines and spellings that are held to be equivalent.  The canonical form removes
these differences; its digest then meets the digests of known licences in an equality join.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tillroll.llm.license_texts import all_licenses

# Spellings held to be equivalent in licence texts: what is replaced, and by what.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("authorisation", "authorization"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("wilful", "willful"),
    ("https www", "http www"),
)
# A whole line that states who holds the copyright, or reserves all rights.
COPYRIGHT_LINE = re.compile(
    r"^[^\w\n]*(?:copyright[^\w\n]*(?:\(c\)|©|\d)|\(c\)|©|all rights reserved)[^\n]*$", re.MULTILINE)
WORD = re.compile(r"[^\W_]+")


def canonical(text: str | None) -> str:
    """`text` in lower case without copyright lines, punctuation and variant spellings."""
    lowered = (text or "").lower()
    if "copyright" in lowered or "(c)" in lowered or "©" in lowered or "all rights" in lowered:
        lowered = COPYRIGHT_LINE.sub(" ", lowered)
    words = f" {' '.join(WORD.findall(lowered))} "
    for variant, usual in EQUIVALENT_SPELLINGS:
        words = words.replace(variant, usual)
    return words.strip()


def digest(text: str | None) -> bytes | None:
    """Digest of the canonical text; null if it has no words."""
    words = canonical(text)
    return hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=16).digest() if words else None


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licence texts, or those given, as a table (license, text)."""
    return spark.createDataFrame(pd.DataFrame(texts or all_licenses(), columns=["license", "text"]), "license string, text string")


@F.pandas_udf(BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    return texts.map(digest)


@F.pandas_udf(ArrayType(BinaryType()))
def line_digests(texts: pd.Series) -> pd.Series:
    """Digests of a text's lines, each once."""
    return texts.map(lambda text: list({digest(line) for line in (text or "").split("\n")} - {None}))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of whole documents and of the notices that they hold as lines.

    Args:
        docs: doc_id (unique) and text; other columns are ignored.
        known: license and text.  Of licences with the same canonical text the first by name
            counts.

    Returns one row per document: doc_id, license (the known licence that its whole text is,
    else null) and notices (sorted licences of single lines, empty if there are none).  A text
    that is null or has no letter or digit is no licence.
    """
    digests = known.select(text_digest("text").alias("digest"), "license").where("digest is not null").groupBy(
        "digest").agg(F.min("license").alias("license"))
    source = docs.select("doc_id", "text")
    whole = source.select("doc_id", text_digest("text").alias("digest")).join(digests, "digest", "left")
    notices = (
        source.select("doc_id", F.explode(line_digests("text")).alias("digest")).join(digests, "digest")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole `documents` table for the known licences."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), known_licenses(spark))
