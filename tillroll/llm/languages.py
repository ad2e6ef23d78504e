"""Identify languages in two steps: the family first, then the language within the family.

A text is described by the shares of its letter trigrams, hashed to a fixed number of
features.  A multinomial logistic regression tells families apart.  Within a family, one
linear support vector machine for each pair of languages votes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Languages of one family, by their codes.  A language that is not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
FEATURES = 4096
# The sampled texts are dealt to this many tasks, each of which keeps its share in memory.
TRAINING_TASKS = 8
TEXTS_AT_A_TIME = 64
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
# ASCII bytes that are no letters become spaces; A-Z is lowered before.
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return text is not None and any(m[0].isalpha() for m in LETTER.finditer(text))


def trigram_features(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the lowered text, as a vector of length 1."""
    spaced = b" " + text.lower().encode("utf-8", "replace").translate(SPACED) + b" "
    codes = np.frombuffer(spaced, np.uint8).astype(np.int32)
    trigrams = codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]
    blank = (codes[:-2] == 32) & (codes[1:-1] == 32)
    counts = np.bincount((trigrams % FEATURES)[~blank], minlength=FEATURES).astype(np.float32)
    return counts / (np.linalg.norm(counts) or 1)


@dataclass
class LanguageModel:
    """Linear weights of the family step and of each pair of languages within a family."""

    families: list[str]
    family_weights: np.ndarray
    family_bias: np.ndarray
    members: dict[str, list[str]]
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score (0 to 1): the family's probability times the mean vote."""
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        features = trigram_features(text)
        scores = self.family_weights @ features + self.family_bias
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        languages = self.members[self.families[best]]
        votes = dict.fromkeys(languages, 0.0)
        for (one, other), (weights, bias) in self.pairs.items():
            if one in votes and other in votes:
                vote = 1 / (1 + np.exp(-2 * np.clip(weights @ features + bias, -20, 20)))
                votes[one] += vote
                votes[other] += 1 - vote
        winner = max(languages, key=votes.get)
        sure = votes[winner] / (len(languages) - 1) if len(languages) > 1 else 1.0
        return winner, float(chances[best] / chances.sum() * sure)


def _training_rows(labelled: DataFrame, per_language: int) -> DataFrame:
    """About `per_language` texts of each language: those whose id hashes lowest.

    Each text is learned from as a whole and, so that short texts are known as well, by its
    first few words.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    wanted = F.lit(False)
    for language, count in counts.items():
        wanted |= (F.col("lang") == language) & (share < per_language / count)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A text has thousands of features, so only those of a few are held at a time.
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                few, rows = batch[start:start + TEXTS_AT_A_TIME], []
                for text, language in zip(few["text"], few["lang"]):
                    if has_letter(text):
                        rows += [(language, trigram_features(t)) for t in (text, " ".join(text.split()[:4]))]
                yield pd.DataFrame(rows, columns=["lang", "shares"])

    return labelled.where(wanted).select("text", "lang").repartition(TRAINING_TASKS).mapInPandas(
        describe, "lang string, shares array<float>").select("lang", array_to_vector("shares").alias("features"))


def train_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train both steps on a bounded sample of texts with a known language.

    Args:
        labelled: doc_id, text and lang; rows with a null lang are left out.
        per_language: how many texts of each language are learned from, about.

    Without any labelled text the model answers `und` to everything.
    """
    rows = _training_rows(labelled.where("lang is not null"), per_language).persist()
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    family = {language: FAMILY_OF.get(language, language) for language in languages}
    families = sorted(set(family.values()))
    members = {name: [x for x in languages if family[x] == name] for name in families}
    weights, bias = np.zeros((len(families), FEATURES)), np.zeros(len(families))

    def label_of(positions: dict[str, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in positions.items() for x in pair])[F.col("lang")].cast("double")

    if len(families) > 1:
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, standardization=False).fit(
            rows.withColumn("label", label_of({x: families.index(family[x]) for x in languages})))
        weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    model = LanguageModel(families, weights, bias, members)
    for names in members.values():
        for one, other in combinations(names, 2):
            fitted = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(
                rows.where(F.col("lang").isin(one, other)).withColumn("label", label_of({one: 1, other: 0})))
            model.pairs[one, other] = fitted.coefficients.toArray(), fitted.intercept
    rows.unpersist()
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to documents; columns of these names are replaced.

    Only `text` is looked at.  A null text, or one without a letter, is `und` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_predicted")).select(*kept, "_predicted.*")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict all of them.

    Args:
        docs: doc_id, text and lang; other columns are ignored.

    Returns doc_id, held_out, lang_pred and score.
    """
    source = docs.select("doc_id", "text", "lang").withColumn("held_out", is_held_out(F.col("doc_id")))
    model = train_languages(source.where(~F.col("held_out")))
    return predict_languages(source.select("doc_id", "held_out", "text"), model).drop("text")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the whole `documents` table."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
