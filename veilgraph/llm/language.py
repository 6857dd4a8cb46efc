"""Language identification by family first, then by language within the family.

Close languages differ in few letter groups, which drown among those that tell
families apart. So one set of linear support vector machines picks the family, and each family
has its own set for its languages. Every set compares its classes two by two and
the class that wins most comparisons is taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "pl": "slavic", "cs": "slavic", "uk": "slavic", "bg": "slavic",
}
BINS = 4096
TRAINING_ROWS = 500  # of each language
UNKNOWN = "und"


def letter_groups(text: str) -> np.ndarray:
    """Shares of hashed groups of three bytes in a lower-cased text, as a unit vector."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    groups = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(groups >> np.uint32(32 - BINS.bit_length() + 1), minlength=BINS))
    return (counts / max(1e-9, float(np.linalg.norm(counts)))).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class Pairwise:
    """Linear support vector machines that compare classes two by two."""

    classes: tuple[str, ...]
    weights: np.ndarray  # BINS + 1 rows, a column for each pair

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Pairwise:
        """Minimise the squared hinge loss of every pair by accelerated gradient descent."""
        classes = tuple(sorted(set(labels)))
        columns = []
        for a, b in combinations(classes, 2):
            pair = (labels == a) | (labels == b)
            x = np.hstack([vectors[pair], np.ones((pair.sum(), 1), np.float32)])
            y = np.where(labels[pair] == a, 1, -1).astype(np.float32)
            balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
            w = ahead = np.zeros(x.shape[1], np.float32)
            for step in range(steps):
                short = np.maximum(0, 1 - y * (x @ ahead)) * y * balance
                moved = ahead - 0.25 * (2 * penalty * ahead - 2 * (short @ x))
                w, ahead = moved, moved + step / (step + 3) * (moved - w)
            columns.append(w)
        return cls(classes, np.stack(columns, 1) if columns else np.zeros((vectors.shape[1] + 1, 0), np.float32))

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The winning class, and how sure its closest comparison is (0.5 to 1)."""
        margins = vector @ self.weights[:-1] + self.weights[-1]
        wins, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), m in zip(combinations(range(len(self.classes)), 2), margins):
            wins[a if m >= 0 else b] += 1
            least[a], least[b] = min(least[a], m), min(least[b], -m)
        best = max(range(len(wins)), key=lambda i: (wins[i], least[i]))
        return self.classes[best], float(1 / (1 + np.exp(-2 * max(0.0, least[best]))))


@dataclass(frozen=True)
class LanguageModel:
    families: Pairwise
    languages: Mapping[str, Pairwise]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without letters."""
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0
        vector = letter_groups(text)
        family, sure = self.families.predict(vector)
        language, within = self.languages[family].predict(vector)
        return language, sure * within


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    families: Mapping[str, str] = FAMILIES, training_rows: int = TRAINING_ROWS,
) -> LanguageModel:
    """Learn from about ``training_rows`` rows of each language, drawn by a hash of the id.

    Rows without a language or without letters are left out. Languages that ``families`` does not name form
    one family of their own. Without any rows, the model answers ``und``.
    """
    vector = F.arrow_udf(lambda texts: pa.array([
        letter_groups(t.as_py()).tobytes() if has_letter(t.as_py()) else None for t in texts], pa.binary()), "binary")
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(
        F.xxhash64(F.col(id_col)).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    share = {r.lang: training_rows / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel(Pairwise((), np.zeros((BINS + 1, 0))), {})
    wanted = F.element_at(F.create_map(*(F.lit(x) for kv in share.items() for x in kv)), F.col("lang"))
    drawn = rows.filter(F.pmod("key", F.lit(1 << 20)) < wanted * (1 << 20))
    sample = drawn.select("lang", vector("text").alias("vector")).filter("vector IS NOT NULL").toArrow().sort_by("lang")
    if not len(sample):
        return LanguageModel(Pairwise((), np.zeros((BINS + 1, 0))), {})
    vectors = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(len(sample), BINS)
    labels = np.array(sample["lang"].to_pylist(), dtype=object)
    family = np.array([families.get(x, "other") for x in labels], dtype=object)
    members = defaultdict(set)
    for f, x in zip(family, labels):
        members[f].add(x)
    return LanguageModel(Pairwise.fit(vectors, family), {f: Pairwise.fit(vectors[family == f], labels[family == f]) for f in members})


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"]
        )

    return predicted(text)
