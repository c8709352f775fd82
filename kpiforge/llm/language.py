"""Identify the language of texts with interpolated Kneser-Ney character models.

Each language has a model of order ORDER over letters and word breaks. A model is a set of sorted arrays: packed
character runs with their interpolated probabilities, and packed contexts with their back-off weights. A text gets the
language whose model codes it in the fewest bits a character. Texts that even the best model codes much worse than
that language's own documents are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm.words import slices

ORDER = 4
#: Documents of each language that its model is fitted on, chosen by a hash of their ids.
SAMPLE_DOCS, SAMPLE_CHARS = 1_000, 20_000_000
#: A text is rejected when its cross-entropy is this many standard deviations above its language's mean.
REJECT = 6.0
UNKNOWN = "und"

_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(65536)], np.uint16)


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts, each between word breaks, and where each text starts. Letters are in lower case;
    everything else is one word break. Rare characters beyond the first plane share codes with others."""
    raw = np.frombuffer(" ".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    codes = _LETTERS[raw & 0xFFFF]
    far = np.flatnonzero(raw >= 65536)
    if len(far):
        kinds, kind = np.unique(raw[far], return_inverse=True)
        codes[far] = np.array([max(33, c & 0xFFFF) if chr(c).isalpha() else 32 for c in kinds.tolist()], np.uint16)[kind]
    keep = np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))
    keep[starts] = True
    return codes[keep], (np.cumsum(keep) - 1)[starts]


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """The run of ``size`` characters that ends at each place, packed into one number."""
    padded = np.concatenate([np.full(size - 1, 32, np.uint64), codes.astype(np.uint64)])
    out = np.zeros(len(codes), np.uint64)
    for k in range(size):
        out = (out << np.uint64(16)) | padded[k:k + len(codes)]
    return out


@dataclass
class KneserNey:
    """Sorted arrays of one language's model; ``grams[k]`` has runs of k + 1 characters."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    mean: float = 0.0
    deviation: float = 1.0

    @classmethod
    def fit(cls, texts: list[str]) -> KneserNey:
        """Fit on all texts; how well texts of the language usually fit is measured on every fifth, by a model of the rest."""
        model, kept_out = cls._fit(texts), texts[::5]
        rest = [t for k, t in enumerate(texts) if k % 5]
        entropy = (cls._fit(rest) if rest else model).entropy(kept_out)
        model.mean, model.deviation = float(entropy.mean()), float(max(0.05, entropy.std()))
        return model

    @classmethod
    def _fit(cls, texts: list[str]) -> KneserNey:
        codes, starts = letters(texts)
        runs, counts = np.unique(np.delete(_runs(codes, ORDER), starts), return_counts=True)
        levels = [(runs, counts)]
        for size in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a run
            levels.append(np.unique(levels[-1][0] & np.uint64(2 ** (16 * size) - 1), return_counts=True))
        levels.reverse()
        grams, backoff, below = [], [], None
        for size, (runs, counts) in enumerate(levels, 1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))
            contexts, at, kinds = np.unique(runs >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(at, counts)
            weight = discount * kinds / total
            lower = 1 / 65536 if below is None else below(runs & np.uint64(2 ** (16 * size - 16) - 1))
            chance = (counts - discount) / total[at] + weight[at] * lower
            grams.append((runs, chance))
            backoff.append((contexts, weight))
            below = lambda r, g=grams[-1]: g[1][np.searchsorted(g[0], r)]
        return cls(grams, backoff, float(backoff[0][1][0]) / 65536)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length of the last character of each packed run, given those before it."""
        chance = np.full(len(runs), self.floor)
        for size, ((known, chances), (contexts, weights)) in enumerate(zip(self.grams, self.backoff), 1):
            own = runs & np.uint64(2 ** (16 * size) - 1) if size < 4 else runs
            if size > 1:
                at = np.minimum(np.searchsorted(contexts, own >> np.uint64(16)), len(contexts) - 1)
                chance = np.where(contexts[at] == own >> np.uint64(16), weights[at] * chance, chance)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            chance = np.where(known[at] == own, chances[at], chance)
        return -np.log2(chance)

    def entropy(self, texts: list[str]) -> np.ndarray:
        return entropies(texts, {"": self})[0][:, 0]


def entropies(texts: list[str | None], models: dict[str, KneserNey]) -> tuple[np.ndarray, np.ndarray]:
    """Bits a character of each text under each model, and how many letters each text has."""
    codes, starts = letters(texts)
    runs, at = np.unique(_runs(codes, ORDER), return_inverse=True)
    lengths = np.diff(starts)
    table = np.stack([m.bits(runs) for m in models.values()], 1)
    sums = np.stack([np.add.reduceat(table[at, k], starts[:-1]) for k in range(len(models))], 1)
    return sums / lengths[:, None], np.add.reduceat((codes != 32).astype(np.int64), starts[:-1])


def fit_models(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, KneserNey]:
    """A model for each ``lang`` of ``docs`` (doc_id, text, lang). NULL texts and languages are not learned from.

    Each is fitted on ``sample_docs`` documents at most, and on no more once these hold ``sample_chars`` characters.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0").select(
        "doc_id", "text", "lang", F.xxhash64("doc_id").alias("place"))
    first = known.select("lang", "doc_id", "place", F.length("text").alias("size"))
    # Every task sends its first; a round over parts of a language keeps the last one small.
    for part in ([F.pmod(F.xxhash64("place"), F.lit(64))], []):
        order = Window.partitionBy("lang", *part).orderBy("place", "doc_id")
        first = first.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    so_far = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    picked = first.select("lang", "doc_id", so_far.alias("so_far")).where(F.col("so_far") < sample_chars)
    # At most sample_docs rows a language.
    rows = known.join(F.broadcast(picked.select("lang", "doc_id").distinct()), ["lang", "doc_id"])
    texts: dict[str, list[str]] = {}
    for row in rows.dropDuplicates(["lang", "doc_id"]).orderBy("lang", "place", "doc_id").select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: KneserNey.fit(own) for lang, own in texts.items()}


def with_language(docs: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """Every row of ``docs`` (text and others) with language, nearest_language and language_score.

    ``nearest_language`` is the best model's, ``language`` the same or ``und`` where the text is rejected; both are
    ``und`` and the score is 0 for texts that are NULL or have no letter. Earlier columns of these names are replaced.
    """
    docs = docs.drop("language", "nearest_language", "language_score")
    names = [*models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                if names:
                    entropy, size = entropies(texts, models)
                    best = entropy.argmin(1)
                    least = entropy[np.arange(len(texts)), best]
                    odds = np.exp2(-(entropy - least[:, None]) * np.clip(size, 1, 50)[:, None]).sum(1)
                    means = np.array([[m.mean, m.deviation] for m in models.values()])[best]
                    far = least > means[:, 0] + REJECT * means[:, 1]
                    near = [names[b] if n else UNKNOWN for b, n in zip(best, size)]
                    kept = [UNKNOWN if f else n for f, n in zip(far, near)]
                    score = np.where(size > 0, 1 / odds, 0.0)
                else:
                    near = kept = [UNKNOWN] * len(texts)
                    score = np.zeros(len(texts))
                for name, values in (("language", kept), ("nearest_language", near), ("language_score", score)):
                    part = part.append_column(name, pa.array(values))
                yield part

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("language", T.StringType()), T.StructField(
        "nearest_language", T.StringType()), T.StructField("language_score", T.DoubleType())]))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of the ``documents`` table; one in four documents is held out of the learning.

    ``language`` is the same as ``lang_pred``, or ``und`` where the text fits none of the languages well.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = with_language(docs.select("doc_id", "text"), fit_models(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest_language").alias("lang_pred"),
                        F.col("language_score").alias("score"), "language")
