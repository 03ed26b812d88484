"""Languages of documents as mixtures, estimated from letter sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.store import even_sample, sized, stored

UNKNOWN = "und"
#: Slots for sequences of three letters, and how many labelled documents of each language the model is fitted on at most.
SLOTS, TRAINING_DOCUMENTS = 1 << 16, 5_000
#: Texts whose checksums are sent to every executor; more are joined by shuffle.
BROADCAST_TEXTS = 1_000_000
#: A document is read in segments of so many sequences, each taken to be in one language.
SEGMENT = 96
#: Rounds of expectation and maximisation.
ROUNDS = 8
#: Letter sequences overlap, so a segment's likelihood counts for a third.
WEIGHT = 1 / 3
#: Characters that are scored at once.
CHUNK = SEGMENT * 8192


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _slots(text: str) -> np.ndarray:
    """The slot of each three-letter sequence, with anything but letters as a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(16)


@dataclass
class LanguageModel:
    """Log-probability of every slot (rows) in every language (columns)."""

    languages: list[str]
    scores: np.ndarray

    def segments(self, text: str) -> np.ndarray:
        """Log-likelihood of each segment of a text (rows) in each language."""
        parts = []
        for at in range(0, len(text), CHUNK):
            scores = self.scores[_slots(text[at:at + CHUNK])]
            parts.append(np.add.reduceat(scores, np.arange(0, len(scores), SEGMENT), axis=0))
        return np.concatenate(parts) * WEIGHT


def _mixtures(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each document by expectation-maximisation, and the log-likelihood they reach.

    ``likelihood`` has the segments of all documents in order; ``starts`` where each begins; ``allowed`` by document
    the languages that may have a share.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    top = likelihood.max(axis=1, keepdims=True)
    relative = np.exp(likelihood - top)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = relative * np.repeat(shares, sizes, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint / total, starts, axis=0) / sizes[:, None]
    total = (relative * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(total) + top[:, 0], starts)


def infer(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """By document and language: its share in the chosen set of languages, and in a mixture of all.

    Sets of one to all languages, the largest shares first, compete; each further language must raise the
    log-likelihood by more than half the logarithm of the number of segments.
    """
    segments = [model.segments(text).astype(np.float64) for text in texts]
    starts = np.cumsum([0, *map(len, segments[:-1])])
    likelihood = np.concatenate(segments)
    sizes = np.array([len(s) for s in segments])
    everything, _ = _mixtures(likelihood, starts, np.ones((len(texts), len(model.languages))))
    single = np.add.reduceat(likelihood, starts, axis=0)
    best = single.max(axis=1)
    chosen = np.eye(len(model.languages))[single.argmax(axis=1)]
    order = np.argsort(-everything, axis=1, kind="stable")
    for count in range(2, len(model.languages) + 1):
        allowed = np.zeros_like(everything)
        np.put_along_axis(allowed, order[:, :count], 1, axis=1)
        shares, reached = _mixtures(likelihood, starts, allowed)
        reached -= (count - 1) * (0.5 * np.log(sizes) + 1)
        better = reached > best
        best[better], chosen[better] = reached[better], shares[better]
    return chosen, everything


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id: no model learns from them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_languages(docs: DataFrame, sizes: DataFrame | None = None) -> LanguageModel:
    """Fits a model on ``text`` and ``lang`` of documents that aren't held out.

    Of each language an even sample of about TRAINING_DOCUMENTS is read, or all if it has fewer; every language is
    learned, however rare. ``sizes`` is as in ``even_sample``.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                          & ~F.coalesce(held_out(F.col("doc_id")), F.lit(True))).select("doc_id", "lang", "text")
    sample = even_sample(labelled, "lang", "doc_id", TRAINING_DOCUMENTS, sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                seen, text = counts.setdefault(lang.as_py(), np.zeros(SLOTS, dtype=np.int64)), text.as_py()
                for at in range(0, len(text), CHUNK):
                    seen += np.bincount(_slots(text[at:at + CHUNK]), minlength=SLOTS)
        for lang, seen in counts.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(seen[slots])],
                                             names=["lang", "slot", "count"])

    rows = (sample.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(count, "lang string, slot bigint, count bigint")
            .groupBy("lang", "slot").agg(F.sum("count").alias("count")).toPandas())  # SLOTS rows a language at most
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((SLOTS, len(languages)))
    counts[rows["slot"], [languages.index(x) for x in rows["lang"]]] = rows["count"]
    return LanguageModel(languages, np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` (by language) of every document, from its whole text.

    ``lang_pred`` is the language with the largest share and ``score`` its share when all languages compete. A text
    that is null or has no letter is ``und`` with score 0, as is every text if the model has learned no language.
    Repeated rows and null ids are kept; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if text and model.languages and any(map(str.isalpha, text)) else None
                     for text in batch.column(1).to_pylist()]
            names, scores, shares = [UNKNOWN] * len(texts), np.zeros(len(texts)), [{} for _ in texts]
            held: list[int] = []
            size = 0
            for k, text in enumerate([*texts, None]):
                if text:
                    held.append(k)
                    size += len(text)
                if held and (size > CHUNK or k == len(texts)):
                    chosen, everything = infer(model, [texts[i] for i in held])
                    first = chosen.argmax(axis=1)
                    scores[held] = np.clip(everything[np.arange(len(held)), first], 0, 1)
                    for i, best, mixture in zip(held, first, chosen):
                        names[i] = model.languages[best]
                        shares[i] = {model.languages[j]: float(mixture[j]) for j in np.flatnonzero(mixture > 0.005)}
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores), pa.array([list(s.items()) for s in shares],
                                                                              pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "shares"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, shares map<string,double>")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those in which no language can be told: null texts and texts without a letter.

    The model learns from the ``lang`` of these documents. What is decided depends on the text alone, so repeated rows and
    those with a null ``doc_id`` are treated alike. All columns are kept.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")  # a checksum names the text
    found = predict_languages(texts, train_languages(docs)).where(F.col("lang_pred") == UNKNOWN)
    unknown = stored(found.select(F.col("doc_id").alias("unknown")).distinct(), "texts-without-language")
    return docs.join(sized(unknown, BROADCAST_TEXTS), F.xxhash64(docs["text"]) == unknown["unknown"], "left_anti")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of the corpus, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict_languages(docs, train_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")
