"""Scoring texts for toxicity with a classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, pieces
from salesmart.llm.words import ALPHANUMERIC, Words, find_words, ranges, word_hashes

BUCKETS = 1 << 19
DIMENSIONS = 4
GRAMS = (3, 4, 5)
#: Words averaged at once. A text scores as its worst stretch, so that length doesn't hide an insult.
STRETCH = 8
#: Most labelled documents of each class that the classifier learns from.
SAMPLE_PER_CLASS = 2500
#: Most text that it learns from; about twenty times as much memory is needed for that.
SAMPLE_BYTES = 24 << 20
#: Weight of the clean class as a whole; above one half, since a wrong rejection costs a good document.
CLEAN_WEIGHT = 0.6
_GAP = pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary())
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Classifier:
    """Subword embeddings, and the linear softmax over their average.

    A word's vector is the mean over itself and its character n-grams, so a misspelt word
    that was never seen shares most of its vector with the word it stands for.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: pa.Array, toxic: np.ndarray, epochs: int = 80, rate: float = 0.25, seed: int = 7) -> "Classifier":
        """Learn embeddings and output layer together, by Adam on the cross-entropy of each text's worst stretch.

        For the first third of the epochs every stretch counts with its text's label, which
        finds the words that tell the classes apart.
        """
        words = _words(texts)
        _, sample, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        grams, count = _grams(Words(words.data, words.start[sample], words.end[sample], np.array([0, len(sample)])))
        stretch_of, text_of = _stretches(words)
        stretch_starts = np.flatnonzero(np.r_[True, np.diff(stretch_of) != 0]) if len(word) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[stretch_starts, len(word)]).astype(np.float32)
        label = toxic.astype(np.float32)[text_of]
        weigh = np.where(toxic, (1 - CLEAN_WEIGHT) / max(1, toxic.sum()), CLEAN_WEIGHT / max(1, (~toxic).sum())).astype(np.float32)
        share = weigh[text_of] / np.bincount(text_of, minlength=len(toxic))[text_of]
        text_starts = np.flatnonzero(np.r_[True, np.diff(text_of) != 0]) if len(text_of) else np.zeros(0, np.int64)
        random = np.random.default_rng(seed)
        made = cls(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                   random.normal(0, 0.1, DIMENSIONS).astype(np.float32), 0.0)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (made.embeddings, made.weights, np.zeros(1, np.float32))]
        starts = np.cumsum(count) - count
        for epoch in range(epochs if len(text_of) else 0):
            worth = made.embeddings @ made.weights
            word_worth = np.add.reduceat(worth[grams], starts) / count
            logit = np.add.reduceat(word_worth[word], stretch_starts) / sizes + made.bias
            slope = (1 / (1 + np.exp(-logit)) - label) * share
            if epoch >= epochs // 3:
                worst = np.repeat(np.maximum.reduceat(logit, text_starts), np.diff(np.r_[text_starts, len(logit)]))
                slope = np.where(logit == worst, slope / share * weigh[text_of], 0)
            per_word = np.bincount(word, (slope / sizes)[stretch_of], len(count)) / count
            pull = np.bincount(grams, np.repeat(per_word, count), BUCKETS).astype(np.float32)
            slopes = (pull[:, None] * made.weights + 1e-7 * made.embeddings, pull @ made.embeddings, np.array([slope.sum()], np.float32))
            steps = []
            for (mean, square), g in zip(moments, slopes):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                scale = np.sqrt(1 - 0.99 ** (epoch + 1)) / (1 - 0.9 ** (epoch + 1))
                steps.append(rate * scale * mean / (np.sqrt(square) + 1e-8))
            made.embeddings -= steps[0]
            made.weights -= steps[1]
            made.bias -= float(steps[2][0])
        return made

    def scorer(self) -> "Scorer":
        return Scorer((self.embeddings @ self.weights).astype(np.float32), self.bias)


@dataclass
class Scorer:
    """The trained layers multiplied out: what each n-gram adds to the logit."""

    worth: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; that of the bias alone for texts without words."""
        words = _words(texts)
        logits = np.full(len(texts), self.bias, np.float64)
        if len(words.start):
            grams, count = _grams(words)
            word_worth = np.add.reduceat(self.worth[grams], np.cumsum(count) - count, dtype=np.float64) / count
            stretch_of, text_of = _stretches(words)
            sizes = np.bincount(stretch_of)
            stretch = np.bincount(stretch_of, word_worth) / sizes + self.bias
            starts = np.flatnonzero(np.r_[True, np.diff(text_of) != 0])
            logits[text_of[starts]] = np.maximum.reduceat(stretch, starts)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _words(texts: pa.Array) -> Words:
    """Words of letters and digits, with a byte between any two texts."""
    parted = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), *_GAP)
    return find_words(parted, ALPHANUMERIC, lower=True)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its n-grams, word for word, and how many each word has. Word ends count as characters."""
    data = np.concatenate([[np.uint8(32)], np.where(ALPHANUMERIC[words.data], words.data, np.uint8(32)), np.full(16, 32, np.uint8)])
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    length = words.end - words.start
    counts = [np.maximum(length + 3 - n, 0) for n in GRAMS]
    total = sum(counts) + 1
    grams, free = np.empty(int(total.sum()), np.int32), np.cumsum(total) - total
    for n, count in zip(GRAMS, counts):
        chunk = eights[ranges(words.start, count)] & np.uint64((1 << 8 * n) - 1)
        grams[ranges(free, count)] = _bucket(chunk * np.uint64(8) + np.uint64(n))
        free += count
    # The whole word, by its first and last bytes and its length.
    ends = eights[np.maximum(words.end + 1 - 8, 0)] >> np.uint64(8)
    grams[free] = _bucket(eights[words.start + 1] ^ (ends * _SPREAD) ^ length.astype(np.uint64))
    return grams, total


def _bucket(x: np.ndarray) -> np.ndarray:
    return (x * _SPREAD >> np.uint64(64 - 19)).astype(np.int32)


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The stretch that each word lies in, and the text that each stretch lies in."""
    count = words.count
    of_text = -(-count // STRETCH)
    place = np.arange(len(words.start)) - np.repeat(words.first[:-1], count)
    base = np.cumsum(of_text) - of_text
    return np.repeat(base, count) + place // STRETCH, np.repeat(np.arange(len(count)), of_text)


def train(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          per_class: int = SAMPLE_PER_CLASS) -> Scorer:
    """Fit the classifier on up to `per_class` labelled documents of each class, those whose ids have the smallest hashes.

    Of those, the first `SAMPLE_BYTES` of text count. One task learns from them, and only what each n-gram is worth, 2 MB, comes back.
    Rows without id, text or label are left out. A document labelled both ways is toxic. Without any labelled text every text scores 0.5.
    """
    known = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
             .groupBy(id).agg(F.max(label).cast("int").alias("_label")))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64(id), id).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = documents.select(id, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen), id)
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64(id), id, text).select(text, "_label")
    learned = ordered.mapInArrow(_learn, "worth binary, bias double").first()
    return Scorer(np.frombuffer(learned["worth"], np.float32), learned["bias"]) if learned else Scorer(np.zeros(BUCKETS, np.float32), 0.0)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels, left = [], [], SAMPLE_BYTES
    for batch in pieces(batches, 0, SAMPLE_BYTES // 64):
        if left > 0:
            texts.append(batch.column(0).cast(pa.large_binary()))
            labels.append(batch.column(1).to_numpy() == 1)
            left -= pc.sum(pc.binary_length(texts[-1])).as_py()
    if texts:
        scorer = Classifier.fit(pa.concat_arrays(texts), np.concatenate(labels)).scorer()
        yield pa.RecordBatch.from_pydict({"worth": [scorer.worth.tobytes()], "bias": [float(scorer.bias)]})


def score(documents: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Add `score`, the probability from 0 to 1 that a whole text is toxic. Null texts score as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    return add_columns(documents, "score double", lambda column: [pa.array(shared.value(column))], text)
