"""Toxicity scores from subword embeddings.

Every word is a bag of hashed character n-grams, so a misspelled word shares
most of its vectors with the usual spelling. The vectors of the
most toxic passages are averaged and go into a linear softmax; vectors and
softmax are trained together. So a long text scores no lower for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import hashed_sample
from pitwall.llm.words import Words, slices, spans_hash, split_words

SAMPLE = 5000  # labelled texts that training may use
GRAMS = (3, 4, 5)  # bytes of an n-gram; words are enclosed in < and >
BUCKETS, SIZE = 1 << 17, 8
PASSAGE = 1  # words that are averaged
WORST = 2  # passages that make up a text's score
COMMON = 3  # texts that must hold a word before training uses it
SCALE = 15.0  # of the averaged vectors
STEPS, RESELECT, RATE, DECAY = 80, 4, 0.05, 0.01


@dataclass
class Passages:
    """Texts as passages of words, with each distinct word once."""

    split: Words
    first: np.ndarray  # where each distinct word stands first
    words: np.ndarray  # distinct word at each place of the texts
    bounds: np.ndarray  # first word of each passage, and the end
    texts: np.ndarray  # text of each passage

    @property
    def sizes(self) -> np.ndarray:
        """Number of n-grams of each distinct word."""
        length = (self.split.ends - self.split.starts)[self.first] + 2
        return sum(np.maximum(length - n + 1, 0) for n in GRAMS)

    def grams(self, rows: np.ndarray) -> np.ndarray:
        """Buckets of the n-grams of the given distinct words, one word after the other."""
        data, starts, ends = self.split.data, self.split.starts[self.first[rows]], self.split.ends[self.first[rows]]
        length = ends - starts + 2
        last = np.cumsum(length)
        first = last - length
        padded = data[np.clip(np.arange(length.sum()) - np.repeat(first - starts + 1, length), 0, len(data) - 1)]
        padded[first], padded[last - 1] = ord("<"), ord(">")
        room = np.repeat(last, length) - np.arange(len(padded))
        found = [np.flatnonzero(room >= n) for n in GRAMS]
        hashes = [spans_hash(padded, begin, begin + n) % np.uint64(BUCKETS) for n, begin in zip(GRAMS, found)]
        order = np.argsort(np.concatenate(found), kind="stable")
        return np.concatenate(hashes)[order].astype(np.int64)


def passages(texts: pa.Array) -> Passages:
    words = split_words(texts, lower=True)
    _, first, place = np.unique(words.codes, return_index=True, return_inverse=True)
    per_text = -(-words.counts // PASSAGE)
    text = np.repeat(np.arange(len(per_text)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    bounds = np.append(words.bounds[:-1][text] + number * PASSAGE, len(words.codes))
    return Passages(words, first, place, bounds, text)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds; no part is empty."""
    return np.add.reduceat(values, bounds[:-1], axis=0) if len(bounds) > 1 else values[:0]


@dataclass
class Model:
    vectors: np.ndarray  # BUCKETS x SIZE
    weights: np.ndarray  # SIZE x 2
    bias: np.ndarray  # 2

    @property
    def toxic(self) -> np.ndarray:
        """What each n-gram adds to the odds of label 1."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a text without a word has no evidence against it."""
        p = passages(texts)
        size = p.sizes
        own = _sums(self.toxic[p.grams(np.arange(len(size)))], np.append(0, np.cumsum(size)))
        sums, totals = (_sums(x[p.words], p.bounds) for x in (own, size))
        worst = _worst(sums / totals, p.texts)
        evidence = np.bincount(p.texts[worst], sums[worst], len(texts))
        evidence /= np.maximum(np.bincount(p.texts[worst], totals[worst], len(texts)), 1)
        odds = SCALE * evidence + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _worst(odds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The WORST most toxic passages of each text; ``texts`` ascends."""
    order = np.lexsort((-odds, texts))
    return order[np.arange(len(order)) - np.searchsorted(texts, texts[order]) < WORST]


def _columns(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the value vectors that share a row number."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Model:
    """Fit vectors and softmax by Adam on what is, at each point, the worst of each text.

    Only words that occur in COMMON texts take part: a word of a single text
    tells nothing about others. N-grams of other words keep the zero vector.
    """
    share = np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99)
    bias = np.array([np.log(1 - share), np.log(share)])
    model = Model(np.zeros((BUCKETS, SIZE)), np.random.default_rng(seed).normal(0, 1, (SIZE, 2)), bias)
    p = passages(texts)
    if not len(p.texts) or labels.min() == labels.max():
        return model
    size = p.sizes
    totals = _sums(size[p.words], p.bounds)
    passage = np.repeat(np.arange(len(p.texts)), np.diff(p.bounds))
    seen_in = np.bincount(np.unique(p.texts[passage] * len(size) + p.words) % len(size), minlength=len(size))
    common = np.flatnonzero(seen_in >= COMMON)
    number = np.full(len(size), -1)
    number[common] = np.arange(len(common))
    own = np.repeat(np.arange(len(common)), size[common])
    gram = p.grams(common)
    used = number[p.words] >= 0
    passage, word = passage[used], number[p.words[used]]
    known = np.bincount(p.texts, minlength=len(texts)) > 0
    target = np.eye(2)[labels]

    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (model.vectors, model.weights, model.bias)]
    for step in range(1, STEPS + 1):
        vectors = _columns(own, model.vectors[gram], len(common))
        if step % RESELECT == 1:
            toxic = vectors @ (model.weights[:, 1] - model.weights[:, 0])
            worst = _worst(np.bincount(passage, toxic[word], len(p.texts)) / totals, p.texts)
            chosen = np.zeros(len(p.texts), bool)
            chosen[worst] = True
            places = chosen[passage]
            row, column = p.texts[passage[places]], word[places]
            total = np.maximum(np.bincount(p.texts[worst], totals[worst], len(texts)), 1)[:, None] / SCALE
        mean = _columns(row, vectors[column], len(texts)) / total
        logits = mean @ model.weights + model.bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * known[:, None] / known.sum()
        back = error @ model.weights.T / total
        slope = _columns(gram, _columns(column, back[row], len(common))[own], BUCKETS)
        slopes = (slope + DECAY / known.sum() * model.vectors, mean.T @ error, error.sum(axis=0))
        for value, slope, (first, second) in zip((model.vectors, model.weights, model.bias), slopes, state):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def fit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on a sample of about SAMPLE labelled texts.

    The sample is drawn from the labels, whose other columns don't matter, and
    is the same in every run. Labels other than 0 and 1 and null texts take no part.
    """
    known = labels.select(labels[f"`{id}`"].alias("id"), labels[f"`{label}`"].cast("int").alias("label"))
    drawn = hashed_sample(known.where(F.col("label").isin(0, 1)), SAMPLE)
    texts = documents.select(documents[f"`{id}`"].alias("id"), documents[f"`{text}`"].alias("text"))
    # The sample's size is bounded, so the texts need not be shuffled to meet it.
    rows = texts.join(F.broadcast(drawn), "id").where("text is not null").orderBy("id", "text", "label")
    sample = rows.select("text", "label").toArrow().combine_chunks()
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return train(texts, np.asarray(sample["label"], dtype=np.int64))


def with_scores(documents: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Replace each whole text by its score (0 to 1); a null text counts as empty. Every row stays."""
    kept = [c for c in documents.columns if c not in (text, score)]
    source = documents.select(*[documents[f"`{c}`"] for c in kept], documents[f"`{text}`"].alias("text to score"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to score"):
            scores = pa.array(shared.value.score(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*kept, score])

    return source.mapInArrow(run, ", ".join([*fields, f"`{score}` double"]))
