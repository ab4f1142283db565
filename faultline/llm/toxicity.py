"""Scoring texts for toxicity, learnt from document labels, down to the sentence.

Only whole documents are labelled, but one toxic sentence makes a document
toxic.  So each sentence gets its own probability from its words and word
beginnings, and a document's score is the chance that at least one sentence is
toxic: 1 - product(1 - p).  Training fits the labels through that product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.words import NOT_ALPHANUMERIC, hash_words, text_bytes

PREFIXES = (4, 5, 6)
_END = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's feature hashes (a row per word), its sentence, and the first byte and text of each sentence."""
    words, start, bounds, *parts = hash_words(data, offsets, NOT_ALPHANUMERIC, PREFIXES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    ended = np.concatenate([[0], np.cumsum(_END[data])])[start]
    new = np.ones(len(words), bool)
    new[1:] = (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])
    # A prefix and a whole word are different features.
    hashes = np.stack([words, *(p + np.uint64(size) for size, p in zip(PREFIXES, parts))], axis=1)
    return hashes, np.cumsum(new) - 1, start[new], text[new]


def _known(features: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all hashes that are known features: the word and the feature's number."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    return (hit := np.nonzero(features[place] == hashes))[0], place[hit]


def _pieces(texts: pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the first text of a piece, the number of its texts, and its words' features, their sentences and the sentences' texts."""
    first = 0
    for chunk in texts.chunks:
        for start, data, offsets in text_bytes(chunk):
            hashes, sentence, _, text = _sentences(data, offsets)
            yield first + start, len(offsets) - 1, hashes, sentence, text
        first += len(chunk)


def _features_by_text(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct feature hashes of every text, a piece at a time, and the text that each is from."""
    for first, count, hashes, sentence, text in _pieces(texts):
        bounds = np.searchsorted(text[sentence], np.arange(count + 1))
        own = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield np.concatenate(own), np.repeat(first + np.arange(count), [len(h) for h in own])


def _choose_features(texts: pa.ChunkedArray, toxic: np.ndarray, weight: np.ndarray, share: float, most: int) -> np.ndarray:
    """The features that stand out in toxic documents: the surplus over their expected count, in standard deviations.

    Features of at least three toxic texts are found first, so that only these are counted in all texts.
    """
    features, bad_texts = np.zeros(0, np.uint64), np.zeros(0)
    for hashes, text in _features_by_text(texts):
        hashes = hashes[toxic[text] == 1]
        merged, place = np.unique(np.concatenate([features, hashes]), return_inverse=True)
        features, bad_texts = merged, np.bincount(place, np.concatenate([bad_texts, np.ones(len(hashes))]), len(merged))
    features = features[bad_texts >= 3]
    seen, bad = np.zeros(len(features)), np.zeros(len(features))
    for hashes, text in _features_by_text(texts):
        at, number = _known(features, hashes)
        seen += np.bincount(number, weight[text[at]], len(features))
        bad += np.bincount(number, (toxic * weight)[text[at]], len(features))
    surplus = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    chosen = np.flatnonzero(surplus > 3)
    return features[np.sort(chosen[np.argsort(-surplus[chosen], kind="stable")][:most])]


def fit(texts: pa.ChunkedArray, toxic: np.ndarray, weight: np.ndarray, most_features: int = 4000, steps: int = 400) -> Model:
    """Learn from labelled texts, each of which stands for `weight` others.

    Without both labels the model only knows the overall share.
    """
    weight = weight * (len(weight) / max(weight.sum(), 1e-9))
    share = ((toxic * weight).sum() + 0.5) / (len(toxic) + 1)
    features = _choose_features(texts, toxic, weight, share, most_features)

    texts_of, word_sentence, word_feature, count = [], [], [], 0
    for first, _, hashes, sentence, text in _pieces(texts):
        word, number = _known(features, hashes)
        word_sentence.append(sentence[word] + count)
        word_feature.append(number)
        texts_of.append(text + first)
        count += len(text)
    text, at, number = (np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64, copy=False) for parts in (texts_of, word_sentence, word_feature))
    del texts_of, word_sentence, word_feature
    weights, bias = np.zeros(len(features) + 1), -5.0
    weights[-1] = bias
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p = _sigmoid(weights[-1] + np.bincount(at, weights[number], len(text)))
        clean = np.exp(np.bincount(text, np.log1p(-p), len(toxic)))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[text] * weight[text] * p
        gradient = np.append(np.bincount(number, pull[at], len(features)), pull.sum()) - 0.05 * weights * (np.arange(len(weights)) < len(features))
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(features, weights[:-1], float(weights[-1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-np.clip(x, -30, 30))), 1e-12, 1 - 1e-9)


def _sample(docs: DataFrame, labels: DataFrame, most_documents: int, most_bytes: int) -> DataFrame:
    """Up to `most_documents` documents of each label (doc_id, toxic, weight), in the order of a hash of the id.

    The weight is how many labelled documents of its kind each one stands for.
    """
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(sizes, "doc_id").where(F.col("bytes") <= most_bytes // 20)
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}  # two rows
    parts = []
    for label in (0, 1):
        order = [F.xxhash64("doc_id"), F.col("doc_id")]
        first = known.where(F.col("toxic") == label).orderBy(*order).limit(most_documents)
        running = F.sum("bytes").over(Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        parts.append(first.withColumn("running", running).where(F.col("running") <= most_bytes // 2))
    drawn = parts[0].union(parts[1]).withColumn("drawn", F.count("*").over(Window.partitionBy("toxic")))
    total = F.when(F.col("toxic") == 1, float(counts.get(1, 0))).otherwise(float(counts.get(0, 0)))
    return drawn.select("doc_id", "toxic", (total / F.col("drawn")).alias("weight"))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 3000, most_bytes: int = 100_000_000) -> Model:
    """Fit on a bounded sample of labelled documents (doc_id, toxic 0/1), weighted to the labels' true shares.

    The fit runs in one task.  It sees at most `most_documents` of each label
    and `most_bytes` of text, none of them longer than a twentieth of that.
    Without any labelled document everything scores near 0.
    """
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(_sample(docs, labels, most_documents, most_bytes), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, sample_schema)
        model = fit(table["text"], table["toxic"].to_numpy().astype(np.float64), table["weight"].to_numpy())
        columns = [pa.array(np.append(model.features, np.uint64(0)).view(np.int64)), pa.array(np.append(model.weights, model.bias))]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "weight"])

    sample_schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("toxic", pa.int32()), ("weight", pa.float64())])
    rows = (
        sample.select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int"), "weight")
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, "feature long, weight double")
        .collect()
    )  # one row per feature, 4001 at most
    if not rows:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    features = np.array([r["feature"] for r in rows[:-1]], np.int64).view(np.uint64)
    return Model(features, np.array([r["weight"] for r in rows[:-1]]), rows[-1]["weight"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, score (0 to 1) and `sentences`: start, end (code points) and score of those that are likely toxic.

    A text without words, or a null text, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, found = [np.zeros(0)], []
            for _, data, offsets in text_bytes(batch.column(1)):
                hashes, sentence, start, text = _sentences(data, offsets)
                word, number = _known(model.features, hashes)
                p = _sigmoid(model.bias + np.bincount(sentence[word], model.weights[number], len(text)))
                scores.append(-np.expm1(np.bincount(text, np.log1p(-p), len(offsets) - 1)))
                spans: list[list] = [[] for _ in offsets[1:]]
                for s in np.flatnonzero(p >= 0.5):
                    begin = offsets[text[s]]
                    end = start[s + 1] if s + 1 < len(text) and text[s + 1] == text[s] else offsets[text[s] + 1]
                    before, own = ((data[a:b] & 0xC0 != 0x80).sum() for a, b in ((begin, start[s]), (start[s], end)))
                    spans[text[s]].append({"start": int(before), "end": int(before + own), "score": float(p[s])})
                found += spans
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.clip(np.concatenate(scores), 0, 1)), pa.array(found, span_type)], ["doc_id", "score", "sentences"]
            )

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>")
