"""Score texts for toxicity with a classifier that does not hold mentions of groups against a text.

A linear classifier over words and word beginnings is fitted to labelled texts. Labelled
data often ties the names of groups of people to the toxic label, because insults mention
them. So each labelled text that names a group is also read with the name swapped for
another one, and any change of the score is penalised while fitting: what a text says
about a group can raise its score, the name of the group cannot.

Word beginnings let the classifier recognise inflected and compound forms it has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank.llm.frames import column, free_name, map_arrow
from pickrank.llm.tokens import ALPHANUMERIC_LOWER, BYTE_VALUES, prefix_hashes, range_hashes, text_slices, words

#: Names of groups of people in English, German, French and Spanish. Names in a row can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "refugiados", "inmigrantes"),
)
#: Lengths in bytes of the word beginnings used beside whole words.
BEGINNINGS = (4, 5, 6, 8)
_BITS = 22


class Model(NamedTuple):
    """Sorted feature hashes, their weights, and the weight of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the toxic label for each text."""
        seen = np.zeros(1 << _BITS, bool)
        seen[self.features >> np.uint64(64 - _BITS)] = True
        total = np.full(len(texts), self.bias)
        for first, n, text, feature in _features(texts, seen):
            place = np.searchsorted(self.features, feature)
            place[place == len(self.features)] = 0
            own = self.features[place] == feature if len(self.features) else np.zeros(len(feature), bool)
            total[first:first + n] += np.bincount(text[own], self.weights[place[own]], n)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: pa.Array, seen: np.ndarray | None = None):
    """Per slice: first text, number of texts, and the distinct (text, feature) pairs; ``seen`` preselects features."""
    for part in text_slices(texts):
        found = words(part, ALPHANUMERIC_LOWER)
        n = len(part.bounds) - 1
        text = np.repeat(np.arange(n), np.diff(found.bounds))
        prefix = prefix_hashes(BYTE_VALUES[ALPHANUMERIC_LOWER[part.data]])
        owner, feature = [], []
        for k in (0, *BEGINNINGS):
            if k:
                long = found.ends - found.starts >= k
                starts = found.starts[long]
                hashes, own = range_hashes(prefix, starts, starts + k) ^ np.uint64(k), text[long]
            else:
                hashes, own = found.hashes, text
            if seen is not None:
                kept = seen[hashes >> np.uint64(64 - _BITS)]
                hashes, own = hashes[kept], own[kept]
            owner.append(own)
            feature.append(hashes)
        owner, feature = np.concatenate(owner), np.concatenate(feature)
        order = np.lexsort((feature, owner))
        owner, feature = owner[order], feature[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
        yield part.first, n, owner[new], feature[new]


def swapped(text: str, terms=IDENTITY_TERMS, step: int = 1) -> str:
    """The text with every identity term replaced by the one ``step`` places on in its row."""
    other = {t: row[(i + step) % len(row)] for row in terms for i, t in enumerate(row)}
    return re.sub(r"\w+", lambda m: other.get(m[0].lower(), m[0]), text)


def fit(texts: list[str | None], labels: list[int], terms=IDENTITY_TERMS, fairness: float = 10.0, sparsity: float = 2e-4,
        n_features: int = 4096, significance: float = 5.0, steps: int = 300) -> Model:
    """Fit the classifier; ``fairness`` weighs the penalty on score changes under swapped identity terms.

    Of the words and word beginnings whose frequency differs between the labels by
    ``significance`` standard errors or more, at most the ``n_features`` best are used, and
    ``sparsity`` drives the weights of those that add little to 0. Both labels weigh the same,
    however rare one is.
    Labels all alike or no labels give a model that scores every text by that share.
    """
    y = np.asarray(labels, float)
    if not len(y) or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0, 0.01, 0.99))
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    texts = pa.array(texts, pa.large_string())
    counts = np.zeros((2, 1 << _BITS), np.int32)
    for first, _, text, feature in _features(texts):
        np.add.at(counts, (y[first + text].astype(np.intp), (feature >> np.uint64(64 - _BITS)).astype(np.intp)), 1)
    sizes = len(y) - y.sum(), y.sum()
    used = np.flatnonzero(counts[0] + counts[1] >= 3)
    clean, toxic = counts[:, used]
    del counts
    share = (clean + toxic) / len(y)
    error = np.sqrt((share * (1 - np.minimum(share, 1)) + 0.1 / len(y)) * (1 / sizes[0] + 1 / sizes[1]))
    apart = np.abs(toxic / sizes[1] - clean / sizes[0]) / error
    best = np.argsort(-apart, kind="stable")[:n_features]
    seen = np.zeros(1 << _BITS, bool)
    seen[used[best[apart[best] >= significance]]] = True

    def pairs(column):
        found = [(first + text, feature) for first, _, text, feature in _features(column, seen)]
        return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

    names = re.compile(r"\b(" + "|".join(re.escape(t) for row in terms for t in row) + r")\b", re.I) if terms else None
    naming = [(i, t) for i, t in enumerate(texts.to_pylist()) if names and t and names.search(t)]
    text, feature = pairs(texts)
    twins = np.array([i for i, _ in naming for _ in (1, 2)], np.int64)
    twin, twin_feature = pairs(pa.array([swapped(t, terms, k) for _, t in naming for k in (1, 2)], pa.large_string()))
    features = np.unique(np.concatenate((feature, twin_feature)))
    column, twin_column = np.searchsorted(features, feature), np.searchsorted(features, twin_feature)

    share = np.where(y == 1, 0.5 / sizes[1], 0.5 / sizes[0])
    w, bias, n, m = np.zeros(len(features)), 0.0, len(y), max(1, len(twins))
    memory, bias_memory = np.full(len(features), 1e-8), 1e-8
    for _ in range(steps):
        z = bias + np.bincount(text, w[column], n)
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * share
        slope = np.bincount(column, error[text], len(w)) 
        if len(twins):
            change = fairness * (z[twins] - bias - np.bincount(twin, w[twin_column], len(twins))) / m
            slope += np.bincount(column, np.bincount(twins, change, n)[text], len(w)) - np.bincount(twin_column, change[twin], len(w))
        memory += slope ** 2
        bias_memory += error.sum() ** 2
        rate = 0.3 / np.sqrt(memory)
        w -= rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        bias -= 0.3 * error.sum() / np.sqrt(bias_memory)
    return Model(features[w != 0], w[w != 0], float(bias))


def held_out(doc_id):
    """Whether a document is kept out of all fitting: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, max_chars: int = 200_000, **settings) -> Model:
    """Fit to labelled documents outside the held-out fifth.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id, so what
    reaches the driver is bounded; texts over ``max_chars`` are not used for fitting. NULL
    labels and ids are left out; of repeated labels the larger counts.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
            .where(F.length("text") <= max_chars)
            .join(F.broadcast(known), "doc_id").select("text", "label").toArrow())
    return fit(rows["text"].to_pylist(), rows["label"].to_pylist(), **settings)


def add_scores(docs: DataFrame, model: Model, name: str) -> DataFrame:
    """Add each text's score as column ``name``; NULL and empty texts score as texts without any known word."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text")))],
                                             [*batch.schema.names, name])

    return map_arrow(docs, work, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """One row per document: ``doc_id, held_out, score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Only the text decides a score. Held-out documents never take part in fitting, so their
    labels can judge the scores.
    """
    own = docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    return (add_scores(own, fit_to_labels(docs, labels, **settings), "score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def remove_toxic(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that score under 0.5, with their columns as they were."""
    score = free_name(docs, "score")
    return add_scores(docs, fit_to_labels(docs, labels, **settings), score).where(F.col(score) < 0.5).drop(score)
