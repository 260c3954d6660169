"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word's embedding joins one row from each of two hashed tables, so two words
share it only if both hashes collide. Filters one, two and three words wide
slide over the whole text; the largest response of each filter feeds a
logistic layer. It learns from every labelled text: each task trains a copy of
the network on its share of them, and the copies are averaged after each pass.
Thresholds are then calibrated per language on all of these texts; the
language never enters a score.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.labelled import training_texts
from claimlake.llm.text_hash import text_slices, words
from claimlake.sources.catalog import ensure_checkpoint_dir

HASH_BITS = 18
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Bytes of text scored at once, so that the responses stay in the processor's cache.
SCORED_BYTES = 1 << 17
#: Thresholds are multiples of one part in this many.
THRESHOLD_STEPS = 10_000
#: A language needs this many toxic training texts for a threshold of its own.
LEAST_TOXIC = 20
#: Copies are averaged in whole multiples of 1 / AVERAGED_PARTS, whose sums are the same in any order.
AVERAGED_PARTS = 1 << 32


@dataclass
class ToxicityModel:
    """Two embedding tables, filters by width and offset, the logistic layer and the thresholds by language."""

    tables: tuple[np.ndarray, np.ndarray]
    filters: dict[int, np.ndarray]  # width -> (width, 2 * DIMENSIONS, FILTERS)
    shifts: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.7


def _word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its row in either table; and each text's offset into them."""
    hashes, at, _, _ = words(data, offsets, lower=True, split_signs=True)
    mask = np.uint64((1 << HASH_BITS) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask], axis=1).astype(np.int32), at


def _responses(model: ToxicityModel, embedded: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """Responses of the filters of one width at every word, one row per filter.

    Words past a text's end count as zero; ``left`` has the number of words
    from each word to its text's end.
    """
    out = model.filters[width][0].T @ embedded
    for k in range(1, width):
        more = model.filters[width][k].T @ embedded[:, k:]
        more[:, left[:-k] <= k] = 0
        out[:, :-k] += more
    return out + model.shifts[width][:, None]


def _embed(model: ToxicityModel, rows: np.ndarray) -> np.ndarray:
    """The embeddings of the words, one column per word."""
    return np.ascontiguousarray(np.concatenate([model.tables[0][rows[:, 0]], model.tables[1][rows[:, 1]]], axis=1).T)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _text_rows(texts: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """The word rows of each text."""
    rows: list[np.ndarray] = []
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, _, data, offsets in text_slices(chunk):
            ids, at = _word_rows(data, offsets)
            rows += [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    return rows


def _count_texts(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How many texts of either label have each row of either table: side x label x row."""
    counts = np.zeros((2, 2, 1 << HASH_BITS))
    for r, y in zip(rows, labels, strict=True):
        for side in (0, 1):
            counts[side, int(y), np.unique(r[:, side])] += 1
    return counts


def _new_model(counts: np.ndarray, total: np.ndarray) -> ToxicityModel:
    """Random filters; the first dimension of each table starts as the log-odds of its words' texts.

    ``total`` has the number of texts of either label.
    """
    random, tables = np.random.default_rng(11), []
    for side in (0, 1):
        clean, toxic = counts[side]
        odds = np.log((toxic + 0.5) / (total[1] + 1)) - np.log((clean + 0.5) / (total[0] + 1))
        odds *= clean + toxic >= 3  # too few texts to tell
        table = random.normal(0, 0.05, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
        table[:, 0] = np.clip(odds, -3, 3) / 3
        tables.append(table)
    filters = {w: random.normal(0, 0.1, (w, 2 * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, [0, DIMENSIONS], : FILTERS // 2] += 0.5
    shifts = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
    return ToxicityModel((tables[0], tables[1]), filters, shifts, random.normal(0.3, 0.1, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)


def _arrays(model: ToxicityModel) -> list[np.ndarray]:
    """All that is learned but the bias."""
    return [*model.tables, *model.filters.values(), *model.shifts.values(), model.weights]


def _learn(
    model: ToxicityModel, grown: list[np.ndarray], rows: list[np.ndarray], labels: np.ndarray, total: np.ndarray, seed: int, rate: float
) -> None:
    """One pass over the texts by AdaGrad, one text at a time, changing the model in place.

    ``grown`` has the summed squares of the gradients: for each of the model's
    arrays, then for the bias. Both labels weigh the same by their ``total``.
    """
    sums = {id(a): g for a, g in zip(_arrays(model), grown, strict=False)}

    def step(array: np.ndarray, at, gradient: np.ndarray) -> None:
        sums[id(array)][at] += gradient**2
        array[at] -= rate * gradient / np.sqrt(sums[id(array)][at])

    order, share = np.random.default_rng(seed).permutation(len(rows)), 0.5 * total.sum() / total
    for i in order:
        r = rows[i]
        if not len(r):
            continue
        embedded, left = _embed(model, r), np.arange(len(r), 0, -1)
        best, pooled = {}, []
        for w in WIDTHS:
            out = _responses(model, embedded, left, w)
            best[w] = out.argmax(axis=1)
            pooled.append(np.maximum(out[np.arange(FILTERS), best[w]], 0))
        p = np.concatenate(pooled)
        error = float((_sigmoid(p @ model.weights + model.bias) - labels[i]) * share[int(labels[i])])
        back = error * model.weights * (p > 0)
        step(model.weights, slice(None), error * p)
        grown[-1] += error**2
        model.bias -= rate * error / float(grown[-1][0]) ** 0.5
        places, parts = [], []
        for j, w in enumerate(WIDTHS):
            g = back[j * FILTERS : (j + 1) * FILTERS]
            step(model.shifts[w], slice(None), g)
            # Where each filter lay; what reached past the text's end was zero and learns nothing.
            place = best[w] + np.arange(w)[:, None]
            inside = (place < len(r)) & (g != 0)
            place = np.minimum(place, len(r) - 1)
            places.append(place[inside])
            parts.append((model.filters[w].transpose(0, 2, 1) * g[:, None])[inside])
            step(model.filters[w], slice(None), (embedded[:, place] * (g * inside)).transpose(1, 0, 2))
        place, part = r[np.concatenate(places)], np.concatenate(parts)
        for side in (0, 1):
            at, group = np.unique(place[:, side], return_inverse=True)
            summed = np.zeros((len(at), DIMENSIONS), np.float32)
            np.add.at(summed, group, part[:, side * DIMENSIONS : (side + 1) * DIMENSIONS])
            step(model.tables[side], at, summed)


def _no_gradients(model: ToxicityModel) -> list[np.ndarray]:
    return [np.full_like(a, 1e-2) for a in _arrays(model)] + [np.full(1, 1e-2)]


def train(sample: pa.Table, epochs: int = 5, rate: float = 0.1) -> ToxicityModel:
    """Learn from a table of ``text, label, lang`` rows on this machine; ``fit`` does so for tables of any size.

    Without both labels every text scores 0.5 and none is called toxic.
    """
    labels, rows = sample["label"].to_numpy(), _text_rows(sample["text"])
    total = np.bincount(labels.astype(int), minlength=2)
    model = _new_model(_count_texts(rows, labels), total)
    if not total.all():
        model.weights[:] = 0
        return model
    grown = _no_gradients(model)
    for epoch in range(epochs):
        _learn(model, grown, rows, labels, total, epoch, rate)
    scores = np.concatenate([score_texts(model, c) for c in sample["text"].chunks])
    found = pa.table({"lang": sample["lang"], "label": sample["label"], "step": (scores * THRESHOLD_STEPS).astype(int)})
    _calibrate(model, found.group_by(["lang", "step"]).aggregate([("label", "count"), ("label", "sum")]).rename_columns(["lang", "step", "texts", "toxic"]))
    return model


def _calibrate(model: ToxicityModel, found: pa.Table, precision: float = 0.95) -> None:
    """Per language, the lowest threshold at which ``precision`` of the flagged training texts are toxic.

    ``found`` has the number of texts, and of toxic ones, by language and step of the score.
    """
    langs = np.array([x or "" for x in found["lang"].to_pylist()])
    for lang in np.unique(langs):
        here = found.filter(pa.array(langs == lang)).sort_by([("step", "descending")])
        toxic, texts = np.cumsum(here["toxic"].to_numpy()), np.cumsum(here["texts"].to_numpy())
        good = np.flatnonzero(toxic >= precision * texts)
        if toxic[-1] >= LEAST_TOXIC and len(good):
            model.thresholds[str(lang)] = float(np.clip(here["step"][int(good[-1])].as_py() / THRESHOLD_STEPS, 0.3, 0.95))


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a text without words gets the bias alone."""
    out = np.full(len(column), _sigmoid(np.float64(model.bias)))
    for lo, hi, data, offsets in text_slices(column, SCORED_BYTES):
        rows, at = _word_rows(data, offsets)
        full = np.flatnonzero(at[1:] > at[:-1])
        if not len(full):
            continue
        embedded = _embed(model, rows)
        left = np.repeat(at[1:], np.diff(at)) - np.arange(len(rows))
        pooled = [np.maximum(np.maximum.reduceat(_responses(model, embedded, left, w), at[full], axis=1), 0) for w in WIDTHS]
        out[lo:hi][full] = _sigmoid(model.weights @ np.concatenate(pooled) + model.bias)
    return out


def _partition(batches: Iterator[pa.RecordBatch]) -> tuple[list[np.ndarray], np.ndarray]:
    """Word rows and labels of a partition's texts."""
    rows, labels = [], [np.zeros(0, int)]
    for b in batches:
        rows += _text_rows(b.column("text"))
        labels.append(b.column("label").to_numpy())
    return rows, np.concatenate(labels)


def _counted(texts: DataFrame) -> np.ndarray:
    """``_count_texts`` over all partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _count_texts(*_partition(batches)).ravel()
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at].astype(np.int64))], names=["at", "n"])

    summed = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, 2, 1 << HASH_BITS))
    counts.ravel()[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return counts


def _averaged_pass(texts: DataFrame, model: ToxicityModel, grown: list[np.ndarray], total: np.ndarray, seed: int, rate: float) -> None:
    """One pass over all texts: every partition trains its own copy, and what copies changed is averaged over them."""

    sent = texts.sparkSession.sparkContext.broadcast((model, grown))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = _partition(batches)
        start, grown = sent.value
        mine, sums = copy.deepcopy((start, grown))
        _learn(mine, sums, rows, labels, total, seed, rate)
        learned = [*_arrays(mine), np.array([mine.bias])]
        for i, (now, squares, before) in enumerate(zip(learned, sums, grown, strict=True)):
            at = np.flatnonzero(squares.ravel() != before.ravel())
            parts = [np.rint(a.ravel()[at].astype(float) * AVERAGED_PARTS).astype(np.int64) for a in (now, squares)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(at), *map(pa.array, parts)], names=["i", "at", "value", "squares"])

    whole = [(F.sum(F.col(c).cast("decimal(20,0)")).cast("double") / F.count("*") / AVERAGED_PARTS).alias(c) for c in ("value", "squares")]
    mean = texts.mapInArrow(learn, "i long, at long, value long, squares long").groupBy("i", "at").agg(*whole).toArrow()
    sent.destroy()  # else every pass leaves a copy of the model on the disks
    which, at, values, squares = (mean[c].to_numpy() for c in ("i", "at", "value", "squares"))
    bias = np.array([model.bias])
    for i, (array, sums) in enumerate(zip([*_arrays(model), bias], grown, strict=True)):
        here = which == i
        array.ravel()[at[here]], sums.ravel()[at[here]] = values[here], squares[here]
    model.bias = float(bias[0])


def fit(documents: DataFrame, labels: DataFrame, epochs: int = 5, rate: float = 0.1) -> ToxicityModel:
    """Train and calibrate on every labelled document outside the held-out third.

    Without both labels every text scores 0.5 and none is called toxic.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = training_texts(documents, labels, "toxic").checkpoint()
    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = np.array([sizes.get(0, 0), sizes.get(1, 0)])
    model = _new_model(_counted(texts), total)
    if not total.all():
        model.weights[:] = 0
        return model
    grown = _no_gradients(model)
    for epoch in range(epochs):
        _averaged_pass(texts, model, grown, total, epoch, rate)
    found = (
        with_toxicity(texts, model, "score", "flag")
        .groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.floor(F.col("score") * THRESHOLD_STEPS).alias("step"))
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        # Languages with few toxic texts keep the default, so only the others' counts are needed.
        .withColumn("enough", F.sum("toxic").over(Window.partitionBy("lang")) >= LEAST_TOXIC)
        .filter("enough")
    )
    _calibrate(model, found.toArrow())
    return model


def with_toxicity(documents: DataFrame, model: ToxicityModel, score: str = "toxicity", flag: str = "toxic_in_lang") -> DataFrame:
    """Every row of ``documents`` with its score and whether it passes its language's threshold.

    The two columns replace columns of those names. The score depends on the
    text alone; without a ``lang`` column, or for an uncalibrated language,
    the default threshold holds. NULL and empty texts get a score too.
    """
    rest = documents.drop(score, flag)
    schema = T.StructType([*rest.schema.fields, T.StructField(score, T.DoubleType(), False), T.StructField(flag, T.BooleanType(), False)])
    at, lang = rest.columns.index("text"), rest.columns.index("lang") if "lang" in rest.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = score_texts(model, b.column(at))
            langs = b.column(lang).to_pylist() if lang is not None else [None] * len(scores)
            limits = np.array([model.thresholds.get(x, model.default_threshold) for x in langs], float)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores), pa.array(scores >= limits)], names=[*b.schema.names, score, flag])

    return rest.mapInArrow(run, schema)
