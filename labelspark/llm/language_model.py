"""Score documents with a hashed maximum-entropy language model.

The probability of a word depends on the two words before it through three
hashed features: the last word, the last two, and the one before the last. The
softmax is factored: first a class, then a word of the class. The most frequent
words have a place in a class, and all others share one class.

In the shared class, each pair of a word and the word before it has a weight of
its own, however many there are. With one such feature a word, the weights need
no iteration. After the word h, the word w of the class has the probability

    (pairs(h, w) + n(h) * share(w)) / (pairs(h) + n(h))

where n(h) is how often h occurs, and share(w) the word's count plus one among
those of the class, with one more share for unknown words. So every text has a
proper probability. The pairs are counted on the cluster, word by word; tasks
hold the most frequent words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.sums import sum_arrays
from labelspark.llm.textarrays import SPACED, find_words, mix, text_bytes, text_slices, word_hashes
from labelspark.session import ship_package, work_root

CLASSES = 32
#: Words of each class; the last class is that of all other words.
MEMBERS = 32
#: Hashed rows of weights, for classes and for members each.
ROWS = 1 << 13
FEATURES = 3
#: Words whose counts every task gets: 1 MB at any corpus size.
FREQUENT = 1 << 16
#: Added to observed and expected counts, so that rare features keep small weights.
SMOOTHING = 4.0
#: Words scored at a time.
BLOCK = 1 << 15

_END = np.uint64(0x5851F42D4C957F2D)


class Vocabulary(NamedTuple):
    """Frequent words by ascending hash, with their counts and their ranks; totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tokens: int
    types: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


class Weights(NamedTuple):
    """Logits: a start value by class and by member of each class, and a table of features for each."""

    classes: np.ndarray
    members: np.ndarray
    class_rows: np.ndarray
    member_rows: np.ndarray


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by one end; and the bounds of the texts."""
    texts = text_bytes(batch.column("text"), lower=True)
    words = find_words(texts, SPACED)
    return np.insert(word_hashes(texts, words), words.bounds[1:], _END), words.bounds + np.arange(batch.num_rows + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """Columns ``word`` (its hash) and ``n``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in text_slices(batches):
            held.append(_tokens(batch)[0])
            if sum(map(len, held)) > 1 << 22:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n, pa.int64())})

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top.n.to_numpy(np.int64)[order], order, tokens, types)


def _places(vocabulary: Vocabulary, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and member of each word; those without a place are in the last class."""
    rank = np.where(found >= 0, np.append(vocabulary.ranks, 0)[found], FREQUENT)
    inside = rank < (CLASSES - 1) * MEMBERS
    return np.where(inside, rank % (CLASSES - 1), CLASSES - 1), np.where(inside, rank // (CLASSES - 1), 0)


def _features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each feature of each word's context. Texts begin after two ends."""
    last, second = np.roll(hashes, 1), np.roll(hashes, 2)
    first = bounds[:-1]
    last[first], second[first] = _END, _END
    second[(first + 1)[np.diff(bounds) > 1]] = _END
    return np.stack([mix(last + np.uint64(1)), mix(last * np.uint64(3) ^ mix(second)), mix(second + np.uint64(2))])


def _neighbours(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the token before and after each. A text's end also stands before its first word."""
    index = np.arange(bounds[-1])
    before, after = index - 1, index + 1
    before[bounds[:-1]], after[bounds[1:] - 1] = bounds[1:] - 1, bounds[:-1]
    return before, after


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _predictions(weights: Weights, features: np.ndarray, classes: np.ndarray) -> Iterator[tuple]:
    """Probabilities of all classes, and of the members of the right class, a block at a time.

    Yields the words' indexes, the rows of the weights used and the probabilities.
    """
    for start in range(0, len(classes), BLOCK):
        index = np.arange(start, min(start + BLOCK, len(classes)))
        rows = (features[:, index] % np.uint64(ROWS)).astype(np.int64)
        yield "class", index, rows, _softmax(weights.classes + sum(weights.class_rows.take(r, axis=0) for r in rows))
        index = index[classes[index] < CLASSES - 1]
        own = classes[index]
        rows = (mix(features[:, index] + own.astype(np.uint64)) % np.uint64(ROWS)).astype(np.int64)
        yield "member", index, rows, _softmax(weights.members[own] + sum(weights.member_rows.take(r, axis=0) for r in rows))


def _start(vocabulary: Vocabulary) -> Weights:
    """Weights that give each word its share in the corpus, whatever the context."""
    classes, members = _places(vocabulary, np.arange(len(vocabulary.words)))
    counts = np.full((CLASSES, MEMBERS), 1e-9)
    np.add.at(counts, (classes, members), vocabulary.counts)
    total = counts.sum(axis=1)
    total[-1] = max(vocabulary.tokens - total[:-1].sum(), 0) + 1
    zeros = [np.zeros((ROWS, n), np.float32) for n in (CLASSES, MEMBERS)]
    return Weights(np.log(total).astype(np.float32), np.log(counts).astype(np.float32), *zeros)


def _update(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> tuple[Weights, np.ndarray]:
    """One gradient step over ``docs``; and how often each placed word stands before one of the last class.

    A weight's gradient is how often its feature and outcome were observed
    together, less how often the model expects them. The step follows its sign,
    with the length that iterative scaling gives for these two counts.
    """
    shapes = [(ROWS, CLASSES), (ROWS, MEMBERS)]

    def gradient(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        observed = {"class": np.zeros(shapes[0]), "member": np.zeros(shapes[1])}
        expected = {kind: np.zeros(x.shape[::-1]) for kind, x in observed.items()}
        leading = np.zeros(CLASSES * MEMBERS)
        for batch in text_slices(batches):
            hashes, bounds = _tokens(batch)
            classes, members = _places(vocabulary, vocabulary.find(hashes))
            before = _neighbours(bounds)[0][classes == CLASSES - 1]
            leading += np.bincount(classes[before] * MEMBERS + members[before], minlength=len(leading))
            for kind, index, rows, chances in _predictions(weights, _features(hashes, bounds), classes):
                right, width = (classes if kind == "class" else members)[index], chances.shape[1]
                by_outcome = np.ascontiguousarray(chances.T, np.float64)
                for r in rows:
                    observed[kind] += np.bincount(r * width + right, minlength=ROWS * width).reshape(ROWS, width)
                    for total, chance in zip(expected[kind], by_outcome, strict=True):
                        total += np.bincount(r, chance, ROWS)
        return np.concatenate([*(x.ravel() for x in observed.values()), *(x.T.ravel() for x in expected.values()), leading])

    size = 2 * ROWS * (CLASSES + MEMBERS)
    sums = sum_arrays(docs, gradient, size + CLASSES * MEMBERS)
    observed, expected = sums[:size].reshape(2, -1)
    step = (np.log((observed + SMOOTHING) / (expected + SMOOTHING)) / FEATURES).astype(np.float32)
    classes, members = step[: ROWS * CLASSES].reshape(shapes[0]), step[ROWS * CLASSES :].reshape(shapes[1])
    weights = weights._replace(class_rows=weights.class_rows + classes, member_rows=weights.member_rows + members)
    return weights, sums[size:].reshape(CLASSES, MEMBERS)


def score_documents(docs: DataFrame, training: DataFrame | Column, rounds: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, token counts, a base score and the model's score.

    Words end at ASCII white space, with A-Z in lower case; each text has one
    end after its words, so a null or empty text is an end alone. The model
    learns from all of ``training``, a part in each round: a table, or a
    condition on ``docs``, which saves reading shared texts twice. ``base_score``
    is the log10 probability under add-one smoothed word shares, ``score`` that
    under the model. ``n_known`` counts tokens that training has,
    ``train_tokens`` is its size. Repeated rows are scored each.
    """
    work_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    if isinstance(training, Column):
        texts = docs.select(*columns, F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
        training = texts.where("learned").select("doc_id", "text")
    else:
        training = training.select(*columns)
        texts = docs.select(*columns, F.lit(False).alias("learned"), F.lit(True).alias("scored"))
        texts = texts.unionAll(training.select("*", F.lit(True), F.lit(False)))
    vocabulary = _vocabulary(word_counts(training).checkpoint())
    weights = _start(vocabulary)
    leading = np.zeros((CLASSES, MEMBERS))
    for number in range(rounds):
        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number)
        weights, more = _update(part, vocabulary, weights)
        leading += more
    tokens = _scored_tokens(texts, vocabulary, weights, leading)

    # One sort by word and pair serves both windows.
    tokens = tokens.repartition("word").sortWithinPartitions("word", "before")
    learned, leads = F.col("flags").bitwiseAND(1), F.col("flags") >= 2
    word = Window.partitionBy("word")
    tokens = tokens.select(
        "*",
        F.sum(learned).over(Window.partitionBy("word", "before")).alias("n_pair"),
        F.sum(learned).over(word).alias("n"),
        F.sum(F.when(leads, learned).otherwise(0)).over(word).alias("leading"),
    )
    inside = vocabulary.ranks < (CLASSES - 1) * MEMBERS
    shares = vocabulary.tokens - int(vocabulary.counts[inside].sum()) + vocabulary.types - int(inside.sum()) + 1
    pair = F.log10(F.col("n_pair") + F.col("n_before") * (F.col("n") + 1) / F.lit(float(shares)))
    pairs = F.when(leads, F.log10(F.col("leading") + F.greatest("n", F.lit(_least(vocabulary))))).otherwise(0.0)
    sums = tokens.select(
        "row",
        "document.doc_id",
        "document.n_tokens",
        F.coalesce("document.n_known", (F.col("n") > 0).cast("long")).alias("n_known"),
        F.coalesce("document.base", F.log10(F.col("n") + 1)).alias("base"),
        F.coalesce("document.score", pair - pairs).alias("score"),
    )
    sums = sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in sums.columns[2:]))
    return sums.where("n_tokens > 0").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.types + 1)))).alias("base_score"),
        "score",
    )


def _least(vocabulary: Vocabulary) -> int:
    """The smallest count of a frequent word, by which pairs after all rarer words are smoothed."""
    return int(vocabulary.counts.min()) if len(vocabulary.counts) else 1


def _scored_tokens(texts: DataFrame, vocabulary: Vocabulary, weights: Weights, leading: np.ndarray) -> DataFrame:
    """A row for each scored text, and one for each token of the last class.

    A text's row has the sums over what the task can score: all classes, and
    words with a place. A token's row has the word, the one before it and that
    one's count. Its ``flags`` are 1 if the model learns from it, plus 2 if the
    next token is of the last class too. Frequent words are named by their rank
    and sorted by the word before, which halves what is shuffled.
    """
    counts, ranks = np.append(vocabulary.counts, _least(vocabulary)), np.append(vocabulary.ranks, 0)
    sums = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    kind = pa.struct(list(sums.items()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, bounds = _tokens(batch)
            found = vocabulary.find(hashes)
            classes, members = _places(vocabulary, found)
            chance = np.zeros(len(hashes))
            for name, index, _, chances in _predictions(weights, _features(hashes, bounds), classes):
                right = (classes if name == "class" else members)[index]
                chance[index] += np.log10(np.maximum(chances[np.arange(len(index)), right], 1e-30))
            placed, n = classes < CLASSES - 1, counts[found]
            before, after = _neighbours(bounds)
            led = np.flatnonzero(~placed & placed[before])
            by = before[led]
            chance[led] -= np.log10(leading[classes[by], members[by]] + n[by])

            names = np.where(found >= 0, ranks[found], hashes.view(np.int64))
            rest = np.flatnonzero(~placed)
            rest = rest[np.argsort(names[before[rest]], kind="stable")]
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[rest]
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(names[rest]),
                "row": batch.column("row").take(pa.array(text)),
                "flags": pa.array(learned[text] + 2 * ~placed[after[rest]]),
                "document": pa.nulls(len(rest), kind),
                "before": pa.array(names[before[rest]]),
                "n_before": pa.array(n[before[rest]]),
            })
            begins, zeros = bounds[:-1], pa.array(np.zeros(batch.num_rows, np.int64))
            values = [
                batch.column("doc_id"),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array(np.add.reduceat(placed, begins, dtype=np.int64)),
                pa.array(np.add.reduceat(np.where(placed, np.log10(n + 1.0), 0), begins)),
                pa.array(np.add.reduceat(chance, begins)),
            ]
            documents = pa.RecordBatch.from_pydict({
                "word": batch.column("row"),
                "row": batch.column("row"),
                "flags": zeros,
                "document": pa.StructArray.from_arrays(values, fields=list(kind)),
                "before": zeros,
                "n_before": zeros,
            })
            yield documents.filter(batch.column("scored"))

    document = "struct<doc_id: long, n_tokens: long, n_known: long, base: double, score: double>"
    fields = f"word long, row long, flags long, document {document}, before long, n_before long"
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, fields)
