"""Log-bilinear language model over a corpus, trained by noise-contrastive
estimation.

The model predicts a word's class from the two before it, then the word in its
class from counts. The commonest words are classes of their own; the others
share one with the words that end alike. A context is the sum of a vector for
each of its two classes, and its product with a class's vector, plus that
class's bias, is the class's score. Training contrasts each true class with
classes drawn from their overall distribution, so it never sums over all of
them; afterwards the normaliser of every possible context is computed once, in
batched matrix products, and token probabilities are properly normalised.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import BYTE_VALUES, LOWER, RangeHash, row_words, stored, text_bytes, text_slices

OWN_CLASS = 192
ENDINGS = 256
CLASSES = OWN_CLASS + ENDINGS + 1
END_CLASS = CLASSES - 1  # of the token that closes a text; also stands before it
WIDTH = 16
NOISE = 32
BATCH = 4096
EPOCHS = 2
RATE = 0.1
CHUNK_ROWS = 4096  # documents whose words are looked up together
END_TOKEN = np.int64(0)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows as hashes, the class of their ending, and the number
    of tokens before each row. Every row closes with the end token."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = row_words(data, offsets)
    words = RangeHash(BYTE_VALUES[data]).of(starts, ends).view(np.int64)
    last = data[ends - 1].astype(np.uint32)
    ending = (last * np.uint32(31) + data[np.maximum(ends - 2, starts)]) * np.uint32(2654435761) >> np.uint32(24)
    at = rows[1:]
    words = np.insert(words, at, END_TOKEN)
    ending = np.insert(ending.astype(np.int64) + OWN_CLASS, at, END_CLASS)
    return words, ending, rows + np.arange(len(rows))


@dataclass
class LogBilinearModel:
    """``before`` and ``last`` hold a vector per class for the two context
    places, ``target`` and ``bias`` score the class that follows. ``common``
    lists (sorted) the words with a class of their own and ``own`` their class;
    ``share`` is each class's part of all tokens and ``size`` the smoothed
    count of its words."""

    before: np.ndarray
    last: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    common: np.ndarray
    own: np.ndarray
    share: np.ndarray
    size: np.ndarray

    def classes(self, words: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return ending
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        return np.where(self.common[at] == words, self.own[at], ending)

    def copy(self) -> LogBilinearModel:
        """A model to train, in single precision."""
        return replace(self, **{n: getattr(self, n).astype(np.float32) for n in _LEARNED})

    def train(self, one: np.ndarray, two: np.ndarray, then: np.ndarray, seed: int, rate: float, squares: dict) -> None:
        """One pass of noise-contrastive steps over (context, class) triples,
        in place. ``squares`` keeps the sums of squared slopes that scale the
        steps."""
        random = np.random.default_rng(seed)
        logs = np.log(NOISE * self.share).astype(np.float32)
        order = random.permutation(len(then))

        def scatter(index, weights):
            columns = np.ascontiguousarray(weights.T, dtype=np.float64)
            return np.stack([np.bincount(index, weights=w, minlength=CLASSES) for w in columns], axis=1)

        for a in range(0, len(then), BATCH):
            rows = order[a : a + BATCH]
            x, y, z = one[rows], two[rows], then[rows]
            noise = random.choice(CLASSES, NOISE, p=self.share)
            context = self.before[x] + self.last[y]
            true = (context * self.target[z]).sum(axis=1) + self.bias[z] - logs[z]
            false = context @ self.target[noise].T + self.bias[noise] - logs[noise]
            up, down = 1 / (1 + np.exp(np.clip(true, -30, 30))), 1 / (1 + np.exp(-np.clip(false, -30, 30)))
            pull = up[:, None] * self.target[z] - down @ self.target[noise]
            push = scatter(z, up[:, None] * context)
            np.subtract.at(push, noise, down.T @ context)
            tilt = np.bincount(z, weights=up, minlength=CLASSES).astype(np.float64)
            np.subtract.at(tilt, noise, down.sum(axis=0))
            for name, slope in (("before", scatter(x, pull)), ("last", scatter(y, pull)), ("target", push), ("bias", tilt)):
                squares[name] += slope * slope
                getattr(self, name)[:] += rate * slope / np.sqrt(squares[name])

    def normalisers(self) -> np.ndarray:
        """Log of the summed scores of all classes, for every context."""
        out = np.empty((CLASSES, CLASSES), dtype=np.float64)
        for k in range(CLASSES):
            scores = (self.before[k] + self.last) @ self.target.T + self.bias
            top = scores.max(axis=1, keepdims=True)
            out[k] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        return out

    def log10_probability(self, norm, classes, one, two, counts) -> np.ndarray:
        """Of each token, given its context and its training count."""
        score = ((self.before[one] + self.last[two]) * self.target[classes]).sum(axis=1) + self.bias[classes]
        return (score - norm[one, two] + np.log((counts + 0.5) / self.size[classes])) / np.log(10)


_LEARNED = ("before", "last", "target", "bias")


def _contexts(classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the two tokens before each token, the farther one first; a
    text begins after two end tokens."""
    last = np.concatenate([[END_CLASS], classes[:-1]])
    before = np.concatenate([[END_CLASS] * 2, classes[:-2]])[: len(classes)]
    first = rows[:-1]
    last[first] = before[first] = END_CLASS
    second = first + 1
    before[second[second < rows[1:]]] = END_CLASS
    return before, last


def _word_counts(texts: DataFrame) -> DataFrame:
    """``chunk, word, ending, n, count, first``: the words of every chunk with
    their occurrences in its and in all training texts; ``first`` marks one row
    of each word."""

    def run(batches):
        held: dict[str, list] = {"words": [], "endings": [], "learn": []}
        chunk = None

        def flush():
            words, learn = np.concatenate(held["words"]), np.concatenate(held["learn"])
            found, at, back = np.unique(words, return_index=True, return_inverse=True)
            counts = np.bincount(back, weights=learn).astype(np.int64)
            endings = np.concatenate(held["endings"])[at]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), chunk)), pa.array(found), pa.array(endings), pa.array(counts)],
                names=["chunk", "word", "ending", "n"],
            )

        for piece in text_slices(batches, "text"):
            chunks = piece.column("chunk").to_numpy()
            for value in np.unique(chunks):
                some = piece.filter(pa.array(chunks == value))
                if value != chunk and held["words"]:
                    yield flush()
                    held = {"words": [], "endings": [], "learn": []}
                chunk = value
                words, endings, rows = _tokens(some.column("text"))
                held["words"].append(words)
                held["endings"].append(endings)
                held["learn"].append(np.repeat(some.column("learn").to_numpy(zero_copy_only=False), np.diff(rows)))
        if held["words"]:
            yield flush()

    same = Window.partitionBy("word")
    rows = texts.select("chunk", "learn", "text").mapInArrow(run, "chunk bigint, word bigint, ending bigint, n bigint")
    counted = rows.withColumn("count", F.sum("n").over(same))
    return counted.withColumn("first", F.row_number().over(same.orderBy("chunk")) == 1)


def _start(words: DataFrame) -> LogBilinearModel:
    known = words.where("first and count > 0")
    top = known.where(F.col("word") != int(END_TOKEN)).orderBy(F.desc("count"), "word").limit(OWN_CLASS)
    top = sorted((r.word, r["count"]) for r in top.select("word", "count").collect())
    rest = known.where(~F.col("word").isin([w for w, _ in top]))
    size, share = np.full(CLASSES, 0.5), np.full(CLASSES, 0.5)
    for row in rest.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        size[row.ending] += row.n + 0.5 * row.v
        share[row.ending] += row.n
    for k, (_, count) in enumerate(top):
        size[k] += count + 0.5
        share[k] += count
    random = np.random.default_rng(5)
    vectors = [random.normal(0, 0.1, (CLASSES, WIDTH)) for _ in range(3)]
    share /= share.sum()
    common = np.array([w for w, _ in top], dtype=np.int64)
    return LogBilinearModel(*vectors, np.log(share), common, np.arange(len(top)), share, size)


def _fit(texts: DataFrame, model: LogBilinearModel) -> LogBilinearModel:
    """Each task trains on all of its training texts from the same start; the
    results are averaged by number of tokens, and the next epoch starts there."""
    for epoch in range(EPOCHS):

        def run(batches, model=model, epoch=epoch):
            own, total = model.copy(), 0
            squares = {n: np.full(getattr(model, n).shape, 1e-6, dtype=np.float32) for n in _LEARNED}
            for k, piece in enumerate(text_slices(batches, "text")):
                words, endings, rows = _tokens(piece.column("text"))
                classes = model.classes(words, endings)
                own.train(*_contexts(classes, rows), classes, 1000 * epoch + k, RATE / (1 + epoch), squares)
                total += len(classes)
            if total:
                values = np.concatenate([getattr(own, n).ravel().astype(np.float64) for n in _LEARNED])
                yield pa.record_batch(
                    [pa.array(np.arange(len(values))), pa.array(values * total), pa.array(np.full(len(values), float(total)))],
                    names=["place", "value", "weight"],
                )

        learned = texts.where("learn").select("text").mapInArrow(run, "place bigint, value double, weight double")
        mean = learned.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
        if not mean.num_rows:
            return model
        values = np.empty(mean.num_rows)
        values[mean["place"].to_numpy()] = mean["value"].to_numpy()
        cuts = np.cumsum([getattr(model, n).size for n in _LEARNED])[:-1]
        parts = np.split(values, cuts)
        model = replace(model, **{n: p.reshape(getattr(model, n).shape) for n, p in zip(_LEARNED, parts)})
    return model


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with models learned from the rows that ``learn``
    selects.

    Tokens are words between ASCII white space with A-Z in lower case, then one
    end token. Returns the id, ``learned`` (whether the row was learned from),
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (smoothed unigram model) and ``score``
    (log-bilinear model), both log10 probabilities of the text. A null text is
    empty: it has the end token alone.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        # consecutive rows of a partition; only the text's place in the input matters
        F.shiftright(F.monotonically_increasing_id(), CHUNK_ROWS.bit_length() - 1).alias("chunk"),
    )
    texts = stored(texts, "lm-texts")
    words = stored(_word_counts(texts), "lm-words")
    total, types = words.agg(F.sum("n"), F.sum((F.col("first") & (F.col("count") > 0)).cast("long"))).first()
    total, types = total or 0, types or 0
    model = _fit(texts, _start(words))
    norm = model.normalisers()
    kind = texts.schema["id"].dataType.simpleString()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        known, counts = right["word"].to_numpy(), right["count"].to_numpy()
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        out = []
        for piece in text_slices(left.to_batches(), "text"):
            tokens, endings, rows = _tokens(piece.column("text"))
            count = counts[np.searchsorted(known, tokens)]
            classes = model.classes(tokens, endings)
            scores = model.log10_probability(norm, classes, *_contexts(classes, rows), count)
            base = np.log10((count + 0.5) / (total + 0.5 * (types + 1)))
            sums = [np.add.reduceat(v, rows[:-1]) for v in ((count > 0).astype(np.int64), base, scores)]
            out.append(
                pa.RecordBatch.from_arrays(
                    [
                        piece.column("id"),
                        piece.column("learn"),
                        pa.array(np.diff(rows)),
                        pa.array(sums[0]),
                        pa.array(np.full(len(rows) - 1, total, dtype=np.int64)),
                        pa.array(sums[1]),
                        pa.array(sums[2]),
                    ],
                    names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )
            )
        return pa.Table.from_batches(out)

    return (
        texts.groupBy("chunk")
        .cogroup(words.select("chunk", "word", "count").groupBy("chunk"))
        .applyInArrow(
            score,
            f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
        .withColumnRenamed("id", id_col)
    )
