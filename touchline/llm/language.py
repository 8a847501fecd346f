"""Language identification in two steps: the family, then the language in it.

Texts become vectors of hashed byte pairs and triples of their letters. One
set of linear support vector machines separates the language families; within
a family, a machine for every pair of its languages votes, so that closely
related languages are told apart by what distinguishes just those two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import LOWER, text_bytes, text_slices

UNDETERMINED = "und"
FEATURES = 2048
#: Texts turned into vectors at one time, so that many short ones take no more memory.
VECTOR_ROWS = 256

#: Languages by family (ISO 639-1). A language not listed is its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr tt uz",
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def text_features(column: pa.Array) -> np.ndarray:
    """A unit vector per text: square roots of the counts of its hashed byte
    pairs and triples, other ASCII than letters read as one kind of gap."""
    data, offsets = text_bytes(column)
    letters = _LETTERS[data].astype(np.uint32)
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    if len(letters) < 3:
        return out
    row = np.repeat(np.arange(len(column), dtype=np.int64) * FEATURES, np.diff(offsets))
    pair = letters[:-1] * np.uint32(257) + letters[1:]
    triple = pair[:-1] * np.uint32(263) + letters[2:]
    counts = np.zeros(len(column) * FEATURES, dtype=np.int64)
    for grams, size in ((pair, 2), (triple, 3)):
        bins = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        inside = row[: len(grams)] == row[size - 1 :]
        inside &= (letters[: len(grams)] != 32) | (letters[1 : len(grams) + 1] != 32)
        counts += np.bincount((row[: len(grams)] + bins)[inside], minlength=len(counts))
    out[:] = np.sqrt(counts.reshape(out.shape))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _machine(x: np.ndarray, positive: np.ndarray, strength: float = 30.0, steps: int = 60) -> np.ndarray:
    """A linear support vector machine with squared hinge loss: Newton steps
    on the rows inside the margin, each solved by conjugate gradients."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    share *= strength * 50
    w = np.zeros(x.shape[1], dtype=np.float32)
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa, sa = x[active], share[active]
        gradient = w + xa.T @ (sa * (xa @ w - y[active]))
        if np.linalg.norm(gradient) < 1e-3 * max(1.0, float(np.linalg.norm(w))):
            break
        step, rest = np.zeros_like(w), -gradient
        way, norm = rest.copy(), float(rest @ rest)
        for _ in range(30):
            curved = way + xa.T @ (sa * (xa @ way))
            size = norm / float(way @ curved)
            step += size * way
            rest = rest - size * curved
            norm, last = float(rest @ rest), norm
            if norm < 1e-6 * float(gradient @ gradient):
                break
            way = rest + (norm / last) * way
        w = w + step
    return w


@dataclass
class PairwiseMachines:
    """One machine per pair of labels; the label with most votes wins."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> PairwiseMachines:
        labels = sorted(set(y.tolist()))
        pairs = [(a, b) for i, a in enumerate(labels) for b in labels[i + 1 :]]
        fitted = [_machine(x[(y == a) | (y == b)], y[(y == a) | (y == b)] == a) for a, b in pairs]
        return cls(labels, np.array(fitted, dtype=np.float32).reshape(len(pairs), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning label, and how sure the closest of its
        duels was (0.5 to 1)."""
        chance = 1 / (1 + np.exp(-np.clip(3 * (x @ self.weights[:, :-1].T + self.weights[:, -1]), -30, 30)))
        n = len(self.labels)
        duels = np.ones((len(x), n, n), dtype=np.float32)
        at = 0
        for i in range(n):
            for j in range(i + 1, n):
                duels[:, i, j], duels[:, j, i] = chance[:, at], 1 - chance[:, at]
                at += 1
        votes = (duels > 0.5).sum(axis=2) + duels.sum(axis=2) / (2 * n)
        best = votes.argmax(axis=1)
        return best, duels[np.arange(len(x)), best].min(axis=1)


@dataclass
class LanguageModel:
    """Machines between families, and within each family of several languages."""

    families: PairwiseMachines
    within: dict[str, PairwiseMachines]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY_OF.get(lang, lang) for lang in langs.tolist()], dtype=object)
        return cls(
            PairwiseMachines.fit(x, family),
            {f: PairwiseMachines.fit(x[family == f], langs[family == f]) for f in sorted(set(family.tolist()))},
        )

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        langs, scores = np.full(len(x), UNDETERMINED, dtype=object), np.zeros(len(x))
        family, sure = self.families.predict(x)
        for k, name in enumerate(self.families.labels):
            rows = np.flatnonzero(family == k)
            best, inner = self.within[name].predict(x[rows])
            langs[rows] = np.array(self.within[name].labels, dtype=object)[best]
            scores[rows] = sure[rows] * inner
        return langs, scores


def fit_language_model(
    docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample: int = 1500
) -> LanguageModel | None:
    """Learn from the rows of ``docs`` that ``usable`` selects and whose text
    and label are not null. About ``sample`` rows of each language are used,
    picked by a hash of their id; None if there is nothing to learn from."""
    rows = docs.where(usable & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = dict(rows.groupBy(F.col(lang_col).cast("string")).count().collect())
    if not sizes:
        return None
    scale = 1 << 30
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(scale, sample * scale // n))])
    picked = rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(scale)) < share[F.col(lang_col).cast("string")])

    def run(batches):
        for piece in text_slices(batches, "text"):
            x = (text_features(piece.column("text")) * 255).astype(np.uint8)
            yield pa.record_batch([piece.column("lang"), pa.array([v.tobytes() for v in x], pa.binary())], names=["lang", "x"])

    found = (
        picked.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .mapInArrow(run, "lang string, x binary")
        .toArrow()
    )
    if not found.num_rows:
        return None
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.uint8).reshape(-1, FEATURES).astype(np.float32)
    langs = np.array(found["lang"].to_pylist(), dtype=object)
    order = np.lexsort((x @ np.arange(FEATURES, dtype=np.float32), langs.astype(str)))
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return LanguageModel.fit(x[order], langs[order])


def _has_letter(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    ascii_letter = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
    found = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, column[int(row)].as_py() or ""))
    return found


def _predict(model: LanguageModel | None, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    langs, scores = np.full(len(text), UNDETERMINED, dtype=object), np.zeros(len(text))
    rows = np.flatnonzero(_has_letter(text)) if model else np.zeros(0, dtype=np.int64)
    for at in range(0, len(rows), VECTOR_ROWS):
        some = rows[at : at + VECTOR_ROWS]
        langs[some], scores[some] = model.predict(text_features(text.take(pa.array(some))))
    return langs, scores


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: the id, ``lang_pred`` and ``score`` (0 to 1), from the
    whole text alone. A null text, one without a letter, or any text if there
    is no model, is ``und`` with score 0."""

    def run(batches):
        for piece in text_slices(batches, "text"):
            langs, scores = _predict(model, piece.column("text"))
            yield pa.record_batch(
                [piece.column("id"), pa.array(langs, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def identified_documents(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang", sure: float = 0.5
) -> DataFrame:
    """The documents whose language can be told, all columns kept, with the
    language that their text is in.

    Only a null text or one without a letter is dropped. The predicted language
    takes the place of the given one, so that a wrong label doesn't reach later
    steps; a given one stays where the prediction scores under ``sure``, as for
    texts of a word or two. Without a model the documents stay as they are,
    null languages included.
    """
    names = docs.schema.names

    def run(batches):
        for piece in text_slices(batches, text_col):
            piece = piece.filter(pa.array(_has_letter(piece.column(text_col))))
            if model and piece.num_rows:
                at, given = names.index(lang_col), piece.column(lang_col)
                found, scores = _predict(model, piece.column(text_col))
                told = pc.or_(given.is_null(), pa.array(scores >= sure))
                piece = piece.set_column(at, piece.schema.field(at), pc.if_else(told, pa.array(found, given.type), given))
            yield piece

    return docs.mapInArrow(run, docs.schema)
