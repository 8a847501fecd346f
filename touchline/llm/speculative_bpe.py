"""Byte-pair encoding that guesses first and merges only where the guess fails.

A word is cut greedily into its longest tokens. Such a cut is what merging
would give exactly if every two neighbours are compatible: no merge rule would
ever have fired across the line between them. That can be told from the two
tokens alone, so all neighbours of many words are tested at once with numpy.
Words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import text_slices

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 3 << 18
DECODED_TOKENS = 1 << 20  # decoded at a time; a longer text is decoded by itself
END = "\n"  # closes a word; byte-level alphabets have no line break


class _Lookup:
    """A fixed map between integers, read for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], NEVER), np.append(values[order], missing)
        self.missing = missing

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


class MergeRules:
    """The merge rules of a vocabulary as arrays, one entry per token id."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""

        def plain(token: str) -> str:
            return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

        self.closed = bool(suffix)
        self.id_of = {plain(token): i for token, i in model["vocab"].items()}
        self.size = max(self.id_of.values()) + 1
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
        ids = np.array([[self.id_of[plain(part)] for part in pair] for pair in pairs], dtype=np.int64).reshape(-1, 2)
        made = np.array([self.id_of[plain(a + b)] for a, b in pairs], dtype=np.int64)
        ranks = np.arange(len(ids))

        #: When a token is made, and of which two; single symbols are there from the start.
        self.made_at = np.full(self.size, -1, dtype=np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        self.made_at[made], self.left[made], self.right[made] = ranks, ids[:, 0], ids[:, 1]

        if not ((self.made_at[ids] < ranks[:, None]).all() and len(set(made.tolist())) == len(made)):
            raise ValueError("a merge rule must come after those that make its parts, and make a token of its own")
        self.made = made
        self._pair_ranks = _Lookup(ids[:, 0] * self.size + ids[:, 1], ranks, NEVER)

        # a token is of use only if merging its own text gives the token
        sound = np.ones(self.size, dtype=bool)
        sound[made] = self.compatible(ids[:, 0], ids[:, 1], self.made_at[made])
        while (now := sound & sound[self.left] & sound[self.right]).sum() < sound.sum():
            sound = now
        self._plant({text: i for text, i in self.id_of.items() if sound[i]})

    def _plant(self, tokens: dict[str, int]) -> None:
        """Put the tokens in a tree of characters, for finding the longest."""
        self.alphabet = np.unique(np.array([ord(c) for c in set("".join(tokens))], dtype=np.uint32))
        code = {chr(c): k for k, c in enumerate(self.alphabet.tolist())}
        steps: dict[int, int] = {}
        ends = {}
        for text, token in tokens.items():
            node = 0
            for character in text:
                node = steps.setdefault(node * len(code) + code[character], len(steps) + 1)
            ends[node] = token
        self._steps = _Lookup(np.fromiter(steps, np.int64), np.fromiter(steps.values(), np.int64), -1)
        self._token_at = np.full(len(steps) + 1, -1, dtype=np.int64)
        self._token_at[list(ends)] = list(ends.values())

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._pair_ranks[a * self.size + b]

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no rule (before rank ``until``) joins the end of ``a`` to
        the start of ``b`` while merging makes the two.

        The merges that made both tokens are undone, latest first. At each
        step ``x`` and ``y`` are what stood on either side of the line, and
        ``x_until`` and ``y_until`` say when each went into a longer token. A
        rule that joins them fires if it comes before both. Equal rules fire
        from left to right, so a tie is lost to ``x`` and won from ``y``.
        """
        good = np.ones(len(a), dtype=bool)
        at, x, y = np.arange(len(a)), a, b
        x_until = y_until = np.full(len(a), NEVER) if until is None else until
        while len(at):
            rank = self._rank(x, y)
            fires = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            good[at[fires]] = False
            x_made, y_made = self.made_at[x], self.made_at[y]
            go_on = ~fires & ((x_made >= 0) | (y_made >= 0))
            undo_x = x_made > y_made
            x_until, y_until = np.where(undo_x, x_made, x_until)[go_on], np.where(undo_x, y_until, y_made)[go_on]
            x, y = np.where(undo_x, self.right[x], x)[go_on], np.where(undo_x, y, self.left[y])[go_on]
            at = at[go_on]
        return good

    def guess(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut words into their longest tokens from left to right, one token
        of every word at a time. ``codes`` holds the characters of all words
        and ``ends`` where each word ends. Returns tokens and their words."""
        word, start = np.arange(len(ends)), np.concatenate([[0], ends[:-1]])
        tokens, owners = [], []
        while len(word):
            best, after = np.full(len(word), -1), start.copy()
            at, node, place = np.arange(len(word)), np.zeros(len(word), dtype=np.int64), start
            while len(at):
                node = self._steps[node * len(self.alphabet) + codes[place]]
                at, node, place = at[node >= 0], node[node >= 0], place[node >= 0] + 1
                left = ends[word[at]] - place
                # the closing mark is no token of its own
                found = (self._token_at[node] >= 0) & ((left != 1) | (not self.closed))
                best[at[found]], after[at[found]] = self._token_at[node[found]], place[found]
                at, node, place = at[left > 0], node[left > 0], place[left > 0]
            if (best < 0).any():
                raise ValueError("the vocabulary has no token for a character")
            tokens.append(best)
            owners.append(word)
            more = after < ends[word]
            word, start = word[more], after[more]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], owner[order]

    def merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge single symbols word by word: in each round the first rule
        that applies to a word, everywhere in it, until none does. Takes and
        returns symbols and their words."""
        tokens, owners = [], []
        while len(ids):
            rank = np.full(len(ids), NEVER)
            same = np.flatnonzero(owner[:-1] == owner[1:])
            rank[same] = self._rank(ids[same], ids[same + 1])
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(firsts, append=len(ids)))
            done = lowest == NEVER
            tokens.append(ids[done])
            owners.append(owner[done])
            ids, owner, rank, lowest = ids[~done], owner[~done], rank[~done], lowest[~done]
            # of overlapping places, as in a run of one letter, every other one from the left
            places = np.flatnonzero(rank == lowest)
            heads = np.diff(places, prepend=-2) != 1
            nth = np.arange(len(places)) - np.maximum.accumulate(np.where(heads, np.arange(len(places)), 0))
            places = places[nth % 2 == 0]
            ids[places] = self.made[rank[places]]
            ids, owner = np.delete(ids, places + 1), np.delete(owner, places + 1)
        owner = np.concatenate([*owners, np.zeros(0, dtype=np.int64)])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([*tokens, np.zeros(0, dtype=np.int64)])[order], owner[order]

    def symbols(self, word: str) -> list[int]:
        """Ids of the single symbols that merging starts from."""
        parts = list(word)
        if self.closed:
            parts[-2:] = ["".join(parts[-2:])]
        return [self.id_of[part] for part in parts]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word (none may be empty) as 32-bit integers."""
        if not words:
            return []
        text = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        codes = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        if (self.alphabet[codes] != text).any():
            raise ValueError("the vocabulary has no token for a character")
        ids, owner = self.guess(codes, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        wrong = np.zeros(len(words), dtype=bool)
        wrong[owner[inner[~self.compatible(ids[inner], ids[inner + 1])]]] = True
        if wrong.any():
            failed = np.flatnonzero(wrong)
            parts = [self.symbols(words[k]) for k in failed.tolist()]
            again = self.merge(np.concatenate(parts), np.repeat(failed, list(map(len, parts))))
            right = ~wrong[owner]
            ids, owner = np.concatenate([ids[right], again[0]]), np.concatenate([owner[right], again[1]])
            order = np.argsort(owner, kind="stable")
            ids, owner = ids[order], owner[order]
        cuts, data = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist(), ids.astype(np.uint32).tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


class SpeculativeEncoder:
    """Encodes as a tokenizers file says.

    The file's own normaliser and splitter cut texts into words; they must
    drop white space, so that a text can be taken apart there. Ids of words
    are remembered; the memory is emptied when it holds ``CACHED_WORDS``. If
    the splitter is seen to put ASCII letters in lower case and apart from the
    punctuation after them, such words are cut here.
    """

    _PLAIN = re.compile(r"([A-Za-z]+)([.,;:!?]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.rules = MergeRules(settings["model"])
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        self.plain = self._cut(["Ab", "aB,."]) == [["ab"], ["ab", ",."]]

    def _cut(self, words: list[str]) -> list[list[str]]:
        """The pieces that the file's splitter makes of each word."""
        normal = self.normalizer.normalize_str(" ".join(words))
        if len(words) == 1:
            return [[piece for piece, _ in self.splitter.pre_tokenize_str(normal)]]
        cut, ends = [[] for _ in words], np.cumsum([len(w) + 1 for w in normal.split(" ")]).tolist()
        k = 0
        for piece, (start, _) in self.splitter.pre_tokenize_str(normal):
            while start >= ends[k]:
                k += 1
            cut[k].append(piece)
        return cut

    def _learn(self, words: list[str]) -> None:
        special = [w for w in words if self._added.search(w)] if self._added.search(" ".join(words)) else []
        if special:
            words = sorted(set(words).difference(special))
            parts = {p for w in special for p in self._added.split(w)}
            self._learn(sorted(parts.difference(self.words)))
        plain, cut, rest = [], [], []
        for word in words:
            if self.plain and (parts := self._PLAIN.fullmatch(word)):
                plain.append(word)
                cut.append((parts[1].lower(), parts[2]) if parts[2] else (parts[1].lower(),))
            else:
                rest.append(word)
        spaced = [w for w in rest if not w.isascii() and len(w.split()) + w[:1].isspace() + w[-1:].isspace() != 1]
        rest = sorted(set(rest).difference(spaced))
        for a in range(0, len(rest), 256):
            cut += self._cut(rest[a : a + 256])
        for word in spaced:  # white space beyond ASCII would run into the space between words
            cut += self._cut([word])
        words = plain + rest + spaced
        new = sorted({piece for pieces in cut for piece in pieces}.difference(self.pieces))
        closed = [piece + END for piece in new] if self.rules.closed else new
        self.pieces.update(zip(new, self.rules.encode_words(closed)))
        self.words.update((w, b"".join(map(self.pieces.__getitem__, pieces))) for w, pieces in zip(words, cut))
        for word in special:
            ids, done = b"", 0
            for found in self._added.finditer(word):
                ids += self.words[word[done : found.start()]] + array("I", [self.added[found[0]]]).tobytes()
                done = found.end()
            self.words[word] = ids + self.words[word[done:]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) + len(self.pieces) > CACHED_WORDS:
            self.words, self.pieces = {"": b""}, {}
        split = []
        for text in texts:
            for space in "\t\n\v\f\r":
                text = text.replace(space, " ")
            split.append(text.split(" "))
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(sorted(new))
        ids_of = self.words.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, words)), dtype=np.uint32) for words in split]


class TokenNames:
    """Turns token ids back into text as a tokenizers file without a decoder
    says: tokens are joined by spaces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        if tokenizer.decoder is not None:
            raise ValueError("only vocabularies without a decoder are supported")
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids, special tokens included; unknown ids are
        left out."""
        flat = ids.flatten()
        known = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.names))), flat, None)
        tokens, offsets = self.names.take(known), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0))])
        if tokens.null_count:
            kept = tokens.is_valid()
            offsets = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])[offsets]
            tokens = tokens.filter(kept)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), " ")


@cache
def _encoder(path: str) -> SpeculativeEncoder:
    return SpeculativeEncoder(path)


@cache
def _names(path: str) -> TokenNames:
    return TokenNames(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col, ids``, a row per input row.

    Repeated rows are encoded each, other columns are ignored, and a null or
    empty text has no ids. Texts of any length are encoded whole.
    ``tokenizer`` is the path of a tokenizers file on every machine.
    """

    def run(batches):
        for piece in text_slices(batches, "text"):
            ids = _encoder(tokenizer).encode([t or "" for t in piece.column("text").to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([piece.column("id"), lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that each row's token ids stand for: ``id_col, ids, decoded``.
    Null or no ids give an empty text."""

    def run(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // DECODED_TOKENS
            for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if len(rows):
                    piece = batch.slice(rows[0], len(rows))
                    texts = _names(tokenizer).decode(piece.column("ids"))
                    yield pa.RecordBatch.from_arrays([*piece.columns, texts], names=["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
