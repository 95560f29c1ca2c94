"""Encode and decode texts with a BPE vocabulary of whole words, faster than by merging.

Most words are split by BPE just as a greedy longest match splits them.  So the
greedy split is a proposal, and it is right if every token in it is stable and
no merge would ever join two neighbours across their boundary.  That test runs
on arrays over all new words at once; only words that fail it are merged pair by
pair.  Every distinct word of a task is encoded once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from kopascore.llm.packing import byte_alphabet, vocabulary_file
from kopascore.llm.texts import read_corpus, text_or_empty

VOCABULARY = "word_bpe_49k.json"
END = "</w>"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NEVER = np.iinfo(np.int64).max
# Distinct words that a task remembers, and characters that it splits into words at a time.
REMEMBERED, SLICE = 400_000, 1_000_000


class PairTable:
    """The rank and result of the merge of two tokens, looked up for whole arrays of pairs.

    Two hash tables without chains: the second holds what collides in the first.
    """

    BITS = 20

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray, results: np.ndarray):
        self.values = np.r_[ranks, NEVER], np.r_[results, 0]
        odd = iter(np.random.default_rng(5).integers(0, 2**62, 1000, np.uint64) * np.uint64(2) + np.uint64(1))
        rows, self.tables = np.arange(len(pairs)), []
        while len(rows) or not self.tables:
            factor = next(odd)
            keys, where = np.full(1 << self.BITS, -1, np.int64), np.full(1 << self.BITS, len(pairs), np.int32)
            slot, free = np.unique(self._slot(pairs[rows], factor), return_index=True)
            keys[slot], where[slot] = pairs[rows[free]], rows[free]
            self.tables.append((factor, keys, where))
            rows = np.delete(rows, free)

    def _slot(self, pairs: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (pairs.astype(np.uint64) * factor) >> np.uint64(64 - self.BITS)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged token); the rank is NEVER where two tokens don't merge."""
        row = np.full(len(pairs), len(self.values[0]) - 1)
        for factor, keys, where in self.tables:
            slot = self._slot(pairs, factor)
            row = np.where(keys[slot] == pairs, where[slot], row)
        return self.values[0][row], self.values[1][row]


class WordEncoder:
    """Encodes words; ``spec`` is the parsed JSON of the vocabulary.

    Words are spelled in codes: a byte stands for itself, but for the last byte
    of a word, which is 256 higher.
    """

    def __init__(self, spec: dict):
        vocabulary, to_byte = spec["model"]["vocab"], byte_alphabet()
        self.tokens = {i: t for t, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.size = max(self.tokens) + 1
        spelled = {i: self._codes(t, to_byte) for t, i in vocabulary.items() if t not in self.special}
        self.letters, self.width = np.zeros(512, np.int64), np.zeros(self.size, np.int64)
        for i, codes in spelled.items():
            self.width[i] = len(codes)
            if len(codes) == 1:
                self.letters[ord(codes)] = i
        self.spelled = list(spelled.items())
        # For a token made by a merge: its rank and halves.  Others are single letters, with rank -1.
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]], np.int64)
        self.rank, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, int), np.zeros(self.size, int)
        self.rank[merges[:, 2]], self.left[merges[:, 2]], self.right[merges[:, 2]] = np.arange(len(merges)), merges[:, 0], merges[:, 1]
        self.merges = merges
        self.names = np.full(self.size, "", object)
        self.names[list(self.tokens)] = list(self.tokens.values())
        self.known: dict[str, bytes] = {}
        self.greedy = None

    @staticmethod
    def _codes(token: str, to_byte: dict[str, int]) -> str:
        text = token.removesuffix(END)
        codes = [to_byte[c] for c in text]
        return "".join(map(chr, [*codes[:-1], codes[-1] + 256 * (text != token)]))

    def _prepare(self) -> None:
        """Build what only a task needs: the matcher, the table of merges, and which tokens are stable."""
        self.greedy = ahocorasick.Automaton()
        for i, codes in self.spelled:
            self.greedy.add_word(codes, i)
        self.greedy.make_automaton()
        self.pairs = PairTable(self.merges[:, 0] * self.size + self.merges[:, 1], np.arange(len(self.merges)), self.merges[:, 2])
        # A token is stable if its own letters merge to it, in one way only.
        ids, codes = zip(*self.spelled)
        counts = np.fromiter(map(len, codes), np.int64, len(codes))
        parts, counts = self.merge(np.array([ord(c) for x in codes for c in x]), counts)
        self.stable = np.zeros(self.size, bool)
        self.stable[np.array(ids)[counts == 1]] = True
        self.stable[np.flatnonzero(np.bincount(self.merges[:, 2], minlength=self.size) > 1)] = False

    def merge(self, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Plain BPE for many words at once: their ids in a row, and how many each has.

        ``codes`` are the spelled words in a row, ``counts`` their lengths.  In
        every pass each word does its merge of the lowest rank, the leftmost
        first; words without one are done.
        """
        ids, owner = self.letters[codes], np.repeat(np.arange(len(counts)), counts)
        done_ids, done_owner = [], []
        rank = np.full(len(ids), NEVER)
        result = np.zeros(len(ids), np.int64)
        fresh = np.arange(len(ids))
        while len(ids):
            fresh = fresh[(fresh >= 0) & (fresh < len(ids) - 1)]
            rank[fresh], result[fresh] = self.pairs.find(ids[fresh] * self.size + ids[fresh + 1])
            last = np.r_[owner[1:] != owner[:-1], True]
            rank[last] = NEVER
            starts = np.flatnonzero(np.r_[True, last[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            here = np.flatnonzero((rank == lowest) & (lowest < NEVER))
            here = here[np.r_[True, owner[here[1:]] != owner[here[:-1]]]] if len(here) else here
            ids[here] = result[here]
            keep = lowest < NEVER
            done_ids.append(ids[~keep])
            done_owner.append(owner[~keep])
            keep[here + 1] = False
            place = np.cumsum(keep) - 1
            fresh = np.r_[place[here] - 1, place[here]]
            ids, owner, rank, result = ids[keep], owner[keep], rank[keep], result[keep]
        if not done_ids:
            return ids, counts
        owner = np.concatenate(done_owner)
        return np.concatenate(done_ids)[owner.argsort(kind="stable")], np.bincount(owner, minlength=len(counts))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For neighbouring tokens a and b: whether BPE leaves the boundary between them alone.

        Undoes the merges of both, latest first, and looks at the two parts
        that touch at each moment: no merge of them may come before the merges
        that they took part in.  Of equal merges the left one comes first.
        """
        fine = np.ones(len(a), bool)
        todo, a_next, b_next = np.arange(len(a)), np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(todo):
            rank, _ = self.pairs.find(a * self.size + b)
            joined = (rank < a_next) & (rank <= b_next)
            fine[todo[joined]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            undo_a = a_rank > b_rank
            a_next, b_next = np.where(undo_a, a_rank, a_next), np.where(undo_a, b_next, b_rank)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            on = ~joined & (np.maximum(a_rank, b_rank) >= 0)
            todo, a, b, a_next, b_next = (x[on] for x in (todo, a, b, a_next, b_next))
        return fine

    def learn(self, chunks: list[str]) -> None:
        """Encode new stretches without white space together and remember their ids."""
        if self.greedy is None:
            self._prepare()
        inside = [WORD.findall(c) for c in chunks]
        words = list({w for x in inside for w in x})
        coded = dict(self._encoded_words(words)) if words else {}
        self.known |= {c: b"".join([coded[w] for w in x]) for c, x in zip(chunks, inside)}

    def _encoded_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        data = [w.encode() for w in words]
        counts = np.fromiter(map(len, data), np.int64, len(data))
        codes = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
        stops = counts.cumsum()
        codes[stops - 1] += 256
        # From the left, always the longest token; no token reaches over the end of a word.
        found = self.greedy.iter_long(codes.astype("<u2").tobytes().decode("utf-16-le"))
        end, ids = np.array(list(found), np.int64).reshape(-1, 2).T
        owner = np.searchsorted(stops, end, "right")
        wrong = ~self.stable[ids]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong[inner[~self.holds(ids[inner], ids[inner + 1])]] = True
        failed = np.bincount(owner, wrong, len(words)) > 0
        failed |= np.bincount(owner, self.width[ids], len(words)) != counts
        merged, n = self.merge(codes[np.repeat(failed, counts)], counts[failed])
        for numbers, sizes, own in (
            (ids[~failed[owner]], np.bincount(owner, minlength=len(words))[~failed], ~failed),
            (merged, n, failed),
        ):
            packed, cuts = numbers.astype("<u4").tobytes(), [0, *(4 * sizes.cumsum()).tolist()]
            yield from ((words[i], packed[a:b]) for i, a, b in zip(np.flatnonzero(own).tolist(), cuts, cuts[1:]))

    def split(self, text: str) -> list[str]:
        """The stretches without white space of a text, normalised; special tokens keep their form behind a zero."""
        if any(s in text for s in self.special):
            pattern = "|".join(map(regex.escape, self.special))
            pieces = regex.split(f"({pattern})", text)
            return [x for p in pieces for x in ([f"\0{p}"] if p in self.special else self.split(p))]
        # Lower case letter by letter: no special form at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # These four are white space to str.split only.
        return regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        out, held, size = [], [], 0

        def settle():
            if len(self.known) > REMEMBERED or not self.known:
                self.known = {f"\0{s}": np.array([i], "<u4").tobytes() for s, i in self.special.items()}
            if new := set().union(*held) - self.known.keys():
                self.learn(list(new))
            out.extend(b"".join(map(self.known.__getitem__, chunks)) for chunks in held)
            held.clear()

        for text in texts:
            held.append(self.split(text))
            size += len(text)
            if size > SLICE:
                settle()
                size = 0
        settle()
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens, with a space between them; word ends stay marked."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


def encoded(text: Column, vocabulary_path: str) -> Column:
    """A struct of ``ids`` (little-endian 32-bit numbers) and ``decoded``, the text that the ids stand for."""
    with open(vocabulary_path, encoding="utf-8") as f:
        encoder = WordEncoder(json.load(f))

    @pandas_udf("ids binary, decoded string")
    def of(texts: pd.Series) -> pd.DataFrame:
        ids = encoder.encode(texts)
        return pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return of(text)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    docs = read_corpus(spark, data_dir)
    code = docs.select("doc_id", encoded(text_or_empty(), vocabulary_file(VOCABULARY)).alias("code"))
    return code.select(
        "doc_id",
        (F.octet_length("code.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2("code.decoded", 256).alias("decoded_sha256"),
    )
