"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

New words are encoded together: their texts stand in one array, a suffix array over it is searched
for every vocabulary piece, and each occurrence becomes an edge from its first to its last letter.
A word's edges are then settled in the order of piece rank and position: an edge joins two
neighbouring tokens if it spans exactly those two. For a byte-pair model this gives the tokens of
the public library. Words seen before are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.words import add_columns, lists
from adtally.sources.tables import table_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 1_500_000  # looked-up words that one Python worker keeps; then it starts afresh


@dataclass
class PieceCodec:
    """A vocabulary in the order of its ids, and the words encoded so far."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    hidden: set[int]
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, model_path: str) -> PieceCodec:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces that span two words are not supported")
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        hidden = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        return cls(pieces, [model.get_score(i) for i in ids], byte_ids, hidden)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "scores", "byte_ids", "hidden")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.known = {}
        self._prepare()

    def __post_init__(self) -> None:
        self._prepare()

    def _prepare(self) -> None:
        special = self.hidden | set(self.byte_ids)
        usable = [(i, p) for i, p in enumerate(self.pieces) if i not in special]
        self.letters = {p: i for i, p in usable if len(p) == 1}
        long = sorted(((-self.scores[i], i, p) for i, p in usable if len(p) > 1))
        self.ranked = np.array([i for _, i, _ in long], np.int32)
        self.length = np.array([len(p) for _, _, p in long])
        self.longest = int(self.length.max(initial=1))
        joined = {c for _, _, p in long for c in p}
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        self.split = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))
        # Letters as small numbers, so that one 63-bit sort key holds several of them. 0 ends a word;
        # all letters that only stand alone share the last number.
        order = sorted(joined)
        self.bits = (len(order) + 1).bit_length()
        self.code = np.full(0x110000, len(order) + 1, np.uint64)
        self.code[[ord(c) for c in order]] = np.arange(1, len(order) + 1)
        self.code[0] = 0
        self.alone = np.full(0x110000, -1, np.int32)
        for letter, i in self.letters.items():
            self.alone[ord(letter)] = i
        self.per_key = 63 // self.bits
        width = -(-self.longest // self.per_key) * self.per_key
        text = np.zeros((len(long), width), np.uint64)
        for row, (_, _, p) in enumerate(long):
            text[row, : len(p)] = self.code[[ord(c) for c in p]]
        self.low = self._keys(text)
        last = np.uint64((1 << self.bits) - 1)
        self.high = self._keys(np.where(np.arange(width) < self.length[:, None], text, last))
        self.decoded = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([byte])
        for i in self.hidden:
            self.decoded[i] = b""

    def _keys(self, text: np.ndarray) -> list[np.ndarray]:
        """Columns of several letters each, packed so that numbers sort like text."""
        keys = []
        for start in range(0, text.shape[1], self.per_key):
            key = np.zeros(len(text), np.uint64)
            for j in range(start, start + self.per_key):
                key = (key << np.uint64(self.bits)) | text[:, j]
            keys.append(key)
        return keys

    def _edges(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces of two letters or more occur in ``line``, and the pieces' ranks."""
        groups, step = len(self.low), self.per_key
        codes = np.concatenate([self.code[line], np.zeros(groups * step, np.uint64)])
        packed = np.zeros(len(codes) - step + 1, np.uint64)
        for j in range(step):
            packed = (packed << np.uint64(self.bits)) | codes[j : j + len(packed)]
        start = np.flatnonzero(line > 0)
        suffix = start[np.lexsort([packed[start + step * g] for g in reversed(range(groups))])]
        columns = [packed[suffix + step * g] for g in range(groups)]

        def bound(keys: list[np.ndarray], after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.length), np.int64), np.full(len(self.length), len(suffix))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(suffix) - 1)
                below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
                for column, key in zip(columns, keys, strict=True):
                    value = column[middle]
                    below |= equal & (value < key)
                    equal &= value == key
                right = (below | equal if after else below) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(high, middle))
            return low

        first = bound(self.low, after=False)
        times = bound(self.high, after=True) - first
        which = np.repeat(np.arange(len(times)), times)
        at = np.arange(len(which)) + np.repeat(first - np.cumsum(times) + times, times)
        return suffix[at], which

    def _learn(self, words: list[str]) -> None:
        """Encode new words together."""
        joined = "\0".join(words) + "\0"
        line = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        begins = np.concatenate([[0], ends[:-1] + 1])
        at, rank = self._edges(line)
        word = np.searchsorted(ends, at)
        token = self.alone[line]
        alive = line > 0
        size = ends - begins
        short = size[word] < 63
        order = np.argsort((word[short] << 40) | (rank[short] << 24) | (at - begins[word])[short])
        self._settle(word[short][order], at[short][order], rank[short][order], begins, alive, token)
        for w in np.unique(word[~short]):
            own = np.flatnonzero(word == w)
            self._settle_long(at[own], rank[own], int(ends[w]), alive, token)
        first = np.flatnonzero(alive)
        codes, cut = token[first], np.searchsorted(first, np.append(begins, len(line)))
        unknown = codes < 0
        strange = np.add.reduceat(np.append(unknown, False), cut[:-1]) > 0
        raw, cut = codes.tobytes(), cut.tolist()
        for i, text in enumerate(words):
            if strange[i]:
                self.known[text] = self._with_bytes(codes[cut[i] : cut[i + 1]], first[cut[i] : cut[i + 1]], line)
            else:
                self.known[text] = raw[4 * cut[i] : 4 * cut[i + 1]]

    def _settle(self, word, at, rank, begins, alive, token) -> None:
        """Join tokens along the edges, one edge of every word at a time; borders are bits."""
        count = np.bincount(word, minlength=len(begins))
        offset = np.cumsum(count) - count
        borders = np.full(len(begins), 2**64 - 1, np.uint64)
        one = np.uint64(1)
        active, turn = np.flatnonzero(count), 0
        while len(active):
            edge = offset[active] + turn
            place, piece = at[edge], rank[edge]
            length = self.length[piece].astype(np.uint64)
            bit = (place - begins[active]).astype(np.uint64)
            around = borders[active] >> bit
            inner = (around >> one) & ((one << (length - one)) - one)
            joins = (around & (around >> length) & one > 0) & (inner > 0) & (inner & (inner - one) == 0)
            word_now, inner, bit = active[joins], inner[joins], bit[joins]
            borders[word_now] &= ~(inner << (bit + one))
            alive[place[joins] + 1 + np.log2(inner.astype(float)).astype(np.int64)] = False
            token[place[joins]] = self.ranked[piece[joins]]
            turn += 1
            active = active[count[active] > turn]

    def _settle_long(self, at, rank, end: int, alive, token) -> None:
        """The same for one word of 63 letters or more."""
        for i in np.lexsort([at, rank]).tolist():
            start, stop = int(at[i]), int(at[i] + self.length[rank[i]])
            if alive[start] and (stop == end or alive[stop]):
                inner = np.flatnonzero(alive[start + 1 : stop])
                if len(inner) == 1:
                    alive[start + 1 + inner[0]] = False
                    token[start] = self.ranked[rank[i]]

    def _with_bytes(self, codes: np.ndarray, first: np.ndarray, line: np.ndarray) -> bytes:
        ids = []
        for code, at in zip(codes.tolist(), first.tolist(), strict=True):
            raw = chr(int(line[at])).encode("utf-8", "replace") if code < 0 else b""
            ids += [self.byte_ids[b] for b in raw] if code < 0 else [code]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        split = [self.split.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        new_words = [w for w in new if "\0" not in w]
        if new_words:
            self._learn(new_words)
        for w in set(new) - set(new_words):
            self.known[w] = self._around_zeros(w)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in split]

    def _around_zeros(self, word: str) -> bytes:
        parts = [p for p in word.split("\0") if p and p not in self.known]
        if parts:
            self._learn(parts)
        zero = np.array([self.byte_ids[0]], np.int32).tobytes()
        return zero.join(self.known[p] if p else b"" for p in word.split("\0"))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_texts(documents: DataFrame, codec: PieceCodec, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with token_ids and restored for every row.

    token_ids: ids of the whole text's tokens, empty for a null or empty text. restored: true if
    decoding them gives the text back (a null text: true).
    """
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]

    def compute(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        ids = codec.encode(values)
        same = [codec.decode(i) == (v or "") for i, v in zip(ids, values, strict=True)]
        flat = np.concatenate([np.empty(0, np.int32), *ids])
        return [lists(pa.array(flat), np.array([len(i) for i in ids])), pa.array(same, pa.bool_())]

    return add_columns(documents, compute, fields, keep, text)


def decode_tokens(tokens: DataFrame, codec: PieceCodec, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """The table with the token ids of a column turned back into text (null: null)."""

    @F.pandas_udf(T.StringType())
    def decoded(column):
        return column.map(lambda v: None if v is None else codec.decode(np.asarray(v)))

    return tokens.withColumn(text, decoded(ids))


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, token_ids, restored: the tokens of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_texts(documents, PieceCodec.load(model_path()), ["doc_id"])
