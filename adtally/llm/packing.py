"""Training examples packed into sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that bear loss. The next
example for it is the one whose needs have the largest dot product with the room that is left, among
those that fit; when none fits, the start of one fills the gap and its rest waits for another
sequence. Every task packs its own rows, so nothing is shuffled and memory doesn't grow with the
input; a task holds a bounded number of examples and tokens (or one longer example).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from adtally.llm.words import slices
from adtally.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
WAITING_EXAMPLES = 2048  # that a task chooses from
WAITING_TOKENS = 2_000_000
WORDS_PER_CALL = 1000
WORD_END = r"(\pL)([!#$%&*,.:;?])"  # a token ends here, so a space changes none and words repeat more
KNOWN_WORDS = 500_000  # that a worker keeps the tokens of

PIECE_FIELDS = (
    "start long, length long, ids binary, loss_tokens long, example_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class Room:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class _Waiting:
    """Examples of one task that are not placed yet; ``used`` is how much of each one is."""

    room: Room
    row: list[int] = field(default_factory=list)
    ids: list[np.ndarray] = field(default_factory=list)
    loss: list[np.ndarray] = field(default_factory=list)  # running number of tokens that bear loss
    tokens: int = 0

    def add(self, row: int, ids: np.ndarray, loss: np.ndarray) -> None:
        self.row.append(row)
        self.ids.append(ids)
        self.loss.append(np.concatenate([[0], np.cumsum(loss, dtype=np.int64)]))
        self.tokens += len(ids)

    def full(self) -> bool:
        return len(self.row) >= WAITING_EXAMPLES or self.tokens >= WAITING_TOKENS


def _sequences(waiting: _Waiting) -> Iterator[list[tuple[int, int, int]]]:
    """All waiting examples as sequences of pieces (example, start, length)."""
    room = np.array([waiting.room.tokens, waiting.room.segments, waiting.room.loss_tokens], float)
    used = [0] * len(waiting.row)
    # What the rest of each example needs; no room fits one that is placed.
    need = np.array([[len(i), 1, c[-1]] for i, c in zip(waiting.ids, waiting.loss, strict=True)], float).T.copy()
    need[0, need[0] == 0] = np.inf
    unplaced = int(np.isfinite(need[0]).sum())
    while unplaced:
        left, pieces = room.copy(), []
        while left[0] > 0 and left[1] > 0 and unplaced:
            match = (left / room**2) @ need  # both in shares of a whole sequence
            fitting = np.where((need[0] <= left[0]) & (need[2] <= left[2]), match, -np.inf)
            chosen = int(np.argmax(fitting))
            whole = fitting[chosen] > -np.inf
            if not whole:
                chosen = int(np.argmax(np.where(np.isfinite(need[0]), match, -np.inf)))
            start, length = used[chosen], int(need[0, chosen])
            running = waiting.loss[chosen]
            if not whole:
                most = int(np.searchsorted(running, running[start] + left[2], "right")) - 1 - start
                length = min(length, int(left[0]), most)
                if length == 0:  # no room for a token that bears loss
                    break
            loss = running[start + length] - running[start]
            pieces.append((chosen, start, length))
            left -= (length, 1, loss)
            used[chosen] += length
            if whole:
                need[0, chosen] = np.inf
                unplaced -= 1
            else:
                need[:, chosen] -= (length, 0, loss)
        yield pieces


def _without_padding(pieces: list[tuple[int, int, int]], tokens: int) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces in one sequence if it is full, else in sequences whose lengths are powers of two.

    Such lengths need no padding: batches of them are compiled once for each length.
    """
    total = sum(length for _, _, length in pieces)
    while total:
        size = tokens if total == tokens else 1 << (total.bit_length() - 1)
        own, missing = [], size
        while missing:
            example, start, length = pieces[0]
            part = min(length, missing)
            own.append((example, start, part))
            missing -= part
            pieces = ([(example, start + part, length - part)] if part < length else []) + pieces[1:]
        yield own
        total -= size


def pack_examples(examples: DataFrame, keep: list[str], room: Room = Room()) -> DataFrame:
    """One row per piece of an example, with the sequence that holds it.

    ``examples`` has ``ids`` (binary: the token ids as little-endian unsigned 32-bit numbers) and, for
    instruction data, ``loss_mask`` (binary: a byte per token, 0 where it bears no loss; without the
    column or where it is null, every token bears loss). A mask of another length is an error. The
    columns ``keep`` are repeated in every piece; one whose name is among the computed columns gives
    way to it. A null or empty example has no piece. Repeated rows are packed as often as they occur.

    start, length: the piece within its example, of example_tokens tokens. ids: its tokens.
    sequence_id, offset: the sequence and the place in it; the pieces of a sequence leave no gap. A
    sequence holds room.tokens tokens, or a power of two, so none needs padding. Sequence ids differ
    between tasks; they are the same in a repeated run if the input's rows come in the same order.
    """
    fields = T.StructType.fromDDL(PIECE_FIELDS).fields
    names = [f.name for f in fields]
    kept = [c for c in keep if c not in names]
    mask = F.col("loss_mask") if "loss_mask" in examples.columns else F.lit(None)
    source = examples.select(
        *kept, F.col("ids").alias("_ids"), mask.cast("binary").alias("_loss_mask")
    )
    schema = T.StructType(source.schema.fields[: len(kept)] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33

        def packed(waiting: _Waiting, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for pieces in _sequences(waiting):
                for own in _without_padding(pieces, room.tokens):
                    offset = 0
                    for example, start, length in own:
                        ids, loss = waiting.ids[example], waiting.loss[example]
                        bearing = int(loss[start + length] - loss[start])
                        part = ids[start : start + length].tobytes()
                        row = (waiting.row[example], start, length, part, bearing, len(ids), next_id, offset)
                        out.append(row)
                        offset += length
                    next_id += 1
            taken, *columns = zip(*out, strict=True) if out else [()] * 8
            taken = pa.array(taken, pa.int64())
            own = [c.combine_chunks().take(taken) for c in pa.Table.from_batches(rows).columns]
            types = [pa.binary() if name == "ids" else pa.int64() for name in names]
            computed = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(own + computed, names=kept + names)

        waiting, rows, before = _Waiting(room), [], 0
        for batch in batches:
            rows.append(batch.select(kept))
            for i, (ids, loss) in enumerate(zip(batch.column("_ids"), batch.column("_loss_mask"), strict=True)):
                tokens = np.frombuffer(ids.as_buffer() or b"", "<u4") if ids.is_valid else np.empty(0, "<u4")
                bears = np.frombuffer(loss.as_buffer(), np.uint8) != 0 if loss.is_valid else np.ones(len(tokens), bool)
                if len(bears) != len(tokens):
                    raise ValueError(f"{len(tokens)} tokens with a loss mask for {len(bears)}")
                waiting.add(before + i, tokens, bears)
                if waiting.full():
                    yield packed(waiting, rows)
                    waiting, rows, before = _Waiting(room), rows[-1:], 0
            before += batch.num_rows
        if waiting.row:
            yield packed(waiting, rows)

    return source.mapInArrow(run, schema)


class _Encoder:
    """Token ids of whole texts. No token reaches across white space, so a word is encoded once.

    New words are encoded together, as one text: the library spends more on a call than on a word.
    """

    def __init__(self, vocabulary: str, end: int):
        self.tokenizer, self.end = Tokenizer.from_str(vocabulary), end
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first = np.zeros(1, np.int64)  # where each known word's tokens begin, and the end
        self.tokens = np.empty(0, "<u4")

    def _learn(self, new: list[str]) -> None:
        groups = [new[i : i + WORDS_PER_CALL] for i in range(0, len(new), WORDS_PER_CALL)]
        sizes, tokens = [np.diff(self.first)], [self.tokens]
        encoded = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            starts = np.cumsum([0] + [len(w) + 1 for w in group[:-1]])
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.offsets))
            word = np.searchsorted(starts, places, "right") - 1
            sizes.append(np.bincount(word, minlength=len(group)))
            tokens.append(np.array(found.ids, "<u4"))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        self.tokens = np.concatenate(tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, closed by ``end``, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        texts = texts.cast(pa.large_string()).fill_null("")
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([w for w in distinct if w not in self.known])
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sizes = np.diff(self.first)[word]
        at = np.concatenate([[0], np.cumsum(sizes)])  # where each word's tokens go
        tokens = self.tokens[np.arange(at[-1]) + np.repeat(self.first[word] - at[:-1], sizes)]
        ends = at[np.asarray(words.offsets)[1:] - words.offsets[0].as_py()]
        tokens = np.insert(tokens, ends, self.end).astype("<u4")
        bounds = 4 * np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(tokens)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, end: int) -> _Encoder:
    """Kept by a Python worker from task to task, with the words that it knows."""
    return _Encoder(vocabulary, end)


def tokenized(documents: DataFrame, vocabulary_path: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ids: each whole text's token ids, closed by END_OF_TEXT.

    A null text counts as empty. ``ids`` is binary, as ``pack_examples`` takes it.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    kept = [c for c in keep if c != "ids"]
    source = documents.select(*kept, F.col("text").cast("string").alias("_whole_text"))
    schema = T.StructType(source.schema.fields[:-1] + [T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encoder = _encoder(vocabulary, END_OF_TEXT)
        for batch in batches:
            for part in slices(batch, len(kept)):
                columns = part.columns[:-1] + [encoder.encode(part.columns[-1])]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "ids"])

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: its pieces, with a checksum of their ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    examples = tokenized(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), ["doc_id"])
    return pack_examples(examples, ["doc_id"]).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )
