"""Packing: nothing lost or doubled, limits held, no padding; token ids equal the library's."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adtally.llm import packing


def _sequences(pieces):
    found = defaultdict(list)
    for p in pieces:
        found[p.sequence_id].append(p)
    return [sorted(own, key=lambda p: p.offset) for own in found.values()]


def _check(pieces, examples, room):
    """Examples: key -> (ids, loss mask)."""
    for own in _sequences(pieces):
        total = sum(p.length for p in own)
        assert total == room.tokens or total & (total - 1) == 0
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert len(own) <= room.segments
        assert sum(p.loss_tokens for p in own) <= room.loss_tokens
    parts = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        parts[p.key].append(p)
    assert set(parts) == {k for k, (ids, _) in examples.items() if len(ids)}
    for key, own in parts.items():
        ids, loss = examples[key]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids.tolist()
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.loss_tokens for p in own) == int(loss.sum())
        assert {p.example_tokens for p in own} == {len(ids)}


@pytest.mark.parametrize(
    "room", [packing.Room(), packing.Room(64, 3, 20), packing.Room(50, 64, 50), packing.Room(1, 1, 1)]
)
def test_pieces_hold_every_token_once_within_all_limits(spark, monkeypatch, room):
    monkeypatch.setattr(packing, "WAITING_EXAMPLES", 40)
    random = np.random.default_rng(3)
    sizes = [0, 1, 1, 2, 64, 65, 700, *random.integers(0, 90, 150)]
    examples = {
        i: (random.integers(0, 50_000, n).astype("<u4"), random.random(n) < 0.4) for i, n in enumerate(sizes)
    }
    rows = [(i, "own", ids.tobytes(), loss.astype(np.uint8).tobytes()) for i, (ids, loss) in examples.items()]
    rows.append((None, "own", None, None))
    table = spark.createDataFrame(rows, "key int, offset string, ids binary, loss_mask binary").coalesce(2)
    pieces = packing.pack_examples(table, table.columns, room).drop("loss_mask").collect()
    _check(pieces, examples, room)


def test_loss_room_is_shared_out_by_the_dot_product(spark):
    """Examples that bear much loss go together with ones that bear none (made up for the test)."""
    heavy, light = np.ones(50, np.uint8).tobytes(), bytes(50)
    rows = [(i, np.full(50, i, "<u4").tobytes(), heavy if i % 2 else light) for i in range(40)]
    table = spark.createDataFrame(rows, "key int, ids binary, loss_mask binary").coalesce(1)
    pieces = packing.pack_examples(table, ["key"], packing.Room(100, 8, 50)).collect()
    assert len(pieces) == 40
    assert all(sum(p.loss_tokens for p in own) == 50 for own in _sequences(pieces))


def test_token_ids_equal_the_library(spark, data_dir_odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    texts = [
        "Hello  WORLD, it's 2026!\n\tdon't", None, "", "  ", "<|endoftext|> a<|startoftext|>b", "ΑΣ ΑΣΑ é é ́x",
        "a b c\x1cd\x0be", "x" * 5000, "'s 't 'S", "日本語 テキスト 😀",
    ]
    texts += [r.text for r in spark.read.parquet(f"{data_dir_odd}/documents.parquet").select("text").collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for row in packing.tokenized(table, path, ["doc_id"]).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, packing.END_OF_TEXT], texts[row.doc_id]


def test_every_document_is_packed(spark, data_dir_small):
    pieces = packing.packed_documents(spark, data_dir_small).collect()
    documents = spark.read.parquet(f"{data_dir_small}/documents.parquet")
    held = defaultdict(int)
    for p in pieces:
        held[p.doc_id] += p.length
    assert held == {p.doc_id: p.doc_tokens for p in pieces}
    assert len(held) == documents.count()
    empty = documents.limit(0)
    assert packing.pack_examples(empty.selectExpr("doc_id", "binary(text) AS ids"), ["doc_id"]).count() == 0
