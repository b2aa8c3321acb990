"""Encoding, packing and token files against the tokenizers library."""

import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from anomalog.llm import packing, queries, token_files
from anomalog.llm.bpe import SpeculativeEncoder, decode_ids, encode_texts
from anomalog.llm.storage import Tables, shared_folder
from anomalog.llm.tokens import token_ids

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def expected(folder, name, rows):
    library = Tokenizer.from_file(f"{folder}/{name}")
    return library, {row.doc_id: library.encode(row.text or "", add_special_tokens=False).ids for row in rows}


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_ids_are_the_librarys(spark, odd, tokenizers_dir, name):
    _, want = expected(tokenizers_dir, name, odd.collect())
    got = odd.select("doc_id", token_ids(spark, "text", name).alias("found")).collect()
    assert {row.doc_id: unpack(row.found) for row in got} == want


def test_speculation_ends_in_the_same_ids_and_text(spark, odd, tokenizers_dir):
    library, want = expected(tokenizers_dir, WORDS, odd.collect())
    encoded = odd.select("doc_id", encode_texts(spark, "text", WORDS).alias("found"))
    for row in encoded.select("*", decode_ids(spark, "found", WORDS).alias("decoded")).collect():
        assert unpack(row.found) == want[row.doc_id]
        assert row.decoded == library.decode(want[row.doc_id], skip_special_tokens=False)


def test_new_words_are_encoded_together(tokenizers_dir):
    """Most texts bring words not seen before; a step in Python for each try of each token would take most of the time."""
    chance = np.random.default_rng(3)  # words are made up
    text = " ".join("".join(map(chr, chance.integers(97, 123, size))) for size in chance.integers(8, 16, 5000))
    with open(f"{tokenizers_dir}/{WORDS}", encoding="utf-8") as file:
        encoder = SpeculativeEncoder(file.read())
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event in ("call", "c_call") else None)
    try:
        found = encoder.encode([text])
    finally:
        sys.setprofile(None)
    library = Tokenizer.from_file(f"{tokenizers_dir}/{WORDS}")
    assert unpack(found[0]) == library.encode(text, add_special_tokens=False).ids
    assert len(calls) < 25 * 5000


def test_every_id_is_packed_once(spark):
    sizes = [0, 1, 5, 5, 16, 17, 40, 3, 9, 11, 7, 7, 7]
    documents = spark.createDataFrame([(n, np.arange(size, dtype="<u4").tobytes()) for n, size in enumerate(sizes)], "doc_id long, ids binary")
    pieces = packing.pack(documents.repartition(2), capacity=16).collect()
    for n, size in enumerate(sizes):
        own = sorted((piece.start, piece.length, unpack(piece.ids)) for piece in pieces if piece.doc_id == n)
        assert [one for _, _, ids in own for one in ids] == list(range(size))
        assert all(length == len(ids) for _, length, ids in own)
    windows = {}
    for piece in pieces:
        windows.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in windows.values():
        assert [offset for offset, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
    assert sum(sum(n for _, n in places) < 16 for places in windows.values()) <= 2


def test_windows_stay_as_they_were_filled():
    """Topping up cuts only what the emptiest windows hold, and can stop early."""
    chance = np.random.default_rng(4)
    packer, full, sizes = packing.Packer(256), [], chance.integers(1, 256, 3000)
    for n, size in enumerate(sizes):
        if window := packer.place((n, 0, bytes(4 * int(size)), int(size))):
            full.append(window)
    held = packer.held
    assert held == sum(sizes) - 256 * len(full)
    some = list(packer.top_up(held // 2))
    assert held // 2 - 256 < packer.held <= held // 2 and packer.held == held - 256 * len(some)
    windows = full + some + list(packer.top_up())
    assert packer.held == 0 and not packer.counts.any()
    assert len(windows) == -(-sum(sizes) // 256)
    pieces = sorted((doc_id, start, len(ids) // 4) for window in windows for doc_id, start, ids, _ in window)
    for n, size in enumerate(sizes):
        own = [(start, length) for doc_id, start, length in pieces if doc_id == n]
        assert [start for start, _ in own] == [sum(length for _, length in own[:k]) for k in range(len(own))]
        assert sum(length for _, length in own) == size
    assert len(pieces) < len(sizes) + len(windows) - len(full) + 200


def test_any_range_of_a_token_file_can_be_read():
    ids = np.random.default_rng(1).choice([3, 255, 256, 50_000, 70_000, 2**32 - 1], 5000).astype("<u4")
    file = token_files.TokenFile(b"".join(token_files.file_parts([7, 9], [ids[:1234].tobytes(), ids[1234:].tobytes()])))
    for start, stop in ((0, 5000), (0, 0), (511, 513), (512, 1024), (1234, 5000), (4999, 5000)):
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_give_back_all_documents(spark, odd):
    ordered = odd.select("doc_id", token_ids(spark, "text", BYTES).alias("ids")).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").checkpoint()
    folder = shared_folder(spark, "tokens")
    files = token_files.write_token_files(ordered, folder, Tables(spark, "files"))
    start, got = 0, {row.doc_id: row for row in token_files.read_token_files(spark, files, folder).collect()}
    for row in ordered.orderBy("doc_id").collect():
        assert (got[row.doc_id].start, got[row.doc_id].ids) == (start, row.ids)
        start += len(row.ids) // 4
    none = token_files.write_token_files(ordered.limit(0), folder, Tables(spark, "files"))
    assert token_files.read_token_files(spark, none, folder).isEmpty()


def test_token_files_of_rows_without_or_with_equal_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 5)
    rows = [(doc_id, bytearray(np.arange(size, dtype="<u4").tobytes()) if size else None)
            for doc_id, size in ((None, 3), (None, 4), (None, 0), (-5, 2), (7, 6), (7, 1), (8, 9))]
    documents = spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1)
    folder = shared_folder(spark, "tokens")
    found = token_files.read_token_files(spark, token_files.write_token_files(documents, folder, Tables(spark, "files")), folder).collect()
    starts = np.cumsum([0, *(len(ids or b"") // 4 for _, ids in rows)]).tolist()
    expected = sorted((start, len(ids or b""), str(doc_id)) for start, (doc_id, ids) in zip(starts, rows))
    assert sorted((row.start, len(row.ids), str(row.doc_id)) for row in found) == expected


def test_one_python_process_encodes_and_uses_ids(spark, odd, tokenizers_dir, tmp_path, monkeypatch):
    """Each such process remembers hundreds of thousands of pieces, so a task must not need two."""
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    plans, save = [], Tables.save

    def saved(tables, df):
        plans.append(df)
        return save(tables, df)

    monkeypatch.setattr(Tables, "save", saved)
    stored = queries.store_token_ids(spark, str(tmp_path)).collect()
    packed = queries.pack_sequences(spark, str(tmp_path))
    for df in (*plans, packed):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    for name, found in ((BYTES, {row.doc_id: row.n_tokens for row in stored}), (WORDS, {row.doc_id: row.doc_tokens for row in packed.collect()})):
        _, want = expected(tokenizers_dir, name, odd.collect())
        assert found == {doc_id: len(ids) + 1 for doc_id, ids in want.items()}
