"""Token counts, ids, files and packing against the public tokenizer libraries."""

import base64
import hashlib
import random
import zlib
from array import array

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm import byte_bpe, packing, token_counts, token_files
from marketlens.llm.pretokens import SPLIT_PATTERN, read_bytes, vocabulary_file

JSON, RANKS = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd characters, long words, special strings, repeats and nothing at all."""
    rng = random.Random(5)
    odd = "ab  \n\t'sté1_²½.,日한😀\x1c\x85\xa0ࢎ"
    some = ["".join(rng.choices(odd, k=rng.randrange(80))) for _ in range(300)]
    word = "".join(rng.choices("abcdefgh", k=6000))
    wide = [" " * 3_000_000 + "x", "x<|endoftext|>" + "\n" * 1_500_000 + " y"]
    return [*wide, "", None, "a" * 3000, word, "aab" * 700 + "b" * 501, "x<|endoftext|> y<|endoftext|>", "same", "same", *some]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(JSON)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(docs, texts, expected):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, JSON).collect()}
    for i, ids in enumerate(expected):
        assert rows[i].n_tokens == len(ids) and rows[i].over_limit == (len(ids) > 1024)
        assert rows[i].n_bytes == len((texts[i] or "").encode())


def test_codec_equals_the_library_and_loses_nothing(docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_bytes(RANKS).splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    patient = Tokenizer.from_file(JSON)  # for white space that is too long for the library
    patient.encode_special_tokens = True
    whole = {r.doc_id: r for r in byte_bpe.encode_texts(docs, RANKS).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        assert whole[i].decoded == (text or "").encode()
        ids = (library.encode_ordinary(text or "") if len(text or "") < 500_000
               else patient.encode(text, add_special_tokens=False).ids)
        assert list(array("I", bytes(whole[i].ids))) == ids
        assert digests[i].ids_sha256 == hashlib.sha256(whole[i].ids).hexdigest()


def test_pieces_put_together_are_the_documents(docs, expected):
    pieces = packing.pack(docs, JSON, capacity=256).toPandas()
    found = {k: b"".join(g.sort_values("start").ids) for k, g in pieces.groupby("doc_id")}
    assert found == {i: np.array([*ids, 1], "<u4").tobytes() for i, ids in enumerate(expected)}
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        used = own.length.sum()
        padding += 0 if used & (used - 1) == 0 else 256 - used
    assert padding < 0.02 * pieces.length.sum()


def test_files_read_back_in_order(spark, docs, expected, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), JSON)
    rows = token_files.read_token_files(files).orderBy("doc_id").collect()
    assert [zlib.crc32(r.ids) for r in rows] == [
        zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for ids in expected]
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) + 1 for ids in expected])][:-1]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_and_random_access(bits, tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, 1000) == ids).all()
    import pyarrow as pa
    writer = token_files.TokenFileWriter(pa.OSFile(str(tmp_path / "f"), "wb"), 1 << bits, block_ids=64)
    writer.add(None, array("I", ids[:300].tolist()))
    writer.add(-5, array("I", ids[300:].tolist()))
    writer.close()
    file = token_files.TokenFile(pa.OSFile(str(tmp_path / "f"), "rb"))
    assert (file.ids(290, 700) == ids[290:700]).all()
    assert [(k, first, len(x)) for k, first, x in file.documents()] == [(None, 0, 300), (-5, 300, 700)]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, JSON).isEmpty()
    assert byte_bpe.encode_texts(none, RANKS).isEmpty()
    assert packing.pack(none, JSON).isEmpty()


def test_full_and_nearly_empty_buckets_merge_alike(monkeypatch, texts):
    codec = byte_bpe.RankedBpe(read_bytes(RANKS))
    pieces = [t for t in texts if t and len(t) < 10_000]
    found = []
    for full in (1, 32, 1 << 60):
        monkeypatch.setattr(byte_bpe, "_FULL", full)
        found.append(codec.encode_pieces(pieces))
    assert found[0] == found[1] == found[2]
