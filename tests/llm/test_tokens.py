"""Token counts, token files and packing against the tokenizer library, and exact round trips."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.encoding import tokenizer_path, worker_encoder
from basketry.llm.packing import pack_documents
from basketry.llm.repetition import measure
from basketry.llm.token_counts import count_tokens
from basketry.llm.token_files import BLOCK, ids_crc32, pack_blocks, read_token_index, unpack_blocks, write_token_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
# Made-up texts: contractions, blanks of all kinds, scripts outside the fast path, an added token, a long text.
TEXTS = [None, "", " ", "it's  x'style !'s\n's ", "  a \n b\t", "don'T we'VE 12 34a5", "\u0130stanbul \u03a3\u03a3 e\u0301 \ud55c\uad6d",
         "a<|endoftext|>b", "same text", "same text", "\u00a0x\u2003y\x00z", "lorem ipsum dolor " * 70_000]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)


def library_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aZ'sStrevmdl 1\n\t.!\u00e9\u00df\u0416\u4e2d\u0300"), max_size=40), max_size=4))
def test_pieces_encode_as_whole_texts(name, texts):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = worker_encoder(f.read())
    assert [x.tolist() for x in encoder.encode(texts)] == encoder.encode_whole(texts)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_long_regular_words(name):
    """Made-up words of a regular pattern, alike but for swapped letters, which a polynomial hash confuses."""
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = worker_encoder(f.read())
    for length in (64, 1024, 2048):
        word = "".join("ab"[i.bit_count() % 2] for i in range(length))
        texts = [word, word.translate({97: "b", 98: "a"})]
        assert [x.tolist() for x in encoder.encode(texts)] == encoder.encode_whole(texts)
        assert measure(["\n".join(texts).encode()])["n_dup_lines"] == [0]


def test_counts(spark):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows(spark), tokenizer_path(BYTES)).collect()}
    assert got == {i: (len((t or "").encode()), len(ids), len(ids) > 1024)
                   for i, (t, ids) in enumerate(zip(TEXTS, library_ids(BYTES), strict=True))}


@pytest.mark.parametrize("largest", [0, 1, 300, 2**32 - 1])
def test_blocks_round_trip(largest):
    counts = [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 0, 5000]
    texts = [np.random.default_rng(n).integers(0, largest, n, dtype=np.uint32, endpoint=True) for n in counts]
    for ids in texts:
        ids[::50] = largest
    blocks, starts = pack_blocks(texts)
    assert [len(s) for s in starts] == [-(-n // BLOCK) for n in counts]
    assert [x.tolist() for x in unpack_blocks(blocks, starts, counts)] == [x.tolist() for x in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file(spark, scratch):
    write_token_file(rows(spark), f"{scratch}/tokens", tokenizer_path(WORDS), end_id=1)
    found = read_token_index(spark, f"{scratch}/tokens").withColumn("crc", ids_crc32("blocks", "block_starts", "n_tokens"))
    at = 0
    for r, ids in zip(found.orderBy("doc_id").collect(), library_ids(WORDS), strict=True):
        assert (r.start, r.n_tokens, r.crc) == (at, len(ids) + 1, crc([*ids, 1]))
        at += r.n_tokens


def test_packing(spark):
    pieces = pack_documents(rows(spark), tokenizer_path(WORDS), end_id=1, length=64).orderBy("doc_id", "start").collect()
    got = {}
    for r in pieces:
        assert r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: [*ids, 1] for i, ids in enumerate(library_ids(WORDS))}
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    ends = [s * 64 + o + n for s, o, n in places]
    assert [s * 64 + o for s, o, _ in places] == [0, *ends[:-1]]
    assert all(o + n <= 64 for _, o, n in places)


def test_no_documents(spark, scratch):
    none = rows(spark).limit(0)
    assert count_tokens(none, tokenizer_path(BYTES)).count() == 0
    assert pack_documents(none, tokenizer_path(WORDS), 1).count() == 0
    write_token_file(none, f"{scratch}/none", tokenizer_path(WORDS))
    assert read_token_index(spark, f"{scratch}/none").count() == 0
