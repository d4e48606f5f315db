"""Token files and piece encoding against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import pieces, token_files

# Made-up texts: runs of blanks, other white space, control strings, many scripts.
TEXTS = [
    "Hello world, it's 42 km",
    "two  blanks \n and\t tabs ",
    " leading",
    "",
    None,
    "x",
    "a<|endoftext|>b <|endoftext|>",
    "naïve 日本語 𝄞   end  x",
    "long " * 3000,
]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_whole_texts(spark, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(5 * i % 9, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    token_files.write_token_blocks(docs, f"{scratch_dir}/ids", TOKENIZER)
    got = {r.doc_id: r for r in token_files.read_token_blocks(spark, f"{scratch_dir}/ids").collect()}
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert token_files.read_document(spark, f"{scratch_dir}/ids", doc_id).tolist() == ids
    assert token_files.read_document(spark, f"{scratch_dir}/ids", 99) is None


def test_token_file_of_an_empty_table(spark, scratch_dir):
    token_files.write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/ids", TOKENIZER)
    assert token_files.read_token_blocks(spark, f"{scratch_dir}/ids").count() == 0


def test_starts_follow_doc_ids(spark, small_dir):
    rows = token_files.token_index(spark, small_dir).orderBy("doc_id").collect()
    total = 0
    for row in rows:
        assert row.start == total
        total += row.n_tokens


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == (1001 * width + 7) // 8
    assert (token_files.unpack(packed, width, 0, 1001) == ids).all()
    assert (token_files.unpack(packed, width, 333, 334) == ids[333:334]).all()


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces(pieces._model_bytes(None))


def test_segmentation_has_the_best_score(model):
    cost = {piece: value[2] for piece, value in model.automaton.items()}

    def best(text: str) -> float:
        ends = [0.0]
        for end in range(1, len(text) + 1):
            ends.append(max(ends[k] + cost.get(text[k:end], -1e9) for k in range(end)))
        return ends[-1]

    rng = random.Random(1)
    for _ in range(100):
        word = "▁" + "".join(rng.choices("abeinrst", k=rng.randint(1, 12)))
        found = [model.surface[i].decode().replace(" ", "▁") for i in model.segment(word)]
        assert "".join(found) == word
        assert sum(cost[p] for p in found) == pytest.approx(best(word))


def test_pieces_decode_to_the_text(model):
    texts = [t or "" for t in TEXTS]
    encoded = model.encode(pa.array(texts))
    assert [model.decode(ids) for ids in encoded] == texts
    # Words are encoded one by one; the whole text gives the same path.
    for text, ids in zip(texts[:8], encoded):
        assert ids.tolist() == (model.segment("▁" + text.replace(" ", "▁")) if text else [])


def test_encoded_table_decodes(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    encoded = pieces.encode_pieces(docs)
    assert encoded.where("restored").count() == len(TEXTS)
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
