"""SentencePiece encoding and decoding by the best-scoring segmentation.

An Aho-Corasick automaton over the pieces reads a word once; at each character
its output links name every piece that ends there, and each relaxes the best
score of that position (Viterbi). A merge-ranked model has no probabilities:
its scores are ranks in order of frequency, which are read as Zipf log
probabilities, so that common and long pieces win.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import IdCache, slices
from rivulet.session import configure

BLANK = "▁"
#: Score of a character that no piece covers, below any path through pieces.
UNCOVERED = -100.0
#: Words whose ids a worker remembers, some 200 bytes each.
CACHED_WORDS = 250_000


class Pieces:
    """A SentencePiece model: text to ids by Viterbi, ids to text."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.bytes: dict[int, int] = {}  # byte value to id
        self.surface = [b""] * size
        plain: list[tuple[str, int, float]] = []
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.surface[i] = bytes([value])
            elif processor.is_unknown(i):
                self.surface[i] = "\N{REPLACEMENT CHARACTER}".encode()
            elif not (processor.is_control(i) or processor.is_unused(i)):
                self.surface[i] = piece.replace(BLANK, " ").encode()
                plain.append((piece, i, processor.get_score(i)))
        ranked = all(score <= 0 and score == int(score) for _, _, score in plain)
        self.automaton = ahocorasick.Automaton()
        for piece, i, score in plain:
            cost = -math.log(2.0 - score) if ranked else score
            self.automaton.add_word(piece, (len(piece), i, cost))
        self.automaton.make_automaton()
        self.cache = IdCache(self._encode_words, CACHED_WORDS)

    def segment(self, text: str) -> list[int]:
        """Ids of the best path through ``text`` (blanks already marked); of
        equal paths, the one whose last piece is longest. Characters that no
        piece covers become their UTF-8 bytes, or the unknown id."""
        best = [0.0]
        came: list[tuple[int, int]] = [(0, 0)]
        matches = self.automaton.iter(text)
        upcoming = next(matches, None)
        for end in range(len(text)):
            top, step = best[end] + UNCOVERED, (1, -1)
            while upcoming is not None and upcoming[0] == end:
                length, piece, cost = upcoming[1]
                score = best[end + 1 - length] + cost
                if score > top:
                    top, step = score, (length, piece)
                upcoming = next(matches, None)
            best.append(top)
            came.append(step)
        ids: list[int] = []
        at = len(text)
        while at:
            length, piece = came[at]
            if piece >= 0:
                ids.append(piece)
            else:
                raw = text[at - 1].encode()
                ids += [self.bytes.get(b, self.unknown) for b in reversed(raw)] if self.bytes else [self.unknown]
            at -= length
        return ids[::-1]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [np.array(self.segment(BLANK + word), np.uint32).tobytes() for word in words]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, with the blank that such models put in front.

        No piece has a blank after another character, so the best path of a
        text is made of the best paths of its words, each with the blanks
        before it: the first is the separator, further ones are marked.
        """
        texts = pc.replace_substring(pc.binary_join_element_wise(" ", texts, ""), "  ", " " + BLANK)
        texts = pc.utf8_slice_codeunits(pc.replace_substring(texts, BLANK + " ", BLANK * 2), 1)
        out = self.cache.encode_texts(texts)
        empty = np.asarray(pc.equal(texts, ""))
        return [np.empty(0, np.uint32) if e else ids for e, ids in zip(empty.tolist(), out)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _model_bytes(model_path: str | None) -> bytes:
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``doc_id, n_ids, ids, restored``.

    ``restored`` says whether decoding the ids gives the text back; only a
    text that holds the blank mark itself (U+2581) comes back with blanks
    instead. Null and empty texts have no ids. Rows stay as they are: repeated
    rows are encoded each, other columns are left out. The model is read where
    the job is submitted and sent to the tasks.
    """
    model = _model_bytes(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            ids = pieces.encode(texts)
            restored = [pieces.decode(x) == text for x, text in zip(ids, texts.to_pylist())]
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            values = pa.array(np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32))
            offsets = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(offsets, values), pa.array(restored, pa.bool_())],
                ["doc_id", "n_ids", "ids", "restored"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, n_ids long, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``doc_id, ids`` into ``doc_id, text`` (null ids: empty text)."""
    model = _model_bytes(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the check that they decode to it."""
    configure(spark)
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
