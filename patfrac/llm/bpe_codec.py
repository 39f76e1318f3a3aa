"""BPE encoding and decoding of documents with reuse of passages that documents share.

A rolling hash over the bytes cuts each text into chunks where the content says
so, which gives the same chunks wherever a passage occurs.  A chunk is encoded
once; the word that a cut runs through is put together again and re-encoded with
its neighbours' pieces until the joint agrees with the whole text, which is the
case from white space to white space.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patfrac.llm.memo import Memo

WORDS_KEPT = 300_000
CHUNKS_KEPT = 50_000
CUT_MASK = np.uint32(0xFF << 24)  # one byte position in 256 ends a chunk


def chunks(data: bytes) -> list[bytes]:
    """Cut after every position where the hash of the 16 bytes before it has its top byte zero."""
    if len(data) < 16:
        return [data]
    rolling = np.frombuffer(data, np.uint8).astype(np.uint32) * np.uint32(2654435761)
    factor = 0x01000193
    for width in (1, 2, 4, 8):
        rolling = rolling[width:] + rolling[:-width] * np.uint32(factor)
        factor = factor * factor % (1 << 32)
    cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + 16
    edges = [0, *cuts.tolist(), len(data)]
    return [data[a:b] for a, b in zip(edges, edges[1:]) if b > a]


class ChunkCodec:
    """Encodes UTF-8 texts through a tokenizer that drops white space before splitting words.

    Only ids, as little-endian 32-bit integers, are remembered; token strings take several times their room.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError("the tokenizer has a decoder; decoding by parts needs one that joins tokens by blanks")
        self.token = {i: token.encode() for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.words = Memo(self._encode, WORDS_KEPT)
        self.chunks = Memo(lambda found: list(map(self._chunk, found)), CHUNKS_KEPT)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encodings]

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | tuple[()]:
        """Rest of the word cut before, ids of the whole words, start of the word cut after; () without white space."""
        words = chunk.split()
        if words and len(words[0]) == len(chunk):
            return ()
        head = words.pop(0) if words and not chunk[:1].isspace() else b""
        tail = words.pop() if words and not chunk[-1:].isspace() else b""
        return head, b"".join(map(self.words.__getitem__, words)), tail

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids of each text, and their token strings joined by blanks."""
        cut = list(map(chunks, texts))
        new = set().union(*cut).difference(self.chunks, self.chunks.old)
        self.words.learn(w for chunk in new for w in chunk.split()[1:-1])
        return list(map(self._joined, cut))

    def _joined(self, cut: list[bytes]) -> tuple[bytes, bytes]:
        parts, open_word = [], b""
        for chunk in [*cut, b" "]:
            known = self.chunks[chunk]
            if not known:
                open_word += chunk
                continue
            head, chunk_ids, tail = known
            if open_word or head:
                parts.append(self.words[open_word + head])
            parts.append(chunk_ids)
            open_word = tail
        ids = b"".join(parts)
        return ids, b" ".join(map(self.token.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> ChunkCodec:
    return ChunkCodec(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str, digests_only: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, unless
    ``digests_only``, ``ids array<int>`` and ``decoded string``, for each row of
    ``docs`` (``doc_id, text``; other columns are ignored).  The ids equal those
    of the tokenizer without added special tokens; the digests are of the ids as
    little-endian 32-bit integers and of the decoded text in UTF-8.  A null text
    is encoded as empty, a null ``doc_id`` is kept, repeated rows give repeated
    results, and an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if not digests_only:
        schema += ", ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids, decoded = [], []
                columns = [batch.column(0), [], [], []]
                texts = [(text.as_py() or "").encode() for text in batch.column(1)]
                for text_ids, tokens in codec.encode(texts):
                    columns[1].append(len(text_ids) // 4)
                    columns[2].append(hashlib.sha256(text_ids).hexdigest())
                    columns[3].append(hashlib.sha256(tokens).hexdigest())
                    if not digests_only:
                        ids.append(np.frombuffer(text_ids, "<i4"))
                        decoded.append(tokens.decode())
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                arrays = [columns[0], pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())]
                if not digests_only:
                    names += ["ids", "decoded"]
                    arrays += [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)
