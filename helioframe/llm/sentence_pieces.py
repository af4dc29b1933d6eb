"""SentencePiece encoding that keeps every piece's place in the original text.

The model's compiled character map is walked by longest prefix, and the source
position of every normalised byte is recorded on the way. Pieces are cut from
the normalised text, so their ends lead back to byte spans of the source.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from helioframe.llm import text
from helioframe.llm.tables import read_table, ready_workers

SPACE = "▁"


class CharacterMap:
    """The replacements compiled into a model: a double-array trie of prefixes, then their texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``source`` from ``at`` on, and its replacement."""
        if not self._units:
            return None
        found, node = None, self._step(0, self._units[0])
        for k in range(at, len(source)):
            node ^= source[k]
            if node >= len(self._units) or self._units[node] & 0x800000FF != source[k]:
                break
            unit = self._units[node]
            node = self._step(node, unit)
            if unit >> 8 & 1:
                start = self._units[node] & 0x7FFFFFFF
                found = k + 1 - at, self._texts[start:self._texts.index(0, start)]
        return found

    @staticmethod
    def _step(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 1 << 9) >> 6))


class PieceEncoder:
    """Piece ids of texts, exactly as the library gives them, with source spans."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.processor.serialized_model_proto())
        rules = spec.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self._trims = rules.remove_extra_whitespaces
        self._prefix = rules.add_dummy_prefix
        self._plain = (not self.characters and not self._trims and self._prefix and rules.escape_whitespaces
                       and not spec.trainer_spec.treat_whitespace_as_suffix)
        if not (rules.escape_whitespaces and self._prefix) or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models that mark spaces in front of words are supported")
        single = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self._sizes = np.array([1 if p.type == single else len(p.piece.encode()) for p in spec.pieces])
        self._source_sizes = np.array([1 if p.type == single else len(p.piece.replace(SPACE, " ").encode()) for p in spec.pieces])

    def aligned(self, value: str) -> tuple[bytes, np.ndarray]:
        """The normalised text with spaces marked, and the source byte at which each of its bytes begins.

        The alignment has one more entry, the end of the source.
        """
        source, out, places, at = value.encode(), [], [], 0
        mark = SPACE.encode()
        while at < len(source):
            found = self.characters.longest(source, at)
            if not found:
                size = 1 + sum(source[at] >= least for least in (0xC0, 0xE0, 0xF0))
                found = size, source[at:at + size]
            for k in range(len(found[1])):
                out.append(found[1][k:k + 1] if found[1][k] != 32 else mark)
                places.append(at)
            at += found[0]
        if self._trims:
            keep = [k for k, b in enumerate(out) if b != mark or k and out[k - 1] != mark]
            while keep and out[keep[-1]] == mark:
                keep.pop()
            out, places = [out[k] for k in keep], [places[k] for k in keep]
        if out:
            out, places = [mark, *out], [places[0], *places]
        return b"".join(out), np.append(np.repeat(np.array(places, "i8"), [len(b) for b in out]), at)

    def ends(self, value: str, ids: list[int]) -> np.ndarray:
        """The source byte after every piece; a piece begins where the one before it ends."""
        ids = np.array(ids, "i8")
        if self._plain and SPACE not in value and self.processor.unk_id() not in ids:
            return np.maximum(np.cumsum(self._source_sizes[ids]) - 1, 0)
        normal, places = self.aligned(value)
        sizes = self._sizes[ids]
        for k in np.flatnonzero(ids == self.processor.unk_id()):
            surfaces = self.processor.encode(value, out_type=str, num_threads=1)
            sizes[k] = len(surfaces[k].encode())
        return places[np.minimum(np.cumsum(sizes), len(normal))]


def _encoded_rows(model: str, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        decimals = [*map(str, range(encoder.processor.vocab_size()))]
        for batch in batches:
            for part in text.slices(batch):
                rows = []
                for value in part.column("text"):
                    value = value.as_py() or ""
                    ids = encoder.processor.encode(value)
                    ends, decoded = encoder.ends(value, ids), encoder.processor.decode(ids)
                    if digests:
                        rows.append((len(ids), hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest(),
                                     hashlib.sha256(decoded.encode()).hexdigest(), zlib.crc32(ends.astype("<i8").tobytes())))
                    else:
                        rows.append((ids, ends, decoded))
                types = ("i8", pa.string(), pa.string(), "i8") if digests else (pa.list_(pa.int32()), pa.list_(pa.int64()), pa.string())
                names = DIGESTS if digests else PIECES
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["doc_id", *(n.split()[0] for n in names.split(", "))])
    return run


PIECES = "ids array<int>, ends array<long>, decoded string"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, ends_crc32 long"


def encode_documents(spark: SparkSession, docs: DataFrame, model: str, digests: bool = False) -> DataFrame:
    """Encodes whole texts with a SentencePiece model and decodes them again.

    No begin or end ids are added and nothing is sampled. Returns one row per input
    row: doc_id, ids, ends (the source byte after each piece) and the decoded
    text. With ``digests`` these are summarised instead: n_tokens, ids_sha256 (of the
    decimal ids joined by commas), decoded_sha256 and ends_crc32. Null texts
    count as empty, and empty texts have no ids.
    """
    ready_workers(spark)
    return docs.select("doc_id", "text").mapInArrow(_encoded_rows(model, digests), f"doc_id long, {DIGESTS if digests else PIECES}")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids, of their decoded text and of their byte spans."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark, read_table(spark, folder, "documents"), model, digests=True)
