"""Encoding text into the pieces of a SentencePiece model, with the bytes each piece stands for.

The text is first normalised: at every position the longest prefix found in the
model's compiled character map is replaced, and white space is handled as the
model asks. For every byte of the normalised text the source position is
recorded. The segmentation itself is the sentencepiece library's, on text that
is already normalised; the recorded positions then turn the extent of each
piece into a byte span of the original text. Ids and decoded text equal those
of the library.

Where no piece of the vocabulary spans the border between two words, words are
encoded once and looked up afterwards.

Edge cases: null and empty texts have no pieces; rows are encoded one by one,
so repeated rows get equal results and null ids stay. Other columns don't
matter. Models with user-defined symbols or white space as suffix are refused.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
# Words kept with their ids in each Python worker.
REMEMBERED = 200_000
BLOCK_BYTES = 1 << 20


class CharacterMap:
    """The compiled character map of a model: a double-array trie over byte prefixes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _child_base(unit: int) -> int:
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest mapped prefix at a position."""
        found = None
        node = self._child_base(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                break
            unit = self.units[node]
            node ^= self._child_base(unit)
            if unit & 0x100:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        stop = self.replacements.index(b"\0", found[0])
        return self.replacements[found[0] : stop], found[1]


class PieceEncoder:
    """Encodes texts with one model; built anew in each Python worker from the model file's bytes."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols or white space as suffix are not supported")
        self.characters = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.strip, self.mark = rules.add_dummy_prefix, rules.remove_extra_whitespaces, SPACE.encode() if rules.escape_whitespaces else b" "
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.decoder.unk_id()
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.by_word = rules.escape_whitespaces and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        rules.ClearField("precompiled_charsmap")
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[bytes, bytes] = {}

    def _normalise_one(self, source: bytes) -> tuple[bytes, list[int]]:
        """Normalised bytes of one text, and for each of them and their end the source byte it came from."""
        out, origin, at, after_space = bytearray(), [], 0, self.strip
        while at < len(source):
            found = self.characters.longest(source, at) if self.characters else None
            if found is None:
                step = 1
                while at + step < len(source) and source[at + step] & 0xC0 == 0x80:
                    step += 1
                found = source[at : at + step], step
            shown, step = found
            if after_space:
                shown = shown.lstrip(b" ")
            if shown:
                if not out and self.prefix:
                    out += self.mark
                    origin += [at] * len(self.mark)
                after_space = self.strip and shown.endswith(b" ")
                shown = shown.replace(b" ", self.mark)
                out += shown
                origin += [at] * len(shown)
            at += step
        end = at
        while self.strip and out.endswith(self.mark):
            end = origin[-len(self.mark)]
            del out[-len(self.mark) :], origin[-len(self.mark) :]
        return bytes(out), [*origin, end]

    def normalise(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes of all texts, where each text begins in them, and the source byte of each byte.

        The last array has one more entry per text, for its end.
        """
        if self.characters or self.strip:
            pairs = [self._normalise_one(t) for t in texts]
            starts = np.cumsum([0, *(len(shown) for shown, _ in pairs)])
            return np.frombuffer(b"".join(shown for shown, _ in pairs), np.uint8), starts, np.array(list(chain.from_iterable(o for _, o in pairs)))
        # Without a map, only spaces change, and each text that isn't empty may get one in front.
        lead = np.array([bool(t) and self.prefix for t in texts], np.int64)
        data = np.frombuffer(b"".join([b" " + t if k else t for t, k in zip(texts, lead.tolist())]), np.uint8)
        begins = np.cumsum([0, *map(len, texts)]) + np.concatenate([[0], np.cumsum(lead)])
        width = np.where(data == 0x20, len(self.mark), 1)
        placed = np.concatenate([[0], np.cumsum(width)])
        shown = np.repeat(data, width)
        for k, byte in enumerate(self.mark):
            shown[placed[:-1][data == 0x20] + k] = byte
        source = np.arange(len(data)) - np.repeat(begins[:-1] + lead, np.diff(begins))
        source[begins[:-1][lead > 0]] = 0
        return shown, placed[begins], np.insert(np.repeat(source, width), placed[begins[1:]], list(map(len, texts)))

    def _words(self, shown: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where words begin: at a mark that follows no other, and at each text that isn't empty."""
        begins = np.zeros(len(shown), bool)
        if self.by_word and len(shown) > 2:
            mark = np.zeros(len(shown) + 3, bool)
            mark[3 : len(shown) + 1] = (shown[:-2] == self.mark[0]) & (shown[1:-1] == self.mark[1]) & (shown[2:] == self.mark[2])
            begins = mark[3:] & ~mark[:-3]
        begins[starts[:-1][starts[1:] > starts[:-1]]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, source start and end of each piece within its text, and where each text's pieces begin."""
        shown, starts, origin = self.normalise(texts)
        words = self._words(shown, starts)
        borders = pa.py_buffer(np.append(words, len(shown)).astype(np.int64))
        found = pa.Array.from_buffers(pa.large_binary(), len(words), [None, borders, pa.py_buffer(shown)]).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        # Ids are kept as the bytes of 32-bit numbers, a fraction of the size of lists.
        encoded = self.segmenter.encode([w.decode() for w in new], num_threads=1)
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, encoded))
        pieces = [self.known[w] for w in distinct]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        first = np.cumsum(counts) - counts
        flat = np.frombuffer(b"".join(pieces), np.int32)
        sizes = self.sizes[flat]
        for k in np.unique(np.searchsorted(first, np.flatnonzero(flat == self.unknown), side="right") - 1).tolist():
            surfaces = self.segmenter.encode(distinct[k].decode(), out_type=str)
            unknown = flat[first[k] : first[k] + counts[k]] == self.unknown
            sizes[first[k] : first[k] + counts[k]][unknown] = [len(s.encode()) for s, u in zip(surfaces, unknown) if u]
        word = found.indices.to_numpy()
        n = counts[word]
        total = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(first[word] - total[:-1], n) + np.arange(total[-1])
        borders = total[np.searchsorted(words, starts)]
        ends = np.cumsum(sizes[at])
        # Each text has one entry more in ``origin`` than it has bytes.
        shift = np.repeat(np.arange(len(texts)), np.diff(borders))
        return flat[at], origin[ends - sizes[at] + shift], origin[ends + shift], borders

    def decode(self, ids: list[int]) -> str:
        return self.decoder.decode(ids)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[tuple]:
    """For a few megabytes of documents at a time: their ids, then what ``PieceEncoder.encode`` gives, then the decoded texts."""
    encoder = PieceEncoder(model)
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
        size = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BLOCK_BYTES)))
            ids, starts, ends, borders = encoder.encode(texts[at:end].to_pylist())
            lists = [part.tolist() for part in np.split(ids, borders[1:-1])]
            yield batch.column("doc_id")[at:end], ids, starts, ends, borders, lists, [encoder.decode(part) for part in lists]
            at = end


def read_model(path: str) -> bytes:
    """The model file, read once where the job starts and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Each document's id, piece ids, byte spans of the pieces in the original text, and the decoded text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, *columns, borders, _, decoded in _encoded(batches, model):
            lists = [pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(c, pa.int32())) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "starts", "ends", "decoded"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoding_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Each document's number of pieces, digests of its ids and decoded text, and the source bytes its pieces cover."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits: list[str] = []
        for doc_ids, ids, starts, ends, borders, lists, decoded in _encoded(batches, model):
            digits += map(str, range(len(digits), int(ids.max(initial=0)) + 1))
            covered = np.concatenate([[0], np.cumsum(ends - starts)])
            columns = {
                "n_tokens": np.diff(borders),
                "ids_sha256": [_sha256(",".join([digits[i] for i in part])) for part in lists],
                "decoded_sha256": [_sha256(text) for text in decoded],
                "covered_bytes": np.diff(covered[borders]),
            }
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, columns.values())], ["doc_id", *columns])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document encoded and decoded with the 32,000-piece model in ``TOKENIZER_DIR``."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
