"""SentencePiece encoding and decoding, with output identical to the reference library.

Both are shuffle-free column expressions, so other columns, duplicate rows and empty DataFrames pass through
unchanged. Null text is treated as empty, and text is never truncated. Each invalid UTF-8 byte is read as U+FFFD.
The literal form of a control piece such as ``<s>`` is treated as ordinary text. The literal form of a user-defined
piece is encoded as that piece, with overlaps resolved by leftmost-longest match.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from sector_signals.llm.backtracking import BacktrackingEncoder
from sector_signals.llm.columns import null_to_empty
from sector_signals.llm.piece_model import SPACE_MARK, PieceModel, parse_model
from sector_signals.llm.portions import lengths_to_offsets, batch_by_size

# The model is broadcast, so larger files are rejected. A vocabulary of 256,000 pieces takes about 4 MB.
MAX_MODEL_BYTES = 64 << 20
ENCODE_BATCH_BYTES = 2 << 20
SEGMENT_CACHE_SIZE = 1 << 18
MAX_CACHED_SEGMENT_LENGTH = 64

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceTokenizer:
    """Tokenizer for a SentencePiece BPE model in a driver-local file. Executors do not need access to the file."""

    def __init__(self, spark: SparkSession, model_path: str | Path):
        path = Path(model_path)
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes.")
        model_bytes = path.read_bytes()
        self.model = parse_model(model_bytes)
        self._shipped = spark.sparkContext.broadcast({"content": model_bytes})

    def encode(
        self, text: Column | str, begin: bool = True, end: bool = True
    ) -> Column:
        """Encode text as token ids, adding the model's BOS and EOS ids by default."""
        model_broadcast = self._shipped

        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(model_broadcast, batches, begin, end)

        return _apply_text_udf(encode_pieces, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. Control ids, null ids and null arrays produce no text; out-of-range ids raise an error."""
        model_broadcast = self._shipped

        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _get_worker_instance(model_broadcast, TextDecoder).decode_all, batches
            )

        return arrow_udf(decode_pieces, "string")(ids)

    def round_trip(
        self, text: Column | str, begin: bool = True, end: bool = True
    ) -> Column:
        """Encode and decode in one pass, returning a struct of the ``decoded`` text and the ``packed`` ids.

        The ids are packed as little-endian unsigned 32-bit integers, matching the token file format.
        """
        model_broadcast = self._shipped

        def round_trip_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _get_worker_instance(model_broadcast, TextDecoder)
            for id_lists in _encode_batches(model_broadcast, batches, begin, end):
                packed = pa.array(
                    (np.asarray(ids.values, "<u4").tobytes() for ids in id_lists),
                    pa.binary(),
                )
                yield pa.StructArray.from_arrays(
                    [packed, decoder.decode_all(id_lists)], ["packed", "decoded"]
                )

        return _apply_text_udf(round_trip_pieces, "packed binary, decoded string", text)


class TextEncoder:
    """Encodes texts in batches.

    A token cannot span a byte pair that appears in no vocabulary piece. Texts are split at every such pair into
    segments, mostly words, and each distinct segment is tokenized once.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._search = BacktrackingEncoder(model.scores)
        reserved_pattern = "|".join(
            map(re.escape, sorted(model.reserved, key=len, reverse=True))
        )
        self._reserved = re.compile(f"({reserved_pattern})") if model.reserved else None
        self._cached_ids = lru_cache(SEGMENT_CACHE_SIZE)(self._segment_ids)
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._separable[pair] = False

    def encode(self, texts: list[bytes], begin: bool, end: bool) -> pa.ListArray:
        segments, offsets = self._segments([self._normalized(text) for text in texts])
        dict_array = segments.dictionary_encode()
        encoded = (
            (
                self._cached_ids(segment)
                if len(segment) <= MAX_CACHED_SEGMENT_LENGTH
                else self._segment_ids(segment)
            )
            for segment in dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        ids_by_segment = pa.array(encoded, pa.list_(pa.int32())).take(
            dict_array.indices
        )
        ids = ids_by_segment.values.to_numpy()
        offsets = ids_by_segment.offsets.to_numpy()[offsets]
        if begin:
            ids = np.insert(ids, offsets[:-1], self._model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _normalized(self, text: bytes) -> bytes:
        prefix = " " if text and self._model.leading_space else ""
        return (prefix + _valid_text(text).replace(SPACE_MARK, " ")).encode()

    def _segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the segments of all texts, and each text's offset into that array."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        return segments, np.searchsorted(boundaries, text_offsets)

    def _segment_ids(self, segment: str) -> tuple[int, ...]:
        vocab, ids = self._model.ids, []
        for token in self._tokens(segment):
            if token in vocab:
                ids.append(vocab[token])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in token.encode())
        return tuple(ids)

    def _tokens(self, segment: str) -> Iterator[str]:
        for part in self._reserved.split(segment) if self._reserved else [segment]:
            yield from (
                [part] if part in self._model.reserved else self._search.split(part)
            )


class TextDecoder:
    """Decodes token ids by concatenating their surface forms and stripping the leading space added by encoding."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._padded = {
            piece_id
            for piece, piece_id in model.ids.items()
            if model.leading_space and piece[0] == " "
        }

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            (self.decode(ids.values) if ids.is_valid else "" for ids in id_lists),
            pa.string(),
        )

    def decode(self, ids: pa.Array) -> str:
        """Decode each run between control ids separately, since a character's bytes cannot span a control id."""
        ids = ids.drop_null().to_numpy()
        surfaces = self._surfaces.take(ids)
        is_control = self._is_control[ids]
        runs = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.flatnonzero(is_control), [len(ids)]]), surfaces
        )
        text = "".join(map(_valid_text, pc.binary_join(runs, b"").to_pylist()))
        return text[1:] if text and ids[is_control.argmin()] in self._padded else text


def _apply_text_udf(func: Callable, return_type: str, text: Column | str) -> Column:
    # Mark the UDF nondeterministic so that Spark does not inline it into every expression that uses its result.
    return arrow_udf(func, return_type).asNondeterministic()(
        null_to_empty(text).cast("binary")
    )


def _encode_batches(
    model_broadcast: Broadcast, batches: Iterator[pa.Array], begin: bool, end: bool
) -> Iterator[pa.ListArray]:
    encoder = _get_worker_instance(model_broadcast, TextEncoder)
    texts = (text.as_py() for batch in batches for text in batch)
    return (
        encoder.encode(text_batch, begin, end)
        for text_batch in batch_by_size(texts, ENCODE_BATCH_BYTES)
    )


def _get_worker_instance[T](model_broadcast: Broadcast, cls: type[T]) -> T:
    """Get or create this worker's instance of ``cls``.

    Workers retain broadcast values between tasks, so an instance stored there is reused along with its caches.
    """
    worker_cache = model_broadcast.value
    if cls.__name__ not in worker_cache:
        worker_cache[cls.__name__] = cls(parse_model(worker_cache["content"]))
    return worker_cache[cls.__name__]


def _valid_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
