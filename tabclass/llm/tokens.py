"""Tokenize documents and split the token ids into pieces that fit in a sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from tabclass.llm.words import iter_chunks

# Each worker caches the token ids of up to this many words, at about 40 bytes per word.
MAX_CACHED_WORDS = 1_200_000
_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 64 << 10

# Word-by-word encoding is enabled only if it matches whole-text encoding on this text.
_PROBE_TEXT = (
    "It's a test,  of Déjà vu.\n\n  Lines:\nend... 12 345 ?!\n(x) \t 'y' 漢 字\n"
)

# Lookup tables for bytes that cannot start a whitespace character, and for ASCII letters.
_IS_VISIBLE_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER_BYTE = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Piece(NamedTuple):
    """All or part of a tokenized document. ``piece`` is the part index and ``start`` its token offset."""

    doc_id: int | None
    piece: int
    start: int
    ids: np.ndarray

    @property
    def crc32(self) -> int:
        """The checksum of the token ids as little-endian unsigned 32-bit integers."""
        return zlib.crc32(self.ids.astype("<u4"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Vocabulary:
    """A ``tokenizers`` JSON file and the EOS id appended to each document, for use on executors.

    The file is read once on the driver and broadcast. With ``special_as_text``, special token
    strings inside a document are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def n_ids(self) -> int:
        """The vocabulary size. This loads the tokenizer, whose memory the process never releases."""
        tokenizer = tokenizers.Tokenizer.from_str(self._shared.value["definition"])
        return max(self.end_id + 1, tokenizer.get_vocab_size())

    def pieces(
        self, batches: Iterable[pa.RecordBatch], max_length: int
    ) -> Iterator[Piece]:
        """Tokenize each ``doc_id, text`` row, append the EOS id and split every ``max_length`` tokens."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(
                worker_state["definition"], self.special_as_text
            )
        eos = np.array([self.end_id], np.uint32)
        for batch in batches:
            encoded = (
                worker_state["encoder"].encode(texts)
                for texts in iter_chunks(batch["text"], _CHUNK_BYTES)
            )
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), (ids for chunk in encoded for ids in chunk)
            ):
                ids = np.concatenate([token_ids, eos])
                for piece_idx, start in enumerate(range(0, len(ids), max_length)):
                    yield Piece(
                        doc_id, piece_idx, start, ids[start : start + max_length]
                    )


class _CachingEncoder:
    """Produces the same ids as the tokenizer, several times faster, by encoding only uncached words."""

    def __init__(self, definition: str, special_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        ids = self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        # Arrow's pool would otherwise retain temporary buffers, which count toward executor memory.
        pa.default_memory_pool().release_unused()
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [self.ids[:0]]
        for chunk in iter_chunks(texts, _ENCODE_BATCH_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.ids.type)
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _pretokenize(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the input words, which are far fewer than the cached words.
        input_idx = pc.index_in(self.words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        cache_misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self.ids, self._encode_whole(cache_misses)])
        self.words, self.ids = _truncate_cache(
            pa.concat_arrays([self.words, cache_misses]), ids
        )
        return ids.take(cache_idx)


def _truncate_cache(
    words: pa.Array, ids: pa.ListArray
) -> tuple[pa.Array, pa.ListArray]:
    """Keep the earliest cached words, which tend to be the most frequent. Long words count as several."""
    weights = pc.binary_length(words).to_numpy() // 32 + 1
    n_words = np.searchsorted(np.cumsum(weights), MAX_CACHED_WORDS, side="right")
    return words[:n_words], ids[:n_words]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a space or newline that precedes a word, and before a period or comma that ends one.

    Returns the words as a zero-copy view of the texts, and the word offset of each text.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_starts = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    start, end = text_starts[0], text_starts[-1]
    data = np.frombuffer(data_buffer, np.uint8)[start:end]

    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[whitespace_idx] = _IS_VISIBLE_BYTE[data[whitespace_idx + 1]]
    before_punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punct_idx + 1] = _IS_LETTER_BYTE[data[before_punct_idx]]
    is_boundary[text_starts - start] = True
    boundaries = np.flatnonzero(is_boundary) + start
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_starts)
