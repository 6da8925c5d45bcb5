"""Tokenization of documents into bounded-length pieces of token ids."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rxveil.functions.text import or_empty
from rxveil.llm.arrow_rows import to_record_batch, slice_batches
from rxveil.llm.corpus import SPACES, identified

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)
# Size limit for each Python worker's cache of words and token ids.
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 100
TEXTS_AT_ONCE = 1500
# Only Latin-1 letters: normalising 'İ' leaves an accent that merges with trailing punctuation.
PUNCTUATED_WORD = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([[:punct:]]+)$"


class Encoder:
    """Tokenizer wrapper that caches token ids per word, since most words in a corpus are repeats."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends_word = _build_word_end_mask(self.tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self.ends_word is None:
            return self._one_by_one(texts.to_pylist()).to_pylist()

        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(words, PUNCTUATED_WORD, r"\1 \2")
            return _encode_by_word(separated, self._look_up)

        return _encode_by_word(
            texts.cast(pa.string()), split_punctuation_and_encode
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self.words, self.ids = (
                cached[: len(cached) // 2] for cached in (self.words, self.ids)
            )
        cache_indices = np.array(pc.index_in(words, self.words).fill_null(-1))
        is_miss = cache_indices < 0
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        for mask, tokenize in (
            (is_alpha, self._in_lots),
            (~is_alpha, self._one_by_one),
        ):
            new_words = words.filter(is_miss & mask)
            cache_indices[is_miss & mask] = len(self.words) + np.arange(len(new_words))
            ids = tokenize(new_words.to_numpy(False).tolist())
            self.words, self.ids = map(
                pa.concat_arrays, ([self.words, new_words], [self.ids, ids])
            )
        return self.ids.take(cache_indices)

    def _in_lots(self, words: list[str]) -> pa.Array:
        """Tokenize alphabetic words in batches, which is much faster than one call per word."""
        results = [pa.array([], pa.binary())]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            ids = self._tokenize(" ".join(batch))
            offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
            ids_by_word = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            results.append(
                ids_by_word
                if len(ids_by_word) == len(batch)
                else self._one_by_one(batch)
            )
        return pa.concat_arrays(results)

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array([self._tokenize(text).tobytes() for text in texts], pa.binary())

    def _tokenize(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_length`` tokens.

    The result has one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the
    packed ``ids``. ``end_id`` is appended to every document, so null or empty text yields only that
    token. Rows with a null id are dropped, duplicate rows are each tokenized, other columns are
    ignored, and empty input gives an empty result. The tokenizer file is read only on the driver.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one id")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, so a cache stored in one persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    packed_end_id = end_id.to_bytes(ID_BYTES, "little")
    max_piece_bytes = max_length * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in slice_batches(batches, TEXTS_AT_ONCE):
            pieces = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = encoded + packed_end_id
                for start in range(0, len(ids), max_piece_bytes):
                    piece = ids[start : start + max_piece_bytes]
                    token_counts = (
                        size // ID_BYTES for size in (start, len(piece), len(ids))
                    )
                    pieces.append((doc_id, *token_counts, piece))
            yield to_record_batch(pieces, PIECE_SCHEMA)
        # The worker outlives the task, and Arrow would otherwise retain its unused memory.
        pa.default_memory_pool().release_unused()

    texts = identified(docs, text=F.make_valid_utf8(or_empty("text")))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(PIECE_SCHEMA))


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once with ``encode_fn``, then concatenate the token ids per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids_by_text = pa.ListArray.from_arrays(
        word_lists.offsets, encode_fn(words.dictionary).take(words.indices)
    )
    return pc.binary_join(ids_by_text, b"")


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the token ids that end a word, or None if word-by-word encoding is unsafe.

    It is safe if the tokenizer splits on whitespace, drops it, and splits off trailing punctuation.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_unsafe_token = any(
        token[0].isalpha() or token.split() != [token] for token in added_tokens
    )
    if not suffix or tokenizer.pre_tokenizer is None or has_unsafe_token:
        return None
    probe = "".join(f"a{mark}{SPACES}" for mark in punctuation)
    if tokenizer.normalizer is not None:
        probe = tokenizer.normalizer.normalize_str(probe)
    parts = [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
    if parts != [part for mark in punctuation for part in ("a", mark)]:
        return None
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return mask
