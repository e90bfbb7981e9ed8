"""Encode text as token ids with a Hugging Face ``tokenizers`` tokenizer.

Most words in a corpus are repeats. If the tokenizer encodes words independently, texts are split
into words, each distinct word is encoded once per worker, and the ids are assembled with numpy.
The result is identical to encoding the whole text, at a fraction of the time and memory.
"""

import os
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    binary_array,
    lengths_to_offsets,
    ranges,
    lengths_to_starts,
    string_bytes,
)

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_CALL = 256
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITE_SPACE_STARTS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b"!,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Used to check that word-by-word encoding produces the same ids as whole-text encoding.
_PROBE_TEXT = "It's  a Test ,\n\n of 12 345 cafe\u0301 \u0301s 's \t end . 中文 (in the U.S.) Yes.\nNo?! "


def load_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class Encoder:
    """Encodes texts without adding special tokens and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        # Each task has one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder()
        self._separator = next(
            ((token.content, id_) for id_, token in added.items()), None
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[list(_WHITE_SPACE_STARTS)] = False
        self._starts_word[[token.content.encode()[0] for token in added.values()]] = (
            False
        )
        self._memory = _WordCache()
        wordwise_ids, _ = self._encode_by_words(pa.array([_PROBE_TEXT]))
        self._is_wordwise = np.array_equal(
            wordwise_ids, self._encode_each([_PROBE_TEXT])[0]
        )

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition, self._end_id)

    def on_workers(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that each Python worker reuses its word cache across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    @property
    def largest_id(self) -> int:
        """The largest id that ``encode`` can return."""
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._is_wordwise:
            ids, counts = self._encode_by_words(texts)
        else:
            ids, counts = self._encode_each(texts.to_pylist())
        return np.insert(ids, np.cumsum(counts), self._end_id), counts + 1

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = string_bytes(texts)
        is_boundary = self._word_boundaries(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(content, word_offsets).dictionary_encode()
        starts, lengths = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        word_indices = words.indices.to_numpy()
        starts = starts[word_indices]
        lengths = lengths[word_indices]
        ids = self._memory.ids[ranges(starts, lengths)]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _word_boundaries(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets at which to split words.

        Splits fall before a word's leading space, before its trailing punctuation, and after a
        line that ends in punctuation.
        """
        is_boundary = np.zeros(len(content) + 1, bool)
        idx = np.flatnonzero(content[1:-1] <= max(_PUNCTUATION)) + 1
        prev = content[idx - 1]
        curr = content[idx]
        starts_word = self._starts_word[content[idx + 1]]
        is_boundary[idx] = (curr == ord(" ")) & starts_word | _IS_PUNCTUATION[
            curr
        ] & _IS_LETTER[prev]
        is_boundary[
            idx[(curr == ord("\n")) & starts_word & _IS_PUNCTUATION[prev]] + 1
        ] = True
        return is_boundary

    def _look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's cache offset and token count, encoding and caching misses."""
        self._memory.shrink_to(_MAX_REMEMBERED_BYTES)
        keys = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64
        ).reshape(-1, 2)
        starts, lengths = self._memory.find(keys)
        misses = np.flatnonzero(starts < 0)
        if len(misses):
            batches = batched(map(bytes.decode, words[misses]), _WORDS_PER_CALL)
            ids, lengths[misses] = map(
                np.concatenate, zip(*map(self._encode_together, batches))
            )
            starts[misses] = self._memory.add(keys[misses], ids, lengths[misses])
        return starts, lengths

    def _encode_together(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but encode the words as one string delimited by a special token."""
        if self._separator:
            separator, separator_id = self._separator
            ids, _ = self._encode_each([separator.join(words) + separator])
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(words):
                return ids[ids != separator_id], np.diff(ends, prepend=-1) - 1
        return self._encode_each(list(words))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*ids), ID_TYPE), np.fromiter(map(len, ids), np.int64)


class _WordCache:
    """Token id cache keyed by 128-bit word hash, stored in arrays a quarter the size of a dict."""

    def __init__(self):
        self.ids = np.empty(0, ID_TYPE)
        # A sentinel with the maximum hash keeps every binary search result in bounds.
        self._high, self._low = np.full((2, 1), np.iinfo(np.uint64).max, np.uint64)
        self._start, self._length = np.array([[-1], [0]], np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in ``ids`` (-1 on a cache miss) and its token count."""
        sort_order = np.argsort(keys[:, 0])
        idx = np.empty(len(keys), np.int64)
        idx[sort_order] = np.searchsorted(self._high, keys[sort_order, 0])
        is_hit = (self._high[idx] == keys[:, 0]) & (self._low[idx] == keys[:, 1])
        return np.where(is_hit, self._start[idx], -1), self._length[idx]

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Cache new words and return their start offsets in ``self.ids``."""
        starts = len(self.ids) + lengths_to_starts(lengths)
        sort_order = np.argsort(keys[:, 0])
        idx = np.searchsorted(self._high, keys[sort_order, 0])
        self._high = np.insert(self._high, idx, keys[sort_order, 0])
        self._low = np.insert(self._low, idx, keys[sort_order, 1])
        self._start = np.insert(self._start, idx, starts[sort_order])
        self._length = np.insert(self._length, idx, lengths[sort_order])
        self.ids = np.concatenate([self.ids, ids])
        return starts

    def shrink_to(self, max_bytes: int) -> None:
        """Evict the newest entries if the cache exceeds ``max_bytes``.

        Common words are cached early, so the newest entries tend to be the rarest.
        """
        entries = self._high, self._low, self._start, self._length
        if sum(array.nbytes for array in (*entries, self.ids)) > max_bytes:
            self.ids = self.ids[: len(self.ids) * 3 // 4]
            keep_mask = self._start + self._length < len(self.ids)
            self._high, self._low, self._start, self._length = (
                array[keep_mask] for array in entries
            )


class _PickleByValue:
    """Unpickles as the wrapped object, whose class a plain broadcast would pickle by reference."""

    def __init__(self, wrapped: object):
        self._wrapped = wrapped

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._wrapped),)
