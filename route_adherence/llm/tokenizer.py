"""Run a pretrained tokenizer inside Spark tasks, caching the encodings of repeated words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from route_adherence.llm.batches import gather, lengths_to_splits, to_lists

# A worker clears its word cache once it exceeds this size.
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 4096

# The split pattern of word-level BPE models. Its matches never contain whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPLIT_CHARS = " \n,."


class EncodedBatch(NamedTuple):
    """Tokens for a batch of texts. Those of text ``i`` lie between ``splits[i]`` and ``splits[i + 1]``.

    ``spans`` holds each token's start and end offsets within its text, in code points, if the codec tracks them.
    """

    ids: np.ndarray
    splits: np.ndarray
    spans: np.ndarray | None


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so executors need no file access. Its size is bounded by the vocabulary."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    config |= {"truncation": None, "padding": None, "post_processor": None}
    return spark.sparkContext.broadcast(
        {"json": json.dumps(config), "by_word": _can_pretokenize(config)}
    )


class Codec:
    """Encodes and decodes as the ``tokenizers`` library does, without added special tokens, truncation or padding."""

    def __init__(self, definition: dict, spans: bool) -> None:
        self._json = definition["json"]
        self._by_word = definition["by_word"]
        self._with_spans = spans
        self._forget()

    @classmethod
    def of(cls, definition: Broadcast, *, spans: bool = False) -> Codec:
        """Return the worker's codec, stored on its copy of the broadcast so later tasks reuse the word cache."""
        worker_state = definition.value
        if worker_state.get("spans") != spans:
            worker_state.update(spans=spans, codec=cls(worker_state, spans))
        return worker_state["codec"]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts, which must not contain nulls."""
        words = texts.cast(pa.string())
        word_splits = np.arange(len(texts) + 1)
        if self._by_word:
            words, word_splits = _pretokenize(words)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._numbers(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        token_indices, token_splits = gather(self._splits, cache_indices)
        encoded = EncodedBatch(
            self._ids[token_indices], token_splits[word_splits], None
        )
        if not self._with_spans:
            return encoded
        char_offsets = lengths_to_splits(pc.utf8_length(words).to_numpy())
        word_starts = char_offsets[:-1] - np.repeat(
            char_offsets[word_splits[:-1]], np.diff(word_splits)
        )
        shifts = np.repeat(word_starts.astype(np.int32), np.diff(token_splits))
        return encoded._replace(
            spans=self._spans.take(token_indices, axis=0) + shifts[:, None]
        )

    def encode_once(self, text: str) -> EncodedBatch:
        """Encode a single text with spans, skipping the overhead of the word cache."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return EncodedBatch(
            np.array(encoding.ids, np.int32),
            lengths_to_splits([len(encoding)]),
            _get_token_spans(encoding),
        )

    def decode(self, ids: np.ndarray, splits: np.ndarray) -> pa.Array:
        """Decode each list of ids to text. Special tokens are kept, and out-of-vocabulary ids are skipped."""
        valid = (ids >= 0) & (ids < len(self._vocabulary))
        if not valid.all():
            ids, splits = ids[valid], lengths_to_splits(valid)[splits]
        if self._tokenizer.decoder is None and not self._vocabulary.null_count:
            return pc.binary_join(to_lists(self._vocabulary.take(ids), splits), " ")
        sequences = [
            ids[start:stop].tolist() for start, stop in zip(splits, splits[1:])
        ]
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _vocabulary(self) -> pa.Array:
        size = max(self._tokenizer.get_vocab().values()) + 1
        return pa.array(map(self._tokenizer.id_to_token, range(size)), pa.string())

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._spans, self._splits = (
            np.empty(0, np.int32),
            np.empty((0, 2), np.int32),
            lengths_to_splits([]),
        )

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if (
            sum(
                part.nbytes
                for part in (self._known, self._ids, self._spans, self._splits)
            )
            > CACHE_BYTES
        ):
            self._forget()
        matches = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        spans = [self._spans]
        ends = [self._splits]
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            ends.append(ends[-1][-1] + np.cumsum(lengths))
            if self._with_spans:
                spans.append(_get_token_spans(encoding))
        self._known = pa.concat_arrays([self._known, words])
        self._ids, self._spans, self._splits = map(np.concatenate, (ids, spans, ends))


def _get_token_spans(encoding: Encoding) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.offsets), np.int32, 2 * len(encoding)
    ).reshape(-1, 2)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where all supported patterns also split. Return the pieces and each text's first piece index.

    Only ASCII is considered. Boundaries fall before a space or line break that follows a visible character or
    precedes a letter, between a line break and a letter, and between a letter and a comma or period.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    visible = (data > 0x20) & (data < 0x7F)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    space, line_break, comma, period = (data == ord(char) for char in _SPLIT_CHARS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (space | line_break)[1:-1] & (visible[:-2] | letter[2:])
    is_boundary[1:-1] |= (line_break[:-1] & letter[1:]) | (
        letter[:-1] & (comma | period)[1:]
    )
    # Do not split before a text's last byte, where the lookahead reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


def _can_pretokenize(config: dict) -> bool:
    """Check whether splitting into words is guaranteed to preserve the tokens. If not, texts are encoded whole."""
    normalizers = _get_pipeline_steps(config["normalizer"])
    splitters = _get_pipeline_steps(config["pre_tokenizer"])
    char_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        if (
            is_context_sensitive
            or token["content"][0].isalpha()
            or set(_SPLIT_CHARS) & set(token["content"])
        ):
            return False
    if (
        not splitters
        or splitters[-1]["type"] != "ByteLevel"
        or splitters[-1]["add_prefix_space"]
    ):
        return False
    if splitters[:-1] == [word_split]:
        return all(
            step in [*char_normalizers, collapse_whitespace] for step in normalizers
        )
    return (
        len(splitters) == 1
        and splitters[0].get("use_regex", True)
        and all(s in char_normalizers for s in normalizers)
    )


def _get_pipeline_steps(part: dict | None) -> list[dict]:
    if part is None:
        return []
    return part.get("normalizers", part.get("pretokenizers", [part]))
