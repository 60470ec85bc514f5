"""Encode text as token ids on executors, using a Hugging Face `tokenizers` file."""

import functools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waybook.llm.batches import Words, to_object_array, slices_by_size, split_words

# Maps an array of texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

# Size limit of each worker's word cache. Words that do not fit are re-tokenized in every batch.
CACHE_BYTES = 48 << 20

# The library uses on the order of a hundred bytes per token, so keep each call's input small.
BYTES_PER_CALL = 4096

# Trailing punctuation is tokenized separately, so "word," and "word." share a cache entry.
_TRAILING_PUNCTUATION = "!#$%&)*,.:;?"

# Delimits words that are tokenized in one call. Any rare single-token word would work.
_SEPARATOR = "~"

_PROBE_TEXT = "It's  one\tword,\r\nthen 12 MORE: naïve ́e ΟΔΟΣ . . (the) café.!! end?"


def broadcast_tokenizer(
    spark: SparkSession, file: str | os.PathLike, by_word: bool
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer in `file` and return a factory that tasks call to get an encoder.

    `by_word` tokenizes each distinct word once instead of every occurrence, which is about ten
    times faster. It requires a tokenizer that drops whitespace and never merges across whitespace
    or past a word's last letter. A tokenizer that fails this check on a probe text is rejected.
    """
    tokenizer_json = Path(file).read_text(encoding="utf-8")
    if by_word:
        tokenizer = _load_tokenizer(tokenizer_json)
        probe = pa.array([_PROBE_TEXT])
        if _encode_by_word(tokenizer, [], probe) != _encode(tokenizer, probe):
            raise ValueError(
                f"{file} gives other ids for a text than for its words one by one"
            )
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer_json, "remembered": []}
    )

    def get_encoder() -> Encoder:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = _load_tokenizer(state["definition"])
        if by_word:
            return functools.partial(
                _encode_by_word, state["tokenizer"], state["remembered"]
            )
        return functools.partial(_encode, state["tokenizer"])

    return get_encoder


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_encode_text(tokenizer, text) for text in to_object_array(texts)],
        pa.list_(pa.uint32()),
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


def _encode_by_word(
    tokenizer: Tokenizer, remembered: list[pa.RecordBatch], texts: pa.Array
) -> pa.ListArray:
    words = split_words(texts)
    parts = _split_trailing_punctuation(words.vocabulary)
    return _concat_word_ids(
        words,
        _concat_word_ids(
            parts, _encode_cached(tokenizer, remembered, parts.vocabulary)
        ),
    )


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Split each word into a stem and the (possibly empty) punctuation after its last letter."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    stems = pc.if_else(
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words
    )
    _, offsets_buffer, data_buffer = words.buffers()
    part_offsets = np.repeat(
        np.frombuffer(offsets_buffer, np.int32, len(words) + 1), 2
    )[:-1]
    part_offsets[1::2] += pc.binary_length(stems).to_numpy()
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(part_offsets), data_buffer
    )
    encoded = parts.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.arange(0, len(part_offsets), 2),
    )


def _concat_word_ids(words: Words, vocabulary_ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids by concatenating the token ids of its words."""
    ids_per_word = vocabulary_ids.take(words.ids)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def _encode_cached(
    tokenizer: Tokenizer, remembered: list[pa.RecordBatch], words: pa.Array
) -> pa.ListArray:
    """Encode distinct words using the `remembered` cache, adding misses to it until it is full."""
    hit_ids, hit_indices = [], np.zeros(0, np.int64)
    if remembered:
        cache = pa.Table.from_batches(remembered)
        word_indices = pc.index_in(cache["word"], value_set=words)
        hit_ids = cache["ids"].filter(word_indices.is_valid()).chunks
        hit_indices = word_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_entries = {
        "word": words.take(miss_indices),
        "ids": _encode_batched(tokenizer, words.take(miss_indices)),
    }
    if len(miss_indices) and sum(batch.nbytes for batch in remembered) < CACHE_BYTES:
        remembered.append(pa.record_batch(new_entries))
    return pa.concat_arrays([*hit_ids, new_entries["ids"]]).take(
        np.argsort(np.append(hit_indices, miss_indices))
    )


def _encode_batched(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Like `_encode`, but join many words per call and split the ids on the separator token."""
    separator_ids = _encode_text(tokenizer, _SEPARATOR)
    encoded = [_encode(tokenizer, words[:0])]
    for batch_slice in slices_by_size(
        pc.binary_length(words).to_numpy() + 3, BYTES_PER_CALL
    ):
        batch = words[batch_slice]
        ids = _encode_text(
            tokenizer, f" {_SEPARATOR} ".join([*to_object_array(batch), ""])
        )
        separator_indices = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(separator_indices) == len(batch):
            offsets = np.append(
                0, separator_indices - np.arange(len(separator_indices))
            ).astype(np.int32)
            encoded.append(
                pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
            )
        else:
            encoded.append(_encode(tokenizer, batch))
    return pa.concat_arrays(encoded)
