"""Encode texts as token ids inside Spark tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Token ids are stored as byte strings of little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Word cache size limit: enough for about two million words and their token ids.
_REMEMBERED_BYTES = 72 << 20
_WORD_BATCH_SIZE = 512


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    With ``by_words``, each distinct word is encoded once and cached, which is several times
    faster. The ids are identical for any tokenizer that splits on whitespace and discards it.
    """

    def __init__(self, tokenizer_json: str, by_words: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        sample_text = b"one  two\nthree, 4\t"
        if by_words and self.encode([sample_text]) != self._encode([sample_text]):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot encode by words"
            )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text. Invalid bytes are decoded as U+FFFD."""
        if not self._by_words:
            return self._encode(texts)
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full.

        Entries are never evicted, because frequent words tend to be seen early.
        """
        word_indices = pc.index_in(self._known["word"], words)
        cached_indices = word_indices.drop_null().to_numpy()
        new_indices = np.flatnonzero(
            np.bincount(cached_indices, minlength=len(words)) == 0
        )
        new_words = words.take(new_indices)
        encoded_batches = map(
            self._encode, batched(new_words.to_pylist(), _WORD_BATCH_SIZE)
        )
        new_ids = pa.array(
            [ids for batch in encoded_batches for ids in batch], pa.binary()
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words) and self._known.nbytes < _REMEMBERED_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.append(cached_indices, new_indices)))

    def _encode(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


class BroadcastEncoder:
    """Reads a tokenizer file once and broadcasts it, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, by_words: bool):
        settings = Path(tokenizer_file).read_text(encoding="utf-8"), by_words
        # Fail fast on the driver if the tokenizer is incompatible with the settings.
        Encoder(*settings)
        self._shared: Broadcast = spark.sparkContext.broadcast({"settings": settings})

    def in_task(self) -> Encoder:
        """Return this worker's encoder, creating it on first use.

        It is stored in the broadcast value, so its word cache persists across tasks.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["encoder"] = Encoder(*worker_state["settings"])
        return worker_state["encoder"]
