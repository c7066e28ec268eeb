"""Tokenise documents and split them into chunks of token ids."""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areapulse.llm.frames import text_or_empty
from areapulse.llm.tasks import iter_chunks, prepare_workers, concat_ranges

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_BATCH = 4096

# ASCII and Latin-1 letters, followed by optional clause-ending punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Probes how a tokenizer handles case, accents, punctuation and whitespace.
_PROBE_TEXT = "The  quick,\nBROWN\tfox. Größe; Élan? año!"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split the result into chunks of at most ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (packed little-endian uint32). ``tokenizer_path`` points to a
    JSON file for the tokenizers library and only needs to exist on the driver.

    Null or empty text yields one chunk containing only ``eos_id``. Duplicate rows are chunked
    independently, and a null ``doc_id`` is preserved. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            ids, token_counts = encoder.value.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                    "<u4", copy=False
                ),
                token_counts + 1,
            )
            chunk_counts = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": [
                        ids[start:end].tobytes()
                        for start, end in pairwise([0, *np.cumsum(lengths)])
                    ],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Encoder that reproduces a tokenizer's ids exactly, caching them per word if tokens never span words.

    Each worker keeps its own cache for one job and evicts entries once it exceeds ``most_words``.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 600_000):
        self._definition = tokenizer_json
        self._most_words = most_words
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._is_wordwise:
            ids = pa.array(map(self._encode_text, texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), pc.list_value_length(
                ids
            ).to_numpy().astype(np.int64)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[words.offsets.to_numpy()]
        ).astype(np.int64)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        if len(self._known) > self._most_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known.slice(0, self._most_words * 3 // 4)
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _WORDS_PER_BATCH].to_pylist()
            for start in range(0, len(uncached), _WORDS_PER_BATCH)
        )
        ids = pa.chunked_array(
            [
                pa.array(map(self._encode_word, batch), _TOKEN_IDS_TYPE)
                for batch in batches
            ],
            _TOKEN_IDS_TYPE,
        )
        new_entries = pa.table({"word": uncached, "ids": ids})
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        return self._known["ids"].take(cache_indices).combine_chunks()

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _agrees_on_probe(self, encode_word: Callable[[str], list[int]]) -> bool:
        return [
            token for word in _PROBE_TEXT.split() for token in encode_word(word)
        ] == self._encode_text(_PROBE_TEXT)

    @cached_property
    def _is_wordwise(self) -> bool:
        end_of_word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        return bool(end_of_word_suffix) and self._agrees_on_probe(self._encode_text)

    @cached_property
    def _encode_word(self) -> Callable[[str], list[int]]:
        """Word encoder with a lookup table for plain words, as normalising and pre-tokenising cost 3x as much as BPE merges."""
        tokenizer = self._tokenizer
        encode_punctuation = lru_cache(1024)(self._encode_text)
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return self._encode_text
        normalised = (
            tokenizer.normalizer.normalize_str(chr(code)) for code in range(256)
        )
        translation_table = [
            "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))
            for text in normalised
        ]
        apply_merges = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id
                    for token in apply_merges(match[1].translate(translation_table))
                ] + encode_punctuation(match[2])
            return self._encode_text(word)

        return encode_word if self._agrees_on_probe(encode_word) else self._encode_text
