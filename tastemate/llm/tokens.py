"""Tokenize text with a pretrained ``tokenizer.json``, in the same tasks that read the text."""

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from tastemate.llm import arrays
from tastemate.llm.documents import cache_per_worker, make_text_udf, text_or_empty
from tastemate.sources.files import read_text

# Token ids are packed as little-endian uint32, the format that training code memory-maps.
ID = np.dtype("<u4")

# The tokenizer definition is broadcast, so its size is capped. Published tokenizers are at most half this size.
MAX_DEFINITION_BYTES = 64 * 1024 * 1024

# Limits of the per-worker word cache: number of entries and word length in bytes.
_KNOWN_WORDS, _KNOWN_WORD_BYTES = 1_000_000, 40

_SLICE_BYTES = 4 * 1024 * 1024
_WORDS_AT_ONCE = 1000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizers`` JSON definition. An absolute path without a scheme is treated as local."""
    return read_text(spark, f"file://{path}" if path.startswith("/") else path)


def pack_token_id(token_id: int) -> bytes:
    return np.array(token_id, ID).tobytes()


def tokenize_texts(
    docs: DataFrame, tokenizer_json: str, eos_id: int, by_words: bool = False
) -> DataFrame:
    """Replace ``text`` with ``packed_ids``: its token ids without special tokens, followed by ``eos_id``.

    Set ``by_words`` for tokenizers that discard whitespace. Each worker then caches the encoding of each word, which
    is several times faster. Null or empty text produces only ``eos_id``.

    Texts are never truncated, duplicate rows are preserved, and empty input returns no rows. Other columns pass
    through unchanged, including nulls, but an existing ``packed_ids`` column is overwritten.
    """
    if len(tokenizer_json.encode()) > MAX_DEFINITION_BYTES:
        raise ValueError(
            f"A tokenizer's definition may take {MAX_DEFINITION_BYTES} bytes at most."
        )
    get_encoder = cache_per_worker(
        docs.sparkSession, WordEncoder if by_words else TextEncoder, tokenizer_json
    )
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "binary", _SLICE_BYTES
    )
    return docs.withColumn(
        "packed_ids", concat(encode_udf(text_or_empty()), lit(pack_token_id(eos_id)))
    ).drop("text")


class TextEncoder:
    """Executor-side tokenizer wrapper that encodes texts as packed token ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in arrays.decode_utf8(texts)
        )
        return pa.array(
            [np.array(encoding.ids, ID).tobytes() for encoding in encodings],
            pa.binary(),
        )


class WordEncoder(TextEncoder):
    """Encoder that splits on ASCII whitespace and caches the token ids of each word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        ids = list(map(self._known.get, words))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        for start in range(0, len(cache_misses), _WORDS_AT_ONCE):
            batch_indices = cache_misses[start : start + _WORDS_AT_ONCE]
            for index, token_ids in zip(
                batch_indices, self._learn(words[batch_indices])
            ):
                ids[index] = token_ids
        ids_per_word = pa.array(ids, pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(
            arrays.list_array(word_lists.value_lengths().to_numpy(), ids_per_word), b""
        )

    def _learn(self, words: np.ndarray) -> list[bytes]:
        """Encode and cache ``words``, returning the packed token ids of each.

        A full cache evicts its newer half, because frequent words tend to be seen early.
        """
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = ID.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        packed_ids = np.array(encoding.ids, ID).tobytes()
        ids = [
            packed_ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ]
        if len(self._known) >= _KNOWN_WORDS:
            self._known = dict(islice(self._known.items(), _KNOWN_WORDS // 2))
        self._known.update(
            (word, token_ids)
            for word, token_ids in zip(words, ids)
            if len(word) <= _KNOWN_WORD_BYTES
        )
        return ids
