"""Batch encoding and decoding with a byte-level BPE vocabulary inside a Spark task."""

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from volute.llm.batches import (
    byte_lengths,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
    split_by_size,
    flatten_bytes,
)

_CACHE_BYTES = 6 << 20
_BYTES_PER_CALL = 32 << 10
# Non-ASCII whitespace characters, with their UTF-8 bytes packed into big-endian integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode(), "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Vocabulary:
    """A ``tokenizers`` file, read once and broadcast; its size does not depend on the corpus.

    Raises ``ValueError`` unless the file defines a lossless byte-level BPE with the standard pre-tokenizer regex.
    """

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(config_json)):
            raise ValueError(
                f"{path} is not a byte-level BPE that keeps its text unchanged"
            )
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = spark.sparkContext.broadcast((tokenizer, _spellings(tokenizer)))

    def codec(self) -> "Codec":
        """Create a codec for use within a single task."""
        return Codec(*self._shared.value)


class Codec:
    """BPE encoder and decoder. Splits texts into segments that no token can span and caches their encodings."""

    def __init__(self, tokenizer: Tokenizer, bytes_by_id: pa.Array):
        self._tokenizer = tokenizer
        self._spellings = bytes_by_id
        self._token_bytes = byte_lengths(bytes_by_id)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode_one(self, text: str) -> np.ndarray:
        return self._ids([text])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        bounds = find_segment_bounds(data, offsets)
        cache_indices = self._learn(to_binary_array(data, bounds))
        ids = self._known_ids.take(cache_indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def count(self, segments: pa.Array) -> np.ndarray:
        """Count the tokens in each segment."""
        cache_indices = self._learn(segments)
        return pc.list_value_length(self._known_ids).take(cache_indices).to_numpy()

    def spell(self, ids: np.ndarray) -> bytes:
        return flatten_bytes(self._spellings.take(ids))[0].tobytes()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        data, byte_offsets = flatten_bytes(self._spellings.take(ids[in_vocab]))
        texts = to_binary_array(data, byte_offsets[sizes_to_offsets(in_vocab)[offsets]])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def starts_character(self, token_id: int) -> bool:
        return self._spellings[token_id].as_py()[0] & 0xC0 != 0x80

    def _ids(self, segments: Sequence[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _learn(self, segments: pa.Array) -> pa.Array:
        """Encode and cache any uncached segments, and return the cache index of every segment."""
        while self._known.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent segments tend to be seen first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached = encoded.dictionary[n_cached:].cast(pa.string())
        sizes = byte_lengths(uncached)
        id_lists = [self._known_ids]
        for chunk in split_by_size(sizes, _BYTES_PER_CALL):
            ids = self._ids(uncached[chunk].to_pylist())
            id_lists.append(
                to_list_array(
                    ids,
                    np.searchsorted(
                        sizes_to_offsets(self._token_bytes[ids]),
                        sizes_to_offsets(sizes[chunk]),
                    ),
                )
            )
        self._known, self._known_ids = encoded.dictionary, pa.concat_arrays(id_lists)
        return encoded.indices[n_cached:]


def find_segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or line feed that follows non-whitespace.

    The pre-tokenizer regex always starts a new pre-token at these positions, regardless of context.
    """
    candidates = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = True
    after_multibyte = candidates[data[candidates - 1] >= 0x80]
    last_two = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    last_three = data[after_multibyte - 3].astype(np.int32) << 16 | last_two
    is_boundary[
        after_multibyte[
            np.isin(last_two, _MULTIBYTE_SPACES)
            | np.isin(last_three, _MULTIBYTE_SPACES)
        ]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    has_context_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or has_context_sensitive_tokens
        )
        and not (
            model.get("dropout")
            or model.get("end_of_word_suffix")
            or model.get("ignore_merges")
        )
    )


def _spellings(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes.

    The tokenizer file stores printable bytes as is and maps the others to consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    base_vocab = tokenizer.get_vocab(with_added_tokens=False)
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in base_vocab.items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )
