"""Encode text with a pretrained tokenizer, caching token ids per distinct word."""

import codecs
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from wattahead.llm.batches import as_list, from_utf8_buffers, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
# Bytes of text to encode per batch. Larger batches have a lower proportion of distinct words.
ENCODED_BYTES = 3 << 20

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32

# UTF-8 lead bytes that cannot start whitespace. The four excluded bytes can start Unicode spaces.
_IS_WORD_START = np.arange(256) > ord(" ")
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# Each capture group is a single byte-level pre-token, so it can bypass the pre-tokenizer.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", "[.,;:!?#$%&*]+"
_PLAIN_WORD_PATTERN = re.compile(
    f"( ?{_LETTERS})({_MARKS})?(?:(\n)({_LETTERS})({_MARKS})?)?"
)
_TAG_PATTERN = re.compile(r"<\S+>")

# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 and above.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _REMAPPED_BYTES.index(b) if b in _REMAPPED_BYTES else b)
    for b in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the one in ``TOKENIZER_DIR``."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast({"definition": Path(path).read_text("utf-8")})


def encode(tokenizer_bc: Broadcast, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-text offsets, without adding special tokens."""
    # Python workers retain broadcast values across tasks, so the encoder's word cache is reused.
    if "encoder" not in tokenizer_bc.value:
        tokenizer_bc.value["encoder"] = CachedEncoder(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["encoder"].encode(texts.fill_null(""))


def append_end(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and adjust the offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class CachedEncoder(dict):
    """Tokenizer wrapper with a bounded cache that maps words to packed token ids.

    The output matches the underlying tokenizer. A byte-level tokenizer always starts a new token
    at a space that precedes a word, so texts can be split there. Other tokenizers receive whole
    texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, pre_tokenizer = self.tokenizer.model, self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.splits_at_spaces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(
                _TAG_PATTERN.fullmatch(t.content) and not (t.lstrip or t.rstrip)
                for t in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.splits_at_spaces:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[_IS_WORD_START[data[1:][spaces]]]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()
        encoded = pa.array(
            list(map(self.__getitem__, as_list(words.dictionary))), pa.large_binary()
        )
        ids, word_offsets = to_utf8_buffers(encoded.take(words.indices))
        return (
            ids.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def __missing__(self, word: str) -> bytes:
        plain_match = self.splits_at_spaces and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif plain_match.lastindex > 1:
            return b"".join([self[part] for part in plain_match.groups() if part])
        else:
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", _BYTE_TO_UNICODE
            )
            ids = [token.id for token in self.model.tokenize(byte_level_word)]
        packed = array("I", ids).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = packed
        return packed
