"""Byte-level BPE encoding and decoding that produces the same token ids as the tokenizers library.

A merge can never join two bytes that are not adjacent in any vocabulary token. Every such pair is therefore a
guaranteed token boundary, so the short fragments between boundaries are encoded independently and concatenated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import flatten_bytes, flatten_lists, to_list_array, offsets
from tidebook.llm.documents import sanitized_text
from tidebook.llm.frames import make_arrow_udf, configure_arrow_batch_size
from tidebook.llm.merges import (
    MergeTable,
    SpecialTokens,
    bytes_to_unicode,
    build_pretokenizer,
    load_tokenizer_config,
)

# Byte-level pre-tokenization, applied before merging: contractions, words, numbers, punctuation and whitespace.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class ByteTokenizer:
    """A byte-level BPE tokenizer, loaded once from its JSON file and shipped to executors in the task closure."""

    def __init__(self, path: str) -> None:
        config = load_tokenizer_config(path)
        if (
            config["normalizer"]
            or not _BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocab = config["model"]["vocab"]
        byte_chars = bytes_to_unicode()
        self._merges = MergeTable(vocab, config["model"]["merges"])
        self._specials = SpecialTokens(config["added_tokens"])
        self._byte_ids = np.array([vocab[char] for char in byte_chars], dtype=np.int32)

        to_latin1 = {ord(char): byte for byte, char in enumerate(byte_chars)}
        special = {
            token_id: text.encode() for text, token_id in self._specials.ids.items()
        }
        tokens = {
            i: text.translate(to_latin1).encode("latin-1")
            for text, i in vocab.items()
            if i not in special
        }
        self._joinable = np.zeros((256, 256), dtype=bool)
        for pair in {
            token[i : i + 2] for token in tokens.values() for i in range(len(token) - 1)
        }:
            self._joinable[pair[0], pair[1]] = True
        tokens |= special
        # Append an empty sentinel entry that all unknown ids map to.
        self._token_bytes = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary()
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that must start a token because no token has them after the preceding byte."""
        is_boundary = np.ones(len(data), dtype=bool)
        is_boundary[1:] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        strings = texts.to_pylist()
        pretokenize = build_pretokenizer(
            _PRETOKENIZER_PATTERN,
            set().union(*(text for text in strings if not text.isascii())),
        )
        return self._specials.encode(
            map(self._specials.split, strings), pretokenize, self._encode_pieces
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, lengths = flatten_bytes(pieces)
        piece_offsets = offsets(lengths)
        is_boundary = np.append(self.forced_cuts(data), True)
        is_boundary[piece_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        ids, counts = self._merges.merge(
            self._byte_ids[data], np.diff(fragment_offsets)
        )
        return to_list_array(
            ids,
            np.diff(offsets(counts)[np.searchsorted(fragment_offsets, piece_offsets)]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, counts = flatten_lists(id_lists)
        unknown_id = len(self._token_bytes) - 1
        token_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, lengths = flatten_bytes(self._token_bytes.take(token_ids))
        text_offsets = offsets(lengths)[offsets(counts)]
        texts = (
            data[start:end].tobytes()
            for start, end in zip(text_offsets[:-1], text_offsets[1:], strict=True)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_documents(documents: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Add an `ids` column (array<int>) that encodes the full text, without truncation, padding or added tokens.

    Special token strings in the text are mapped to their ids. Null or empty text yields an empty list. Rows are
    encoded independently with no shuffle, so null ids and duplicate rows need no special handling. Other columns
    pass through, and empty input yields empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every downstream use of the ids.
    encode_udf = make_arrow_udf(tokenizer.encode, "array<int>").asNondeterministic()
    return documents.withColumn("ids", encode_udf(sanitized_text()))


def decode_documents(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", make_arrow_udf(tokenizer.decode, "string")(F.col("ids"))
    )


def ids_to_bytes(ids: Column | str) -> Column:
    """Pack a list of token ids as little-endian uint32, the format that training code memory-maps."""

    def pack_ids(id_lists: pa.Array) -> pa.Array:
        values, counts = flatten_lists(id_lists)
        buffers = [
            None,
            pa.py_buffer(4 * offsets(counts)),
            pa.py_buffer(values.astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
            pa.binary()
        )

    return make_arrow_udf(pack_ids, "binary")(ids)
