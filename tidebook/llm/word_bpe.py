"""A lowercasing BPE tokenizer with end-of-word suffixes that produces the same ids as the tokenizers library."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tidebook.llm.arrays import flatten_bytes, to_list_array, offsets
from tidebook.llm.merges import (
    MergeTable,
    SpecialTokens,
    bytes_to_unicode,
    build_pretokenizer,
    load_tokenizer_config,
)

# Normalization and pre-tokenization for this tokenizer family. Whitespace acts only as a delimiter.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordTokenizer:
    """A BPE tokenizer that is loaded once from JSON and serialized to executors in the task closure."""

    def __init__(self, path: str) -> None:
        config = load_tokenizer_config(path)
        model = config["model"]
        pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        has_expected_normalizers = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _NORMALIZERS
        if not (
            has_expected_normalizers
            and pretokenizers[0].get("pattern") == {"Regex": _PRETOKENIZER_PATTERN}
            and model["end_of_word_suffix"]
        ):
            raise ValueError(f"{path} is not a lower-casing tokenizer with word ends")
        vocabulary = model["vocab"]
        byte_to_char = bytes_to_unicode()
        self._merges = MergeTable(vocabulary, model["merges"])
        self._specials = SpecialTokens(config["added_tokens"])
        self._inner_ids = np.array(
            [vocabulary[character] for character in byte_to_char], dtype=np.int32
        )
        self._final_ids = np.array(
            [
                vocabulary[character + model["end_of_word_suffix"]]
                for character in byte_to_char
            ]
        )
        self._normalizer = normalizers.Sequence(
            [
                normalizers.NFC(),
                normalizers.Replace(Regex(r"\s+"), " "),
                normalizers.Lowercase(),
            ]
        )
        self.size = max([*vocabulary.values(), *self._specials.ids.values()]) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        split_texts = [self._specials.split(text) for text in texts.to_pylist()]
        alphabet = set().union(
            *(part for parts in split_texts for part in parts if not part.isascii())
        )
        fallback_chars = {
            character
            for character in alphabet
            if not self._python_lowers_alike(character)
        }
        normalized_alphabet = set("".join(map(str.lower, alphabet)))

        def normalize(text: str) -> str:
            if unicodedata.is_normalized("NFC", text) and (
                not fallback_chars or fallback_chars.isdisjoint(text)
            ):
                return text.lower()
            normalized = self._normalizer.normalize_str(text)
            normalized_alphabet.update(normalized)
            return normalized

        for parts in split_texts:
            parts[::2] = map(normalize, parts[::2])
        return self._specials.encode(
            split_texts,
            build_pretokenizer(_PRETOKENIZER_PATTERN, normalized_alphabet),
            self._encode_pieces,
        )

    def _python_lowers_alike(self, character: str) -> bool:
        """Return whether `str.lower` can replace the library's normalizer for this character.

        Python lowercases capital sigma based on its position in the word, and its Unicode database may lack the
        newest characters.
        """
        if (
            character == "\N{GREEK CAPITAL LETTER SIGMA}"
            or unicodedata.category(character) == "Cn"
        ):
            return False
        return self._normalizer.normalize_str(character) in (character.lower(), " ")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, lengths = flatten_bytes(pieces)
        symbols = self._inner_ids[data]
        last_byte_indices = offsets(lengths)[1:] - 1
        symbols[last_byte_indices] = self._final_ids[data[last_byte_indices]]
        return to_list_array(*self._merges.merge(symbols, lengths))
