"""Utilities shared by both BPE tokenizers: config loading, pre-tokenization and vectorized merging."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tidebook.llm.arrays import to_list_array, offsets, ranges
from tidebook.llm.documents import iter_text_chunks

# Longer fragments are merged individually with a heap, since a dense pass per merge is quadratic in their length.
_MAX_DENSE_FRAGMENT_LENGTH = 96
_UNICODE_CLASSES = (r"\p{L}", r"\p{N}", r"\s")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def load_tokenizer_config(path: str) -> dict[str, Any]:
    """Load a tokenizer's JSON file and validate that it describes plain, deterministic BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added = config["added_tokens"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[name] for t in added)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{path} is not a plain BPE tokenizer: {', '.join(unsupported) or model['type']}"
        )
    return config


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible bytes to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


def build_pretokenizer(
    pattern: str, alphabet: Iterable[str]
) -> Callable[[str], list[str]]:
    """Compile a pre-tokenizer pattern for texts drawn from `alphabet` and return its `findall`.

    Regex engines disagree on which newer characters are letters or numbers, so each Unicode class is expanded to
    the characters that the tokenizers library matches. These classes must appear inside brackets in `pattern`.
    """
    characters = "".join(sorted({*alphabet, *map(chr, range(256))}))
    class_chars = {
        name: re.escape(
            normalizers.Replace(Regex(f"[^{name}]"), "").normalize_str(characters)
        )
        for name in _UNICODE_CLASSES
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, class_chars)), lambda m: class_chars[m[0]], pattern
        )
    ).findall


class SpecialTokens:
    """Strings that always encode as a single token. They are split out before any other text processing."""

    def __init__(self, added_tokens: Sequence[Mapping[str, Any]]) -> None:
        self.ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self._pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str]:
        """Split on special tokens, returning ordinary text at even indices and special tokens at odd indices."""
        return self._pattern.split(text)

    def encode(
        self,
        split_texts: Iterable[list[str]],
        pretokenize: Callable[[str], list[str]],
        encode_pieces: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of each split text. Each distinct piece in the batch is encoded only once."""
        per_text = []
        for parts in split_texts:
            per_part = (
                [[part]] if i % 2 else map(pretokenize, iter_text_chunks(part))
                for i, part in enumerate(parts)
            )
            per_text.append(
                pa.concat_arrays(
                    [
                        pa.array(pieces, pa.string())
                        for part in per_part
                        for pieces in part
                    ]
                )
            )
        dict_array = pa.concat_arrays(
            [pa.array(self.ids.keys(), pa.string()), *per_text]
        ).dictionary_encode()
        special_ids = to_list_array(
            pa.array(self.ids.values(), pa.int32()), [1] * len(self.ids)
        )
        id_lookup = pa.concat_arrays(
            [special_ids, encode_pieces(dict_array.dictionary[len(special_ids) :])]
        )
        ids_per_piece = id_lookup.take(dict_array.indices[len(special_ids) :])
        text_offsets = pc.take(
            ids_per_piece.offsets, offsets([len(pieces) for pieces in per_text])
        )
        return pa.ListArray.from_arrays(text_offsets, ids_per_piece.values)


class MergeTable:
    """Ranked BPE merge rules. Within a fragment, the lowest-rank merge is applied next, leftmost occurrence first."""

    def __init__(
        self, vocab: Mapping[str, int], merges: Iterable[Sequence[str] | str]
    ) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], dtype=np.int32
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge get -1, which sorts last once cast to unsigned."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each consecutive fragment. Return the concatenated token ids and the count per fragment."""
        ids = symbols.astype(np.int32)
        counts = lengths.copy()
        starts = offsets(lengths)[:-1]
        for fragment in np.flatnonzero(lengths > _MAX_DENSE_FRAGMENT_LENGTH):
            start = starts[fragment]
            merged = self._merge_long(symbols[start : start + lengths[fragment]])
            ids[start : start + len(merged)], counts[fragment] = merged, len(merged)

        # Batch equal-width fragments into a matrix, apply one merge each, and carry them over to the next width down.
        carryover: list[np.ndarray] = []
        for width in range(
            lengths[lengths <= _MAX_DENSE_FRAGMENT_LENGTH].max(initial=0), 0, -1
        ):
            fragments = np.flatnonzero(lengths == width)
            rows = ids[starts[fragments, None] + np.arange(width)]
            batch = [fragments, rows, self._ranks(rows[:, :-1], rows[:, 1:])]
            fragments, rows, ranks = (
                map(np.concatenate, zip(batch, carryover, strict=True))
                if carryover
                else batch
            )
            done = ranks.min(axis=1, initial=len(self._merged)) == len(self._merged)
            (
                ids[starts[fragments[done], None] + np.arange(width)],
                counts[fragments[done]],
            ) = (rows[done], width)
            carryover = (
                []
                if done.all()
                else [fragments[~done], *self._merge_once(rows[~done], ranks[~done])]
            )
        return ids[ranges(starts, counts)], counts

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices = np.arange(len(rows))
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[row_indices, merge_pos]]
        prefix_mask = np.arange(rows.shape[1] - 1) < merge_pos[:, None]
        rows = np.where(prefix_mask, rows[:, :-1], rows[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows[row_indices, merge_pos] = merged
        for pair_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < ranks.shape[1]))
            column = pair_pos[row]
            ranks[row, column] = self._ranks(rows[row, column], rows[row, column + 1])
        return rows, ranks

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        """Merge one fragment in O(n log n), using a linked list of symbols and a heap of mergeable pairs."""
        end, no_merge = len(fragment), len(self._merged)
        symbols: list[int | None] = fragment.tolist()
        ranks = [*self._ranks(fragment[:-1], fragment[1:]).tolist(), no_merge]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < no_merge)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self._merged[rank]), None
            ranks[pos] = ranks[right] = no_merge
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    key = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(key) if key in self._pairs else no_merge
                    )
                    if ranks[left] < no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]
