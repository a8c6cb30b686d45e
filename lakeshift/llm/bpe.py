"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Texts are split at byte boundaries that no token can span. The fragments are short and mostly duplicates, so each
task deduplicates them, encodes them as a vectorized batch and concatenates the results. No shuffle is required.
"""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm import arrays, bpe_cuts

_NO_MERGE = np.iinfo(np.uint64).max
_IDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a trained byte-level BPE tokenizer."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merged_ids: np.ndarray
    forced_pairs: np.ndarray
    added_tokens: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> Self:
        """Read a ``tokenizer.json``. Raises ``ValueError`` if it is not a plain byte-level BPE."""
        spec = json.loads(Path(path).read_bytes())
        _validate_tokenizer_spec(spec)
        alphabet = _byte_alphabet()
        vocab = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("A merge uses a token that a later merge makes")

        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        to_latin_1 = {ord(character): byte for byte, character in enumerate(alphabet)}
        added_by_id = {token_id: token for token, token_id in added_tokens.items()}
        base_by_id = {
            i: token.translate(to_latin_1).encode("latin-1")
            for token, i in vocab.items()
            if i not in added_by_id
        }
        tokens = base_by_id | added_by_id
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([vocab[character] for character in alphabet]),
            merge_pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int64
            ),
            forced_pairs=bpe_cuts.forced_pairs(base_by_id.values()),
            added_tokens=added_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, offsets = arrays.unpack_texts(texts)
        boundaries = np.flatnonzero(self.cuts(data, offsets))
        fragments = arrays.pack_texts(data, boundaries, pa.binary()).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        data, token_offsets = arrays.unpack_texts(self.tokens.take(ids[in_vocab]))
        offsets = token_offsets[
            arrays.lengths_to_offsets(
                arrays.segmented_sum(in_vocab, np.diff(id_lists.offsets))
            )
        ]
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of fragment boundaries. Each added token is a single fragment."""
        added_spans = bpe_cuts.find_added_token_spans(data, offsets, self.added_tokens)
        segment_bounds = np.zeros(len(data) + 1, bool)
        segment_bounds[offsets] = segment_bounds[np.array(added_spans, np.int64)] = True
        is_boundary = bpe_cuts.find_pretoken_boundaries(
            data, segment_bounds
        ) | bpe_cuts.find_forced_boundaries(data, self.forced_pairs)
        for start, stop in added_spans:
            is_boundary[start + 1 : stop] = False
        return is_boundary

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        added_indices = pc.index_in(
            fragments, pa.array(list(self.added_tokens), pa.binary())
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        return pc.coalesce(
            added_ids.take(added_indices), self._merge(*arrays.unpack_texts(fragments))
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply each fragment's lowest-rank merge per pass. Fragments with no merges left skip later passes."""
        symbols = self.byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        token_ids = np.full(len(data), -1, np.int32)
        while len(lengths):
            ends = np.cumsum(lengths)
            pairs = symbols << 32 | np.roll(symbols, -1)
            # Missing pairs get index -1, which equals _NO_MERGE when viewed as unsigned.
            ranks = self.merge_pairs.get_indexer(pairs).view(np.uint64)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            drop_mask = target_ranks == _NO_MERGE
            token_ids[positions[drop_mask]] = symbols[drop_mask]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & ~drop_mask)
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            drop_mask[merge_indices + 1] = True
            keep_mask = ~drop_mask
            lengths = np.add.reduceat(keep_mask, ends - lengths)[min_ranks != _NO_MERGE]
            symbols = symbols[keep_mask]
            positions = positions[keep_mask]
        starts = np.flatnonzero(token_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), token_ids[starts]
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids`` and the token count ``n_tokens``.

    No special tokens are inserted, but added tokens that appear in the text map to their IDs. Null or empty text
    has no tokens, and duplicate rows are preserved. A task needs about 60 bytes per byte of its longest text.
    """
    encoded_df = docs_df.withColumn(
        "token_ids", arrays.map_texts(vocabulary.encode, "array<int>", "text")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` column. A null list gives an empty string."""

    @F.arrow_udf("string")
    def decode_in_chunks(id_lists: pa.Array) -> pa.Array:
        row_ranges = arrays.iter_row_ranges(
            np.asarray(id_lists.offsets, np.int64), _IDS_PER_CHUNK
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[start:stop]) for start, stop in row_ranges]
        )

    return encoded_df.withColumn(
        "decoded", decode_in_chunks(F.coalesce("token_ids", F.array()))
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": spec.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in spec["added_tokens"])
            for option in token_options
        },
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"Not a plain byte-level BPE tokenizer; it has {', '.join(violations)}"
        )
