"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair on its own gives the same two tokens. Each prefix of a text
therefore has exactly one valid last token: the one compatible with the last token of the prefix
before it. A table of these last tokens gives the encoding of every prefix, supports appending, and
only needs recomputing near an edit.
"""

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import read_input

# Default vocabulary, and the pre-tokenization pattern. Each matched piece is encoded separately.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_MAX_CACHE_ENTRIES = 340_000
# Pieces are deduplicated within a block, so larger blocks save more encoding work.
_BLOCK_BYTES = 2**22
# Pieces longer than this are too rare to benefit from vectorisation.
_LONG_PIECE_THRESHOLD = 64
_DECODE_BATCH_SIZE = 256


class _BoundedCache(dict):
    """A memoisation cache that is cleared when full to bound memory usage."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        """Return the integer values for an array of keys, looking up each distinct key once."""
        encoded_keys = pa.array(keys).dictionary_encode()
        values = map(self.__getitem__, encoded_keys.dictionary.to_numpy().tolist())
        return np.fromiter(values, np.int64)[encoded_keys.indices.to_numpy()]


class Tokenizer:
    """A byte-level BPE tokenizer whose token ids are merge ranks. It has no special tokens.

    Attributes:
        advance: Transition table from ``state * 256 + byte`` to the next state. A state represents
            the longest suffix of the input so far that is a prefix of some token.
        ending: For each state, the longest token that is a suffix of its bytes.
        shorter: For each token, the longest token that is a proper suffix of it.
        fits: Maps ``prev_token * len(tokens) + token`` to whether the two can be adjacent.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("The split pattern must have no capturing groups")
        self.longest = max(map(len, ranks))
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = [
            token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)
        ]
        self._spellings = pa.array([None, *self.tokens, None], pa.binary())
        self.sizes = np.array([len(token or b"") for token in self.tokens])
        self._prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self.ending = np.array(
            [_lookup_longest_suffix(prefix, ranks) for prefix in self._prefixes]
        )
        self.shorter = np.array(
            [_lookup_longest_suffix((token or b"")[1:], ranks) for token in self.tokens]
        )
        self.advance = _BoundedCache(self._advance)
        self.fits = _BoundedCache(self._fits)
        self._merges = _BoundedCache(self._merges_of)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line. Executors do not need the file."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids. Null or empty text gives an empty array."""
        return make_text_udf(self._encode_block, "array<int>", _BLOCK_BYTES)(text)

    def encode_revisions(self, texts: Column | str) -> Column:
        """Encode an array of successive revisions of a text, re-encoding only what changed.

        Null arrays and null texts are treated as empty.
        """

        def encode(histories: pa.Array) -> pa.Array:
            encoded = []
            for history in histories.to_pylist():
                encoder = IncrementalEncoding(self)
                encoded.append([encoder.revise(text or "") for text in history or []])
            return pa.array(encoded, pa.list_(pa.list_(pa.int32())))

        return F.arrow_udf(encode, "array<array<int>>")(texts)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes; null if it is null or contains an unknown id."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield self._decode_block(batch.slice(start, _DECODE_BATCH_SIZE))

        return F.arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's token ``ids`` and the bytes ``decoded`` from them.

        Equivalent to ``encode`` then ``decode``, but uses one Python worker per task instead of two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_block(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_block(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            encode_and_decode, "ids array<int>, decoded binary", _BLOCK_BYTES
        )(text)

    def _decode_block(self, id_lists: pa.Array) -> pa.Array:
        # Copy the slice so that its offsets start at zero and it holds only its own values.
        id_lists = pa.concat_arrays([id_lists])
        ids = np.clip(id_lists.values.fill_null(-1).to_numpy(), -1, len(self.tokens))
        token_bytes = self._spellings.take(ids + 1)
        token_lists = pa.ListArray.from_arrays(
            id_lists.offsets, token_bytes, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        pretokenize = partial(self.pattern.findall, concurrent=False)
        pieces_per_text = [
            pa.array(pretokenize(text), pa.binary()) for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        offsets = encoded.offsets.take(np.cumsum([0, *map(len, pieces_per_text)]))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids by backtracking through the concatenated prefix tables."""
        lengths = pc.binary_length(pieces).to_numpy()
        ends = np.cumsum(lengths + 1) - 1
        data = np.frombuffer(
            b"\0".join([b"", *pieces.to_numpy(zero_copy_only=False)]), np.uint8
        )
        is_long = lengths > _LONG_PIECE_THRESHOLD
        last_tokens = self._last_tokens(
            data, (ends - lengths)[~is_long], ends[~is_long]
        )
        for piece, end in zip(pieces.filter(is_long).to_pylist(), ends[is_long]):
            last_tokens[end - len(piece) : end + 1] = PrefixTable(self, piece).last
        exact_match_ids = pc.index_in(pieces, self._spellings[1:-1])
        last_tokens[ends] = pc.coalesce(exact_match_ids, last_tokens[ends])

        is_token_end = np.zeros(len(last_tokens), bool)
        positions = ends
        while len(positions := positions[last_tokens[positions] != _NO_TOKEN]):
            is_token_end[positions] = True
            positions = positions - self.sizes[last_tokens[positions]]
        return pa.ListArray.from_arrays(
            np.append(0, is_token_end.cumsum()[ends]), last_tokens[is_token_end]
        )

    def _last_tokens(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised ``PrefixTable.append``, advancing all pieces one byte per iteration."""
        last_tokens = np.full(len(data), _NO_TOKEN, np.int32)
        state = np.zeros(len(positions), np.int64)
        while (is_active := positions < ends).any():
            positions = positions[is_active] + 1
            ends = ends[is_active]
            state = self.advance.of_all(state[is_active] * 256 + data[positions])
            pending, token = positions, self.ending[state]
            while len(pending):
                last_tokens[pending] = token
                prev_token = last_tokens[pending - self.sizes[token]].astype(np.int64)
                is_incompatible = (
                    self.fits.of_all(prev_token * len(self.tokens) + token) == 0
                )
                pending = pending[is_incompatible]
                token = self.shorter[token[is_incompatible]]
        return last_tokens

    def _advance(self, transition_key: int) -> int:
        state, byte = divmod(transition_key, 256)
        return _lookup_longest_suffix(
            self._prefixes[state] + bytes([byte]), self._states
        )

    def _fits(self, pair_key: int) -> bool:
        """Replay two tokens' merges in rank order and check that none crosses their boundary."""
        prev_token, token = divmod(pair_key, len(self.tokens))
        right_merges = self._merges[token]
        no_merge = len(self.tokens)
        is_reachable = right_merges[-1][1] == self.tokens[token]
        if prev_token == _NO_TOKEN or not is_reachable:
            return is_reachable
        left_merges = self._merges[prev_token]
        left_index = 0
        right_index = 0
        while True:
            (left_rank, _, left_part), (right_rank, right_part, _) = (
                left_merges[left_index],
                right_merges[right_index],
            )
            boundary_rank = self.ranks.get(left_part + right_part, no_merge)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == no_merge:
                return True
            left_index += left_rank <= right_rank
            right_index += left_rank > right_rank

    def _merges_of(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """Return ``(next rank, first part, last part)`` for each step of merging a token's bytes."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        steps = []
        no_merge = len(self.tokens)
        while True:
            ranks = [
                self.ranks.get(left + right, no_merge)
                for left, right in zip(parts, parts[1:])
            ]
            min_rank = min(ranks, default=no_merge)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == no_merge:
                return steps
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self.tokens[min_rank]]


def _lookup_longest_suffix(data: bytes, ids_by_bytes: dict[bytes, int]) -> int:
    """Return the id of the longest suffix found in ``ids_by_bytes``, or ``_NO_TOKEN`` if none is."""
    for start in range(len(data)):
        if data[start:] in ids_by_bytes:
            return ids_by_bytes[data[start:]]
    return _NO_TOKEN


class PrefixTable:
    """A table of the last token in the encoding of each byte prefix of a single piece."""

    def __init__(self, tokenizer: Tokenizer, data: bytes = b""):
        self._tokenizer = tokenizer
        self.data = b""
        self.last = [_NO_TOKEN]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes to the piece, leaving existing table entries unchanged."""
        tokenizer = self._tokenizer
        last_tokens = self.last
        advance = tokenizer.advance
        fits = tokenizer.fits
        vocab_size = len(tokenizer.tokens)
        longest_match = memoryview(tokenizer.ending)
        suffix_links = memoryview(tokenizer.shorter)
        state = 0
        for byte in self.data[-tokenizer.longest :]:
            state = advance[state * 256 + byte]
        for byte in data:
            state = advance[state * 256 + byte]
            token = longest_match[state]
            while not fits[
                last_tokens[-len(tokenizer.tokens[token])] * vocab_size + token
            ]:
                token = suffix_links[token]
            last_tokens.append(token)
        self.data += data

    def revise(self, data: bytes) -> None:
        """Replace the bytes, recomputing from the first change until the old entries match again."""
        old_data = self.data
        old_last_tokens = self.last
        max_token_len = self._tokenizer.longest
        prefix_len, suffix_len = _common_affix_lengths(old_data, data)
        self.data, self.last = data[:prefix_len], old_last_tokens[: prefix_len + 1]
        self.append(data[prefix_len : len(data) - suffix_len])
        while len(self.data) < len(data):
            self.append(data[len(self.data) : len(self.data) + max_token_len])
            old_end = len(old_last_tokens) - (len(data) - len(self.data))
            if (
                self.last[-max_token_len:]
                == old_last_tokens[max(old_end - max_token_len, 0) : old_end]
            ):
                self.data, self.last = data, self.last + old_last_tokens[old_end:]

    def ids(self) -> list[int]:
        """Return the token ids. A piece in the vocabulary is one token, even if no merges reach it."""
        ranks = self._tokenizer.ranks
        tokens = self._tokenizer.tokens
        if self.data in ranks:
            return [ranks[self.data]]
        reversed_ids, end = [], len(self.data)
        while end:
            reversed_ids.append(self.last[end])
            end -= len(tokens[self.last[end]])
        return reversed_ids[::-1]


class IncrementalEncoding:
    """Incrementally encodes revisions of a text by keeping a prefix table for each piece."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tables: list[PrefixTable] = []

    def revise(self, text: str) -> list[int]:
        """Replace the text and return its token ids, reusing pieces before and after the edit."""
        pieces = [piece.encode() for piece in self._tokenizer.pattern.findall(text)]
        prefix_len, suffix_len = _common_affix_lengths(
            [table.data for table in self._tables], pieces
        )
        stale_slice = slice(prefix_len, len(self._tables) - suffix_len)
        changed_pieces = pieces[prefix_len : len(pieces) - suffix_len]
        tables = self._tables[stale_slice][: len(changed_pieces)]
        tables += [PrefixTable(self._tokenizer) for _ in changed_pieces[len(tables) :]]
        for table, piece in zip(tables, changed_pieces):
            table.revise(piece)
        self._tables[stale_slice] = tables
        return [token for table in self._tables for token in table.ids()]


def _common_affix_lengths(old, new) -> tuple[int, int]:
    """Return the lengths of two sequences' common prefix and non-overlapping common suffix."""
    prefix_len = len(os.path.commonprefix([old, new]))
    return prefix_len, len(
        os.path.commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]])
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(os.path.join(vocab_dir, VOCABULARY_FILE))


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, treating null text as empty."""
    encoded_df = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its ids and of the decoded bytes."""
    round_trip_col = load_default_tokenizer(tokenizer_dir).round_trip("text")
    round_trip_df = read_input(spark, data_dir).select(
        "doc_id", round_trip_col.alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
