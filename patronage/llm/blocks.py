"""Corpus storage as blocks of hashed words, with aggregation by hashed key across blocks.

Shuffling one row per token costs several times the size of the text. Instead, each block of documents pre-aggregates
its keys and sends one packed array to each *shard*, a range partition of the hash space. A key then costs about six
bytes, and even a hot key is sent to its shard only once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from patronage.llm.texts import slices, lengths_to_offsets, sanitize_text
from patronage.sources.workspace import ScratchSpace

BLOCK_BYTES = 6_000_000
WORDS_PER_SHARD = 1_000_000

# A packet holds one block's ``keys`` and ``values`` for one shard. ``topic`` namespaces independent sets of keys.
PACKETS = "shard int, block bigint, topic int, keys binary, values binary"
_PACKET_COLUMNS = {
    "shard": pa.int32(),
    "block": pa.int64(),
    "topic": pa.int32(),
    "keys": pa.binary(),
    "values": pa.binary(),
}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges of the hash space."""
    return ((hashes >> 33).astype(np.int64) * num_buckets) >> 31


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of unsigned 64-bit hashes, and each input hash's index into them.

    ``sort`` is much faster than ``argsort``, so each hash's original index is packed into its low bits. This can only
    misorder hashes that differ solely in those bits, which a second sort corrects.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes.compress(is_first), inverse


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a 1-D or 2-D array of doubles or non-negative integers."""
    values = np.atleast_2d(values)
    dtype = (
        values.dtype
        if values.dtype.kind == "f"
        else np.min_scalar_type(int(values.max(initial=0)))
    )
    byte_planes = np.ascontiguousarray(values, dtype).reshape(-1, 1).view(np.uint8).T
    return (
        dtype.char.encode()
        + bytes([len(values)])
        + zstandard.compress(byte_planes.ravel(), 1)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a 2-D array. Integers use the smallest dtype that fits them."""
    dtype = np.dtype(chr(packed[0]))
    byte_planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(dtype).reshape(packed[1], -1)


@dataclass(frozen=True)
class Block:
    """A task-local view of a block of documents, with the shard responses (``answers``) for its keys."""

    record: pa.Table
    answers: pa.Table | None
    shards: int

    @cached_property
    def number(self) -> int:
        """The block id."""
        return self.record["block"][0].as_py()

    @cached_property
    def rows(self) -> pa.Table:
        """The documents' passthrough columns."""
        return pa.Table.from_struct_array(pc.list_flatten(self.record["rows"]))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each document."""
        return unpack(self.record["lengths"][0].as_py())[0].astype(np.int64)

    def words(self) -> np.ndarray:
        """Return the 64-bit hashes of all words, concatenated in document order."""
        vocabulary = np.cumsum(
            unpack(self.record["vocabulary"][0].as_py())[0], dtype=np.uint64
        )
        return vocabulary.take(unpack(self.record["words"][0].as_py())[0])

    def packets(
        self, topic: int, keys: np.ndarray, values: np.ndarray | None = None
    ) -> pa.Table:
        """Partition sorted, distinct ``keys`` and their columns of ``values`` into one packet per target shard."""
        shard_ids = hash_to_bucket(keys, self.shards)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        shard_slices = list(map(slice, starts, [*starts[1:], None]))
        return _build_packets(
            shard_ids[starts],
            [self.number] * len(shard_slices),
            [topic] * len(shard_slices),
            [_delta_encode_keys(keys[shard_slice]) for shard_slice in shard_slices],
            [
                None if values is None else pack(values[..., shard_slice])
                for shard_slice in shard_slices
            ],
        )

    def answer(self, topic: int) -> np.ndarray:
        """Return the response values for a topic, in key order."""
        packets = self.answers.filter(pc.equal(self.answers["topic"], topic)).sort_by(
            "shard"
        )
        return np.hstack([unpack(values) for values in packets["values"].to_pylist()])


@dataclass(frozen=True)
class Corpus:
    """A staged table of blocks and the number of shards its keys are partitioned into."""

    blocks: DataFrame
    shards: int

    @property
    def row_type(self) -> StructType:
        """The schema of ``Block.rows``."""
        return self.blocks.schema["rows"].dataType.elementType

    def map(
        self,
        func: Callable[[Block], pa.Table],
        schema: StructType | str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, optionally cogrouped with ``responses``, any table with a ``block`` column."""
        num_shards = self.shards
        if responses is None:
            return self.blocks.groupBy("block").applyInArrow(
                lambda record: func(Block(record, None, num_shards)), schema
            )
        cogrouped = self.blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda record, response: func(Block(record, response, num_shards)), schema
        )


def build_corpus(
    docs: DataFrame, carried: Sequence[Column | str], scratch: ScratchSpace
) -> Corpus:
    """Hash each text's ASCII-lowercased words and stage them in blocks, passing through the ``carried`` columns."""
    rows = docs.select(F.struct(*carried).alias("rows"), sanitize_text().alias("text"))
    schema = StructType.fromDDL(
        "block bigint, size bigint, lengths binary, vocabulary binary, words binary"
    )
    schema.add("rows", ArrayType(rows.schema["rows"].dataType))
    blocks = scratch.stage_by(rows.mapInArrow(_hash_words, schema), "block")
    total_size = blocks.agg(F.sum("size")).first()[0] or 0
    return Corpus(blocks, total_size // WORDS_PER_SHARD + 1)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for block_slice in slices(batch["text"], BLOCK_BYTES):
            rows = batch["rows"][block_slice]
            tokens = pc.ascii_split_whitespace(
                pc.ascii_lower(batch["text"][block_slice])
            )
            is_word = pc.not_equal(tokens.flatten(), "")
            lengths = np.bincount(
                pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
                minlength=len(rows),
            )
            encoded = (
                tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
            )
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)),
                np.uint64,
            )
            vocabulary, vocab_indices = factorize_hashes(hashes)
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    "size": [len(encoded) + len(rows)],
                    "lengths": [pack(lengths)],
                    "vocabulary": [_delta_encode_keys(vocabulary)],
                    "words": [pack(vocab_indices[encoded.indices.to_numpy()])],
                    "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
                }
            )


def sum_by_key(packets: DataFrame, with_table: bool = False) -> DataFrame:
    """Sum values by key and return one response per packet with the totals for its keys.

    ``with_table`` also emits a lookup table: one packet per shard and topic, with a null ``block``, containing every
    key with a nonzero total.
    """

    def sum_shard(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        request_keys = _decode_packet_keys(requests)
        keys, key_indices = factorize_hashes(np.concatenate(request_keys))
        values = np.hstack(
            [unpack(packed) for packed in requests["values"].to_pylist()]
        )
        totals = np.array(
            [np.bincount(key_indices, row) for row in values],
            np.result_type(values, np.int64),
        )
        indices_by_packet = np.split(
            key_indices, lengths_to_offsets(list(map(len, request_keys)))[1:-1]
        )
        responses = _build_responses(
            requests, [totals[:, indices] for indices in indices_by_packet]
        )
        if not with_table:
            return responses
        is_nonzero = totals.any(axis=0)
        entries = [_delta_encode_keys(keys[is_nonzero])], [pack(totals[:, is_nonzero])]
        return pa.concat_tables(
            [
                responses,
                _build_packets(
                    requests["shard"][:1], [None], requests["topic"][:1], *entries
                ),
            ]
        )

    return packets.groupBy("shard", "topic").applyInArrow(sum_shard, PACKETS)


def lookup_by_key(packets: DataFrame, lookup_table: DataFrame, width: int) -> DataFrame:
    """Look up each packet's keys in a ``sum_by_key`` table, returning ``width`` values per key (0 if missing)."""

    def lookup_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        # Append an all-zero sentinel entry as the default for missing keys.
        keys = np.concatenate(
            [*_decode_packet_keys(entries), [np.iinfo(np.uint64).max]], dtype=np.uint64
        )
        values = np.hstack(
            [
                *map(unpack, entries["values"].to_pylist()),
                np.zeros((width, 1), np.uint8),
            ]
        )
        results = []
        for request_keys in _decode_packet_keys(requests):
            indices = np.searchsorted(keys, request_keys)
            results.append(
                values[:, np.where(keys[indices] == request_keys, indices, -1)]
            )
        return _build_responses(requests, results)

    cogrouped = packets.groupBy("shard", "topic").cogroup(
        lookup_table.groupBy("shard", "topic")
    )
    return cogrouped.applyInArrow(lookup_shard, PACKETS)


def _delta_encode_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _decode_packet_keys(packets: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(unpack(packed)[0], dtype=np.uint64)
        for packed in packets["keys"].to_pylist()
    ]


def _build_packets(*columns: Sequence) -> pa.Table:
    return pa.table(list(columns), schema=pa.schema(_PACKET_COLUMNS))


def _build_responses(requests: pa.Table, values: list[np.ndarray]) -> pa.Table:
    routing_columns = requests["shard"], requests["block"], requests["topic"]
    return _build_packets(
        *routing_columns, [None] * len(values), list(map(pack, values))
    )
