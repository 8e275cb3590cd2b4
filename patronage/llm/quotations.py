"""Reconstruct conversation threads from email and forum messages, using quoted text to infer reply relationships."""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.llm.rows import with_offsets
from patronage.llm.texts import sanitize_text, with_kernel_columns
from patronage.operators.joins import lookup_join
from patronage.operators.ordering import with_running_total_and_lags, with_row_number
from patronage.sources.workspace import ScratchSpace, materialize, scratch_space

# Chat template for one training turn. The placeholders are the role and the text.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)+ ?")
_ATTRIBUTION_PATTERN = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_PASSAGE_END_PATTERN = re.compile(r"[.!?](?:\s|$)|[。！？]|\n[ \t]*\n")
_WORD_PATTERN = re.compile(r"\w+")

_PARSED_SCHEMA = """text string, wholes array<struct<level: int, key: bigint, levels: int>>,
    sentences array<struct<level: int, stretch: int, sentence: bigint, length: int>>"""
_SLICE_BYTES = 1_000_000


def build_conversations(
    messages: DataFrame, scope: Sequence[str] = (), turn_format: str = TURN_FORMAT
) -> DataFrame:
    """Thread messages ``(message_id, sent, role, text)`` into conversations and return one row per message.

    A message's parent is the earlier message it quotes at the shallowest quote level, among messages with the same
    ``scope`` values (for example, a mailing list). Matching ignores case, punctuation and line wrapping. The preferred
    parent is a message whose unquoted text equals the entire quote; if there are several, the one whose own quotes
    match the most nested levels is chosen. Next is a message containing all the quoted sentences. Otherwise, each
    quoted block and sentence is matched to the latest message containing it, and the most heavily quoted message is
    chosen. Ties resolve to the latest message. A message with no matching quotes starts a new conversation. Messages
    are ordered by ``sent`` (nulls first), then by ID.

    The output columns are ``conversation_id`` (the root message's ID), ``turn`` (zero-based, ordered by depth and then
    time so that replies follow their parents), ``depth``, ``message_id``, ``parent_id``, ``role``, ``text`` (with
    quotes and attribution lines removed) and ``formatted`` (the rendered turn). Turns are kept as separate rows
    because conversation length is unbounded. Null text is treated as empty, and rows that are identical in all of
    these input columns are deduplicated.
    """
    scope_hash = F.xxhash64(F.to_json(F.struct(F.lit(0), *map(named, scope)))).alias(
        "scope"
    )
    keyed = messages.select(
        "message_id",
        "sent",
        "role",
        "text",
        scope_hash,
        F.xxhash64("text").alias("digest"),
    )
    dedup_keys = ["sent", "message_id", "scope", "role", "digest"]
    with scratch_space(messages.sparkSession) as scratch:
        parsed = scratch.stage(
            with_kernel_columns(
                keyed,
                sanitize_text(),
                lambda: _parse_messages,
                _PARSED_SCHEMA,
                _SLICE_BYTES,
            )
        )
        numbered = with_row_number(parsed.dropDuplicates(dedup_keys), dedup_keys, "no")
        ancestry = _with_ancestry(
            numbered.select("no", "message_id"),
            _resolve_parents(numbered, scratch),
            scratch,
        )
        turns = with_offsets(
            ancestry, ["depth", "no"], {"turn": F.lit(1)}, within=["up"]
        )
        formatted = F.format_string(
            turn_format, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text"
        ).alias("formatted")
        result = turns.join(
            numbered.select("no", "role", "text"), "no"
        ).withColumnRenamed("up_id", "conversation_id")
        return materialize(
            result.select(
                "conversation_id",
                "turn",
                "depth",
                "message_id",
                "parent_id",
                "role",
                "text",
                formatted,
            )
        )


def split_quotes(text: str) -> list[tuple[int, str]]:
    """Split text into ``(quote level, block)`` pairs, dropping attribution lines. Level 0 is unquoted text."""
    lines, next_level = [], 0
    for line in reversed(text.replace("\r\n", "\n").split("\n")):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)
        level, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if next_level <= level or not _ATTRIBUTION_PATTERN.search(content):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return [
        (level, "\n".join(content for _, content in group))
        for level, group in groupby(reversed(lines), itemgetter(0))
    ]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _split_sentences(blocks: list[tuple[int, str]]) -> Iterator[tuple[int, int, str]]:
    for block_index, (level, block) in enumerate(blocks):
        for sentence in _PASSAGE_END_PATTERN.split(block.casefold()):
            if normalized := " ".join(_WORD_PATTERN.findall(sentence)):
                yield level, block_index, normalized


def _hash_quote_levels(
    sentences: list[tuple[int, int, str]],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(level, key, levels)``, hashing each level's text alone and then cumulatively with each deeper level."""
    by_level = groupby(sorted(sentences, key=itemgetter(0)), itemgetter(0))
    digests = [
        (level, _hash(" ".join(text for *_, text in group)))
        for level, group in by_level
    ]
    for start, (level, _) in enumerate(digests):
        key = 0
        for num_levels, (nested_level, digest) in enumerate(digests[start:], 1):
            key = _hash(f"{key} {nested_level - level} {digest}")
            yield level, key, num_levels


def _parse_messages(texts: pa.Array) -> list[pa.Array]:
    unquoted_texts = []
    level_hashes = []
    sentence_hashes = []
    for blocks in map(split_quotes, texts.to_pylist()):
        sentences = list(_split_sentences(blocks))
        unquoted_texts.append(
            "\n".join(
                block.strip("\n")
                for level, block in blocks
                if not level and block.strip()
            )
        )
        level_hashes.append(list(_hash_quote_levels(sentences)))
        sentence_hashes.append(
            [
                (level, index, _hash(text), len(text))
                for level, index, text in dict.fromkeys(sentences)
            ]
        )
    level_type = pa.struct(
        {"level": pa.int32(), "key": pa.int64(), "levels": pa.int32()}
    )
    sentence_type = pa.struct(
        {
            "level": pa.int32(),
            "stretch": pa.int32(),
            "sentence": pa.int64(),
            "length": pa.int32(),
        }
    )
    return [
        pa.array(unquoted_texts, pa.string()),
        pa.array(level_hashes, pa.list_(level_type)),
        pa.array(sentence_hashes, pa.list_(sentence_type)),
    ]


def _resolve_parents(numbered: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(no, parent)``, falling back to sentence matching only when the shallowest quote has no exact match."""
    level_hashes = numbered.select("no", "scope", F.inline("wholes")).withColumn(
        "key", F.xxhash64("scope", "key")
    )
    candidates = scratch.stage(_with_latest_source(level_hashes.drop("scope"), scratch))
    min_quote_level = F.array_min(F.array_remove("wholes.level", 0)).alias("level")
    unmatched = scratch.stage(
        numbered.select("no", min_quote_level)
        .dropna()
        .join(candidates, ["no", "level"], "anti")
    )
    candidates = candidates.withColumn("length", F.lit(0))
    if not unmatched.isEmpty():
        candidates = candidates.unionByName(
            _match_excerpts(numbered, unmatched, scratch).withColumn("levels", F.lit(0))
        )
    rank = F.struct(-F.col("level"), "levels", "length", "parent")
    return candidates.groupBy("no").agg(F.max_by("parent", rank).alias("parent"))


def _match_excerpts(
    numbered: DataFrame, replies: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(no, level, parent, length)``, the amount of text each reply quotes from each candidate parent.

    Excerpts are matched at three granularities: quote level, block and sentence. Sentences that appear in no earlier
    message, such as omission markers, are excluded from excerpts.
    """

    def explode_sentences(messages: DataFrame) -> DataFrame:
        exploded = messages.select("no", "scope", F.inline("sentences"))
        return exploded.withColumn("sentence", F.xxhash64("scope", "sentence")).drop(
            "scope"
        )

    unquoted = scratch.stage(
        explode_sentences(numbered)
        .filter("level = 0")
        .select("sentence", "no")
        .distinct()
    )
    sentence_stats = unquoted.groupBy("sentence").agg(
        F.count("*").alias("holders"), F.min("no").alias("earliest")
    )
    quoted = scratch.stage(
        explode_sentences(numbered.join(replies, "no", "semi")).filter("level > 0")
    )
    matched_sentences = lookup_join(quoted, sentence_stats, "sentence").filter(
        "earliest < no"
    )
    by_grain = matched_sentences.select(
        "*",
        F.posexplode(F.array("level", "stretch", "sentence")).alias("grain", "part"),
    )
    excerpts = by_grain.groupBy("no", "level", "grain", "part").agg(
        F.sort_array(F.collect_set("sentence")).alias("sentences"),
        F.min(F.struct("holders", "sentence")).sentence.alias("rarest"),
        F.sum("length").alias("length"),
    )
    excerpts = scratch.stage(excerpts.withColumn("key", F.xxhash64("sentences")))
    sources = _find_excerpt_sources(excerpts, unquoted).withColumn("level", F.lit(0))
    occurrences = scratch.stage(
        excerpts.drop("sentences", "rarest").unionByName(
            sources, allowMissingColumns=True
        )
    )
    matches = _with_latest_source(occurrences, scratch)
    return (
        matches.groupBy("no", "level", "grain", "parent")
        .agg(F.sum("length").alias("length"))
        .drop("grain")
    )


def _find_excerpt_sources(excerpts: DataFrame, own: DataFrame) -> DataFrame:
    """Return ``(key, no)`` for every message whose unquoted sentences (``own``) include all of an excerpt's sentences.

    Any match must contain the excerpt's rarest sentence, so only those messages are checked, once per distinct excerpt.
    """
    distinct_excerpts = excerpts.select(
        "key", "sentences", F.col("rarest").alias("sentence")
    ).distinct()
    required_sentences = distinct_excerpts.join(own, "sentence").select(
        "key",
        "no",
        F.size("sentences").alias("needed"),
        F.explode("sentences").alias("sentence"),
    )
    match_counts = (
        required_sentences.join(own, ["sentence", "no"], "semi")
        .groupBy("key", "no", "needed")
        .count()
    )
    return match_counts.filter(F.col("count") == F.col("needed")).select("key", "no")


def _with_latest_source(occurrences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the quotes in ``occurrences`` ``(key, no, level)``, with the key's latest earlier source as ``parent``.

    This is an as-of join. A chronological running count of sources per key gives each source the same number as the
    quotes that follow it, so a quote joins to a single source however many messages share the key.
    """
    flagged = occurrences.withColumn("is_original", (F.col("level") == 0).cast("int"))
    counted = with_running_total_and_lags(
        flagged, "key", ["no", "is_original", "level"], "is_original", "originals"
    )
    counted = scratch.stage(
        counted.select(
            F.struct("key", "originals").alias("original"),
            *occurrences.drop("key").columns,
        )
    )
    sources = counted.filter("level = 0").select(
        "original", F.col("no").alias("parent")
    )
    return lookup_join(counted.filter("level > 0"), sources, "original").drop(
        "original"
    )


def _with_ancestry(
    ids: DataFrame, parents: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each message's ``parent_id``, its root message (``up`` and ``up_id``) and its ``depth`` below the root.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n replies takes log n iterations.
    Only messages that have not yet reached their root are joined again.
    """
    pointers = ids.join(parents, "no", "left").select(
        "no",
        "message_id",
        F.coalesce("parent", "no").alias("up"),
        F.col("parent").isNull().alias("arrived"),
    )
    ancestry = lookup_join(scratch.stage(pointers), ids.toDF("up", "up_id"), "up")
    has_parent = ~F.col("arrived")
    ancestry = ancestry.withColumns(
        {
            "parent_id": F.when(has_parent, F.col("up_id")),
            "depth": has_parent.cast("bigint"),
        }
    )
    while not (ancestry := scratch.stage(ancestry)).filter(~F.col("arrived")).isEmpty():
        next_hops = ancestry.select(
            F.col("no").alias("up"),
            F.struct("up", "up_id", "depth", "arrived").alias("onward"),
        )
        pointer_updates = {
            name: F.col("onward")[name] for name in ("up", "up_id", "arrived")
        }
        unresolved = ancestry.filter(~F.col("arrived")).join(next_hops, "up")
        updated = unresolved.withColumns(
            pointer_updates | {"depth": F.expr("depth + onward.depth")}
        ).drop("onward")
        ancestry = ancestry.filter("arrived").unionByName(updated)
    return ancestry
