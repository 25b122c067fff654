"""Convert email and forum messages into chat conversations by matching quoted text.

Each message is split into passages by quote level (``>``, ``> >`` and so on). A quoted passage is
joined, on the hash of its normalised words, to the latest earlier message that contains it
unquoted. These links determine each message's parent, thread and depth.

Only the hashes of quoted text are shuffled, never the text itself. A small board is collected into
one row and joined locally, with no further shuffle. A large board uses a distributed join with the
same result, so neither the board nor a frequently quoted passage is collected into a single task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kickstand.llm.batches import map_blocks, map_texts
from kickstand.llm.documents import text_or_empty
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.operators.ordered import range_partition, preceding_max, row_number
from kickstand.session import checkpoint_rows, materialize_as_parquet

# Minimum word count for a single line of a longer paragraph to be matched on its own.
MIN_EXCERPT_WORDS = 3
MESSAGES_PER_PART = 64
MAX_SMALL_BOARD_SIZE = 256
BOARD_HASH_BUCKETS = 1 << 22

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
_BLANK_LINES = re.compile(r"\n{3,}")
_PASSAGE_ARROW_TYPE = pa.struct(
    {"level": pa.int32(), "words": pa.int32(), "digest": pa.binary()}
)
_LINK_ARROW_TYPE = pa.struct(
    dict.fromkeys(["parent", "first", "depth", "position"], pa.int32())
)
_TRANSCRIPT_COLUMNS = [
    "thread_turn",
    "thread_hash",
    "position",
    "turn",
    "parent_turn",
    "role",
    "text",
]


def thread_messages(
    messages: DataFrame, max_small_board_size: int = MAX_SMALL_BOARD_SIZE
) -> DataFrame:
    """Arrange messages into reply threads and strip their quoted text.

    ``conv_id`` identifies the mailing list or board within which quotes are matched, and ``turn``
    is the arrival order within it. A message's parent is the source of its least nested matching
    quote, so deeper levels act as a fallback when a message is missing. Ties are broken by the
    longest passage, then by the latest source message. A message with no matching quote starts a
    new thread.

    Returns one row per message: ``conv_id``, ``turn``, ``role``, the unquoted ``text``,
    ``parent_turn``, ``thread_turn`` and ``thread_hash`` (which identify the thread's root message),
    0-based ``depth``, and 1-based ``position`` within the thread. Positions are ordered by depth
    and then by turn, so a reply always comes after its parent.

    Duplicate rows are deduplicated. A null ``conv_id`` is treated as a regular board, a null
    ``turn`` sorts first, and messages with the same turn are ordered by a hash of role and text. A
    text that is null or contains only quotes is returned as an empty string.

    Boards with more than ``max_small_board_size`` rows are distributed across tasks. This bounds
    memory use and does not affect the result.
    """
    small_boards, large_boards = _parse_and_split_by_board_size(
        messages, max_small_board_size
    )
    small_threads = _thread_small_boards(small_boards).select(
        "conv_id", F.inline("messages")
    )
    return small_threads.unionByName(_thread_large_boards(large_boards))


def build_chats(
    messages: DataFrame,
    messages_per_part: int = MESSAGES_PER_PART,
    max_small_board_size: int = MAX_SMALL_BOARD_SIZE,
) -> DataFrame:
    """Combine ``thread_messages`` and ``build_transcripts``, using one shuffle for small boards."""
    small_boards, large_boards = _parse_and_split_by_board_size(
        messages, max_small_board_size
    )
    get_part_key = partial(_transcript_part_key, messages_per_part)

    def build_part(part_key: Column) -> Column:
        part_messages = F.filter(
            "messages", lambda message: get_part_key(message) == part_key
        )
        return F.struct(part_key.alias("key"), part_messages.alias("messages"))

    parts = F.transform(
        F.array_distinct(F.transform("messages", get_part_key)), build_part
    )
    small_chats = _render_transcripts(
        _thread_small_boards(small_boards).select("conv_id", F.inline(parts))
    )
    return small_chats.unionByName(
        build_transcripts(_thread_large_boards(large_boards), messages_per_part)
    )


def build_transcripts(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate the output of ``thread_messages`` into one ChatML conversation per thread.

    Long threads are split into multiple rows with a 0-based ``part`` number, which bounds row size
    without dropping messages. Each row has the ``chat``, its ``n_messages``, and the ``turns`` and
    ``parent_turns`` of those messages in chat order.
    """
    message = F.col("message")
    return _render_transcripts(
        threaded.select("conv_id", F.struct(*_TRANSCRIPT_COLUMNS).alias("message"))
        .groupBy(
            "conv_id", _transcript_part_key(messages_per_part, message).alias("key")
        )
        .agg(F.collect_list(message).alias("messages"))
    )


def format_chat_turn(role: Column, text: Column) -> Column:
    """Format a message as ChatML.

    A null role defaults to ``user``. ChatML markers inside the message are escaped so that it
    cannot inject another turn.
    """
    content = F.concat_ws(
        "\n", F.coalesce(role, F.lit("user")), F.coalesce(text, F.lit(""))
    )
    escaped = F.replace(content, F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit("<|im_start|>"), escaped, F.lit("<|im_end|>\n"))


def _transcript_part_key(messages_per_part: int, message: Column) -> Column:
    return F.struct(
        message.thread_turn.alias("thread_turn"),
        message.thread_hash.alias("thread_hash"),
        F.floor((message.position - 1) / messages_per_part).alias("part"),
    )


def _render_transcripts(parts: DataFrame) -> DataFrame:
    """Render each part's transcript from its ``key`` and its unordered ``messages``."""

    def render_message(message: Column) -> Column:
        sort_fields = [
            message[name].alias(name) for name in ("position", "turn", "parent_turn")
        ]
        return F.struct(
            *sort_fields, format_chat_turn(message.role, message.text).alias("chat")
        )

    return parts.withColumn(
        "messages", F.sort_array(F.transform("messages", render_message))
    ).select(
        "conv_id",
        "key.*",
        F.size("messages").cast("bigint").alias("n_messages"),
        F.col("messages.turn").alias("turns"),
        F.col("messages.parent_turn").alias("parent_turns"),
        F.concat_ws("", "messages.chat").alias("chat"),
    )


def _parse_and_split_by_board_size(
    messages: DataFrame, max_small_board_size: int
) -> tuple[DataFrame, DataFrame]:
    """Parse the messages and return those of small boards and large boards separately.

    Boards are classified by hash bucket, so at most ``BOARD_HASH_BUCKETS`` integers are broadcast.
    A small board whose bucket collides with a large board's is treated as large.
    """
    bucket = F.pmod(F.xxhash64("conv_id"), F.lit(BOARD_HASH_BUCKETS))
    board_sizes = messages.groupBy("conv_id").count()
    large_buckets = (
        board_sizes.where(F.col("count") > max_small_board_size)
        .select(bucket.alias("slot"))
        .distinct()
    )
    large_buckets = F.broadcast(checkpoint_rows(large_buckets))
    message_key = F.struct(
        "conv_id", "turn", F.xxhash64(text_or_empty(), "role").alias("content")
    )

    def filter_and_parse(join_type: str) -> DataFrame:
        return (
            messages.select("conv_id", "turn", "role", "text")
            .join(large_buckets, bucket == F.col("slot"), join_type)
            .select(
                message_key.alias("message"),
                "role",
                _parse_message(text_or_empty()).alias("parts"),
            )
            .select("message", "role", "parts.*")
        )

    return filter_and_parse("left_anti"), filter_and_parse("left_semi")


def _thread_small_boards(parsed: DataFrame) -> DataFrame:
    """Return one row per small board, with its ``conv_id`` and threaded ``messages``."""

    def link_block(boards: pa.Array) -> pa.Array:
        return pa.array(
            map(_link_board_messages, boards.to_pylist()), pa.list_(_LINK_ARROW_TYPE)
        )

    def add_thread_fields(record: Column, link: Column) -> Column:
        parent = F.get("board", link.parent).message
        root = F.get("board", link.first).message
        columns = {
            "turn": record.message.turn,
            "role": record.role,
            "text": record.text,
            "parent_turn": parent.turn,
            "thread_turn": root.turn,
            "thread_hash": root.content,
            "depth": link.depth.cast("bigint"),
            "position": link.position.cast("bigint"),
        }
        return F.struct(*[value.alias(name) for name, value in columns.items()])

    board = F.array_distinct(F.sort_array(F.collect_list(F.struct(*parsed.columns))))
    links_type = "array<struct<parent int, first int, depth int, position int>>"
    return (
        parsed.groupBy(F.col("message.conv_id").alias("conv_id"))
        .agg(board.alias("board"))
        .withColumn("links", map_blocks(link_block, "board.passages", links_type))
        .select(
            "conv_id", F.zip_with("board", "links", add_thread_fields).alias("messages")
        )
    )


def _link_board_messages(board: list[list[dict]]) -> list[dict]:
    """Link one board's messages, indexed in arrival order, by hash-joining their passages."""
    index_by_digest, links = {}, []
    for index, passages in enumerate(board):
        matches = [
            (-passage["level"], passage["words"], index_by_digest[passage["digest"]])
            for passage in passages
            if passage["level"] and passage["digest"] in index_by_digest
        ]
        if matches:
            *_, parent = max(matches)
            links.append(
                links[parent] | {"parent": parent, "depth": links[parent]["depth"] + 1}
            )
        else:
            links.append({"parent": None, "first": index, "depth": 0})
        index_by_digest |= {
            passage["digest"]: index for passage in passages if not passage["level"]
        }

    thread_sizes = Counter()
    for link in sorted(links, key=lambda link: link["depth"]):
        thread_sizes[link["first"]] += 1
        link["position"] = thread_sizes[link["first"]]
    return links


def _thread_large_boards(parsed: DataFrame) -> DataFrame:
    """Thread boards of any size. Only keys and hashes are shuffled until the final join."""
    parsed = materialize_as_parquet(parsed)
    replies = _with_thread_roots(_find_parents(parsed))

    threaded = (
        parsed.select("message")
        .distinct()
        .join(replies, "message", "left")
        .select(
            "message",
            F.col("parent.turn").alias("parent_turn"),
            F.coalesce("ancestor", "message").alias("thread"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
        )
    )
    ordered = range_partition(threaded, ["thread"], ["depth", "message"])
    bodies = parsed.drop("passages").dropDuplicates(["message"])
    return bodies.join(ordered.scan(position=row_number()).rows, "message").select(
        "message.conv_id",
        "message.turn",
        "role",
        "text",
        "parent_turn",
        F.col("thread.turn").alias("thread_turn"),
        F.col("thread.content").alias("thread_hash"),
        "depth",
        "position",
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``message`` and ``parent`` keys of every reply."""
    passages = parsed.select("message", F.inline("passages"))
    passages = passages.withColumn("digest", F.struct("message.conv_id", "digest"))
    # Sort a message's quotes before its unquoted text so that it cannot become its own parent.
    occurrences = range_partition(passages, ["digest"], ["message", F.desc("level")])
    source_message = F.when(F.col("level") == 0, F.col("message"))
    match_priority = F.struct(-F.col("level"), "words", "original")
    return (
        occurrences.scan(original=preceding_max(source_message))
        .rows.where("level > 0 AND original IS NOT NULL")
        .groupBy("message")
        .agg(F.max_by("original", match_priority).alias("parent"))
    )


def _with_thread_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's root ``ancestor`` and its ``depth`` below that root.

    Uses pointer jumping: each iteration replaces a reply's ancestor with that ancestor's ancestor,
    so a chain of length n takes log n iterations.
    """
    initial_state = {
        "ancestor": F.col("parent"),
        "depth": F.lit(1).cast("bigint"),
        "at_top": F.lit(False),
    }
    replies = checkpoint_rows(parents.withColumns(initial_state))
    while (unresolved := replies.where("NOT at_top")).count():
        jumps = replies.select(
            F.col("message").alias("ancestor"), F.struct(*initial_state).alias("jump")
        )
        needed_jumps = aggregate_groups(unresolved, ["ancestor"], "message").join(
            jumps, "ancestor"
        )
        updated = join_group_aggregates(
            unresolved, needed_jumps, ["ancestor"], "message", "left"
        ).selectExpr(
            "message",
            "parent",
            "coalesce(jump.ancestor, ancestor) AS ancestor",
            "depth + coalesce(jump.depth, 0) AS depth",
            "coalesce(jump.at_top, true) AS at_top",
        )
        combined = updated.unionByName(replies.where("at_top"))
        replies = checkpoint_rows(combined.repartition("message"))
    return replies


def _parse_message(text: Column) -> Column:
    """Parse a message into its unquoted ``text`` and all its ``passages``, quoted or not."""

    def parse_block(texts: list[str]) -> pa.Array:
        messages = [parse_quote_levels(text) for text in texts]
        unquoted_texts = pa.array(map(_strip_quotes, messages), pa.string())
        distinct_passages = [sorted(set(_hash_passages(lines))) for lines in messages]
        passages = pa.array(distinct_passages, pa.list_(_PASSAGE_ARROW_TYPE))
        return pa.StructArray.from_arrays(
            [unquoted_texts, passages], ["text", "passages"]
        )

    result_type = (
        "text string, passages array<struct<level int, words int, digest binary>>"
    )
    return map_texts(parse_block, text, result_type)


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, blanking "Ann wrote:" lines before a quote."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :].rstrip()
        is_attribution = level < next_level and _ATTRIBUTION.search(content)
        lines.append((level, "" if is_attribution else content))
        next_level = level if content else next_level
    return lines[::-1]


def _strip_quotes(lines: list[tuple[int, str]]) -> str:
    unquoted_text = "\n".join("" if level else content for level, content in lines)
    return _BLANK_LINES.sub("\n\n", unquoted_text).strip("\n")


def _hash_passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, int, bytes]]:
    """Hash each paragraph (to match rewrapped quotes) and its lines (to match excerpts)."""
    for (level, has_content), group in groupby(
        lines, lambda line: (line[0], bool(line[1]))
    ):
        if has_content:
            tokenized_lines = [content.casefold().split() for _, content in group]
            excerpts = [
                words for words in tokenized_lines if len(words) >= MIN_EXCERPT_WORDS
            ]
            for words in [
                [word for tokens in tokenized_lines for word in tokens],
                *excerpts,
            ]:
                yield level, len(words), xxh3_128_digest(" ".join(words).encode())
