"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import itertools
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    equal_null,
    floor,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    struct,
    url_encode,
    when,
)

from shelfpulse.llm.batches import SLICE_ROWS, Columns, map_batches, slice_text_batches
from shelfpulse.sources.matching import broadcast_if_small
from shelfpulse.sources.scratch import materialize

BLOCK_TURNS = 4096
PART_CHARS = 2**20

_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Special tokens, including both turn delimiters, begin with ``<|``. Text is escaped by adding a backslash
    wherever ``<`` and ``|`` are separated by zero or more backslashes. Escaping is reversible, keeps special
    tokens out of the text and leaves all other backslashes unchanged. Roles are URL-encoded.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not (self.turn_start.startswith("<|") and self.turn_end.startswith("<|")):
            raise ValueError("Turn marks must begin with <|")
        if not self.role_end.startswith(("<|", "\n")):
            raise ValueError("A role must end with a control string or a line break")

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in the formatted text."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield unquote_plus(role), unescape(text)


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a special token."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render conversations as ``formatted`` text with ``loss_spans``, the loss mask as (start, length) in code points.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The mask covers the text of the template's
    ``learned_roles``, excluding delimiters. Null roles and texts become empty strings. Null turn numbers sort last,
    and ties are broken by role and text. Duplicate rows are separate turns. A null ``conv_id`` is a regular key.

    A typical conversation produces one row. To bound task and row size, long conversations are split into
    a ``block`` per ``block_turns`` turn numbers, and into a new ``part`` at a turn boundary about every
    ``part_chars`` characters. Concatenating the rows in (``block``, ``part``) order gives the whole conversation.
    """
    role, text = (
        coalesce(make_valid_utf8(col(name).cast("string")), lit(""))
        for name in ("role", "text")
    )
    cleaned_turns = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / block_turns), lit(_LAST_BLOCK)).alias("block"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    header = concat(
        lit(template.turn_start), url_encode("role"), lit(template.role_end)
    )
    turn_chars = (
        length("role")
        + length("text")
        + len(template.turn_start + template.role_end + template.turn_end)
    )
    offset = (
        F.sum(turn_chars).over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - turn_chars
    )
    rendered_turns = (
        cleaned_turns.withColumn("before", offset)
        .withColumns(
            {
                "part": floor(col("before") / part_chars),
                "head": header,
                "text": escape(col("text")),
            }
        )
        .withColumn("piece", concat("head", "text", lit(template.turn_end)))
    )
    part_window = Window.partitionBy("conv_id", "block", "part").orderBy("before")
    text_end = F.sum(length("piece")).over(part_window) - len(template.turn_end)
    span = struct(
        (text_end - length("text")).alias("start"), length("text").alias("length")
    )
    return (
        rendered_turns.withColumn(
            "span", when(col("role").isin(*template.learned_roles), span)
        )
        .groupBy("conv_id", "block", "part")
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("before", "piece")))["piece"]
            ).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def _digest_conversation(parts: Iterable[dict], template: Template) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["start"] + span["length"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_conversations(
    chats: DataFrame, template: Template, key: Callable[[dict], object]
) -> DataFrame:
    """Return one row of digests per group of consecutive parts with the same ``conv_id`` and ``key``."""

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = itertools.chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches)
        )
        groups = itertools.groupby(parts, lambda part: (part["conv_id"], key(part)))
        digests = (
            (conv_id, *_digest_conversation(group, template))
            for (conv_id, _), group in groups
        )
        return (list(zip(*rows)) for rows in itertools.batched(digests, SLICE_ROWS))

    output_schema = (
        f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string,"
        " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return map_batches(
        chats.select("conv_id", "block", "part", "loss_spans", "formatted"),
        digest_partition,
        output_schema,
    )


def compute_chat_digests(
    chats: DataFrame, template: Template = Template()
) -> DataFrame:
    """Compute per-conversation digests of ``format_chats`` output for validation against the source data.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the text, with a newline after each role
    and text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.

    Single-part conversations are hashed in their current partition. Multi-part ones need a second pass: hashing
    is sequential, so each streams through a single task that holds only a few parts in memory at a time.
    """
    part_digests = materialize(
        _digest_conversations(chats, template, operator.itemgetter("block", "part")),
        "part-digests",
    )
    split_ids = (
        part_digests.groupBy(col("conv_id").alias("split_id"))
        .count()
        .filter("count > 1")
        .select("split_id")
    )
    if not (split_count := split_ids.count()):
        return part_digests
    split_ids = broadcast_if_small(split_ids, split_count)
    join_condition = equal_null("conv_id", "split_id")
    split_chats = chats.join(split_ids, join_condition, "left_semi").repartition(
        "conv_id"
    )
    split_digests = _digest_conversations(
        split_chats.sortWithinPartitions("conv_id", "block", "part"),
        template,
        lambda _: None,
    )
    return part_digests.join(split_ids, join_condition, "left_anti").union(
        split_digests
    )
