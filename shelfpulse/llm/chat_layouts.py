"""Normalize chat records into canonical turns, detecting each record's layout from a field fingerprint.

A field path identifies a leaf of a nested record, with ``[]`` for array elements: ``messages[].role``. A
record's fingerprint is the hash of its non-null paths, restricted to those that some layout reads. It selects
the layout, which declares where the turns are stored. One table may contain several layouts, for example
when Spark reads mixed JSON Lines files. Normalization uses only Spark expressions and needs no shuffle.
"""

import functools
import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class FieldTurnSource:
    """One fixed-role turn that joins the non-empty fields with blank lines. Yields no turn if all are null."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class MessageTurnSource:
    """One turn per element of the array at ``items``, or one for the record itself if that path is empty.

    ``role`` and ``text`` are relative to an element. If the text path crosses an array, its parts are concatenated.
    """

    items: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The full paths of the role and text fields."""
        return tuple(
            f"{self.items}[].{path}" if self.items else path
            for path in (self.role, self.text)
        )


@dataclass(frozen=True)
class Layout:
    """The ordered turn ``sources`` for records whose ``required`` paths are non-null.

    Records may also populate the ``ignored`` paths. For single-turn records, ``position`` is the turn number's path.
    """

    name: str
    required: tuple[str, ...]
    sources: tuple[FieldTurnSource | MessageTurnSource, ...]
    ignored: tuple[str, ...] = ()
    position: str | None = None

    @property
    def paths(self) -> set[str]:
        """All paths that a record with this layout may populate."""
        source_paths = {path for source in self.sources for path in source.paths}
        return source_paths.union(
            self.required, self.ignored, filter(None, [self.position])
        )


_SYSTEM_TURN = FieldTurnSource("system", ("system",))
_ASSISTANT_TURN = FieldTurnSource(
    "assistant", ("output", "response", "completion", "answer")
)
# Maps dataset-specific role names to canonical ones.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _message_list_layout(
    name: str, items_path: str, role_path: str, text_path: str
) -> Layout:
    messages = MessageTurnSource(items_path, role_path, text_path, _ROLE_ALIASES)
    return Layout(
        name, messages.paths[:1], (_SYSTEM_TURN, messages), ignored=("prompt", "text")
    )


LAYOUTS = (
    _message_list_layout("messages", "messages", "role", "content"),
    _message_list_layout("message_parts", "messages", "role", "content[].text"),
    _message_list_layout("speakers", "conversations", "from", "value"),
    _message_list_layout("contents", "contents", "role", "parts[].text"),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            FieldTurnSource("user", ("instruction", "input", "context")),
            _ASSISTANT_TURN,
        ),
        ignored=("text",),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (_SYSTEM_TURN, FieldTurnSource("user", ("prompt",)), _ASSISTANT_TURN),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_TURN,
            FieldTurnSource("user", ("context", "question")),
            _ASSISTANT_TURN,
        ),
    ),
    Layout("turn_rows", (), (MessageTurnSource("", "role", "text"),), position="turn"),
)


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema."""
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from field_paths(
                struct_field.dataType,
                f"{prefix}.{struct_field.name}" if prefix else struct_field.name,
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint_paths(paths: Iterable[str]) -> str:
    """Return the fingerprint of a record with the given non-null paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()[:16]


def _build_layout_registry(
    layouts: Sequence[Layout], schema_paths: set[str]
) -> dict[str, str]:
    """Map the fingerprints possible with ``schema_paths`` to the name of the first matching layout."""
    registry = {}
    for layout in layouts:
        if schema_paths.issuperset(layout.required) and schema_paths & layout.paths:
            optional_paths = sorted(schema_paths & layout.paths - set(layout.required))
            for size in range(len(optional_paths) + 1):
                for subset in itertools.combinations(optional_paths, size):
                    registry.setdefault(
                        fingerprint_paths(layout.required + subset), layout.name
                    )
    return registry


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    if not mapping:
        return lit(None).cast("string")
    return try_element_at(create_map(*map(lit, itertools.chain(*mapping.items()))), key)


def _resolve_path(root: Column, path: str) -> tuple[Column, str]:
    """Resolve a path up to its first array; return that column and the remaining path within its elements."""
    head, _, rest = path.partition("[].")
    return (
        functools.reduce(lambda column, name: column[name], head.split("."), root),
        rest,
    )


def _is_filled(root: Column, path: str) -> Column:
    column, rest = _resolve_path(root, path)
    return (
        exists(column, lambda item: _is_filled(item, rest))
        if rest
        else column.isNotNull()
    )


def _extract_text(root: Column, path: str) -> Column:
    column, rest = _resolve_path(root, path)
    return (
        concat_ws("", transform(column, lambda item: _extract_text(item, rest)))
        if rest
        else column.cast("string")
    )


def _extract_turns(
    source: FieldTurnSource | MessageTurnSource, record: Column, schema_paths: set[str]
) -> Column:
    """Return the source's turns as a non-null array of (role, text) structs."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), text.alias("text"))

    if isinstance(source, FieldTurnSource):
        texts = [
            _extract_text(record, path) for path in source.paths if path in schema_paths
        ]
        non_null_texts = array_compact(array(*texts).cast("array<string>"))
        turn = build_turn(
            lit(source.role), concat_ws("\n\n", array_remove(non_null_texts, ""))
        )
        return when(F.size(non_null_texts) > 0, array(turn)).otherwise(array())

    def parse_message(item: Column) -> Column:
        role, text = (
            (
                _extract_text(item, path)
                if full_path in schema_paths
                else lit(None).cast("string")
            )
            for path, full_path in zip((source.role, source.text), source.paths)
        )
        return build_turn(coalesce(_map_lookup(role, source.role_names), role), text)

    if not source.items:
        return array(parse_message(record))
    return coalesce(
        transform(_resolve_path(record, source.items)[0], parse_message), array()
    )


def _match_fallback_layout(layouts: Sequence[Layout], schema_paths: set[str]) -> Column:
    """Return the first layout with messages in ``record``, or else the only one whose required paths are non-null."""

    def build_not_null_checks(paths: Iterable[str | None]) -> list[Column]:
        return [
            _is_filled(col("record"), path) for path in paths if path in schema_paths
        ]

    message_matches = [
        when(
            functools.reduce(
                operator.or_, build_not_null_checks([*source.paths, layout.position])
            ),
            layout.name,
        )
        for layout in layouts
        for source in layout.sources
        if isinstance(source, MessageTurnSource)
        and schema_paths.issuperset(source.paths)
    ]
    required_matches = [
        when(
            functools.reduce(operator.and_, build_not_null_checks(layout.required)),
            layout.name,
        )
        for layout in layouts
        if layout.required and schema_paths.issuperset(layout.required)
    ]
    candidates = array_compact(array(*required_matches).cast("array<string>"))
    return coalesce(*message_matches, when(F.size(candidates) == 1, get(candidates, 0)))


def _detect_layouts(
    records: DataFrame, layouts: Sequence[Layout], *passthrough_columns: Column
) -> DataFrame:
    """Return each ``record`` with its non-null ``paths``, ``fingerprint`` and ``layout`` (null if unmatched)."""
    schema_paths = set(field_paths(records.schema))
    known_paths = sorted(
        schema_paths & {path for layout in layouts for path in layout.paths}
    )
    non_null_paths = array(
        *(when(_is_filled(col("record"), path), path) for path in known_paths)
    )
    registered_layout = _map_lookup(
        col("fingerprint"), _build_layout_registry(layouts, schema_paths)
    )
    return (
        records.select(struct("*").alias("record"), *passthrough_columns)
        .withColumn("paths", concat_ws(",", non_null_paths.cast("array<string>")))
        .withColumn("fingerprint", substring(sha2("paths", 256), 1, 16))
        .withColumn(
            "layout",
            coalesce(registered_layout, _match_fallback_layout(layouts, schema_paths)),
        )
    )


def layout_inventory(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records by ``fingerprint``, ``paths`` and ``layout`` to help identify unsupported layouts."""
    return (
        _detect_layouts(records, layouts)
        .groupBy("fingerprint", "paths", "layout")
        .count()
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, id_column: str = "conv_id"
) -> DataFrame:
    """Return one row per turn: ``conv_id``, the record's ``fingerprint`` and ``layout``, ``turn``, ``role``, ``text``.

    Null ids, turn numbers, roles and texts are preserved, and records are not deduplicated. Records with
    no turns or no matching layout produce no rows; ``layout_inventory`` reports the unmatched ones.
    Fields that no layout reads are ignored. So are extra fields from another layout, unless the record
    has no messages and is ambiguous, for example matching both the prompt and question layouts.
    """
    schema_paths = set(field_paths(records.schema))
    candidate_names = set(_build_layout_registry(layouts, schema_paths).values())
    record = col("record")
    turns = lit(None).cast("array<struct<role: string, text: string>>")
    turn_number = col("pos").cast("bigint")
    for layout in (layout for layout in layouts if layout.name in candidate_names):
        is_match = col("layout") == layout.name
        layout_turns = concat(
            *(_extract_turns(source, record, schema_paths) for source in layout.sources)
        )
        turns = when(is_match, layout_turns).otherwise(turns)
        if layout.position in schema_paths:
            turn_number = when(
                is_match, _resolve_path(record, layout.position)[0].try_cast("bigint")
            ).otherwise(turn_number)
    return (
        _detect_layouts(records, layouts, col(id_column).alias("conv_id"))
        .select("*", posexplode_outer(turns))
        .filter(isnotnull("pos"))
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            turn_number.alias("turn"),
            "col.role",
            "col.text",
        )
    )
