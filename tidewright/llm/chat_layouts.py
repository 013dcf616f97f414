"""Normalisation of chat records from different layouts into canonical turns, using only built-in Spark functions.

A record is a JSON object. Its *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Only
paths referenced by some layout are included, so ids and metadata do not affect it. The fingerprint selects the layout,
which defines how to extract the turns. A table can mix layouts, and supporting a new source only requires a new layout.

Records are parsed from JSON text one level at a time and only along the layouts' paths, with the same rules regardless
of record size. For duplicate keys, the first value is used. Where text is expected, a non-string value is returned as
its JSON. Where an array or object is expected, a string containing one is parsed.

Canonical ``turns`` are an array of structs with non-null ``role`` and ``text`` fields.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    from_json,
    lit,
    map_contains_key,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tidewright.llm.runtime import bind_once

_ARRAY_MARKER = "[]"

# A trie of field paths, mapping each path segment to its subtree.
_PathTree = dict[str, "_PathTree"]


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed ``role``, whose text is the non-empty ``fields`` joined by blank lines.

    The first field is required unless the turn is ``optional``. An optional turn is omitted when it has no text.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required paths and the allowed paths."""
        return set() if self.optional else {self.fields[0]}, set(self.fields)

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if it is omitted."""
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_path(record, path), lit("")) for path in self.fields),
        )
        turns = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """A message list at ``path``, with one turn per element. ``roles`` renames roles; unmapped ones are unchanged."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required paths and the additional allowed paths, of which there are none."""
        element_path = self.path + _ARRAY_MARKER
        return {
            element_path,
            f"{element_path}.{self.role}",
            f"{element_path}.{self.text}",
        }, set()

    def turns(self, record: Column) -> Column:
        """Return the messages as an array of turns, preserving their order."""

        def parse_message(message: Column) -> Column:
            role = _extract_path(message, self.role)
            role_cases = [
                when(role == source_role, canonical)
                for source_role, canonical in self.roles.items()
            ]
            return _make_turn(
                coalesce(*role_cases, role), _extract_path(message, self.text)
            )

        return transform(
            transform(_parse_json_array(_extract_path(record, self.path)), _fields),
            parse_message,
        )


Layout = Sequence[TurnSpec | MessageListSpec]

_SYSTEM_TURN = TurnSpec("system", ["system"], optional=True)

LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM_TURN, MessageListSpec("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "dialog": [MessageListSpec("dialog.turns", "author.role", "content.text")],
    "instruction": [
        _SYSTEM_TURN,
        TurnSpec("user", ["instruction", "input"]),
        TurnSpec("assistant", ["output"]),
    ],
    "instruction_context": [
        TurnSpec("user", ["instruction", "context"]),
        TurnSpec("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        TurnSpec("user", ["prompt"]),
        TurnSpec("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        TurnSpec("user", ["prompt"]),
        TurnSpec("assistant", ["response"]),
    ],
}


def parse_chat_records(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse rows of ``conv_id`` and JSON ``record`` into ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    A JSON null field is treated as present but empty. A record that is null, malformed or matches no layout (such as
    one with an empty message list) is kept with null ``layout`` and ``turns``. Record size is limited only by task
    memory. Each input row produces one output row, including duplicates, so empty input produces empty output. Other
    columns are ignored, regardless of their names.
    """
    layout_lookup = _map_fingerprints_to_layouts(layouts)
    known_paths = sorted(
        set().union(
            *(
                paths
                for layout in layouts.values()
                for spec in layout
                for paths in spec.paths()
            )
        )
    )
    record = col("record")
    turn_cases = [
        when(col("layout") == name, concat(*(spec.turns(record) for spec in layout)))
        for name, layout in layouts.items()
    ]

    parsed_df = records.select("conv_id", _fields(record).alias("record"))
    paths = array_intersect(
        lit(known_paths), _find_object_paths(record, "", _build_path_tree(known_paths))
    )
    fingerprinted_df = parsed_df.withColumn(
        "fingerprint", sha2(array_join(sort_array(paths), "\n"), 256)
    )
    classified_df = fingerprinted_df.withColumn(
        "layout",
        try_element_at(
            create_map(*map(lit, itertools.chain(*layout_lookup.items()))),
            "fingerprint",
        ),
    )
    return classified_df.select(
        "conv_id", "fingerprint", "layout", coalesce(*turn_cases).alias("turns")
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a sorted ``turns`` array per ``conv_id``.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role and text, and
    duplicates are kept. Rows with a null ``conv_id`` form one conversation. Empty input produces empty output, and
    other columns are ignored, regardless of their names.
    """
    sortable_turn = struct(
        col("turn").isNull(),
        "turn",
        _make_turn(col("role"), col("text")).alias("content"),
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn))["content"].alias("turns")
    )


def fingerprint(paths: Iterable[str]) -> str:
    """Return the fingerprint of a record with the given known paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _map_fingerprints_to_layouts(layouts: Mapping[str, Layout]) -> dict[str, str]:
    """Map fingerprints to layout names, with one entry for each subset of a layout's optional paths."""
    layout_lookup = {}
    for name, layout in layouts.items():
        required, allowed = (
            set().union(*paths) for paths in zip(*(spec.paths() for spec in layout))
        )
        for subset in itertools.product(
            *([(), (path,)] for path in allowed - required)
        ):
            existing_name = layout_lookup.setdefault(
                fingerprint(required.union(*subset)), name
            )
            if existing_name != name:
                raise ValueError(
                    f"layouts {existing_name} and {name} cannot be told apart by their fields"
                )
    return layout_lookup


def _build_path_tree(paths: Iterable[str]) -> _PathTree:
    tree = {}
    for path in paths:
        node = tree
        for segment in re.findall(r"[^.\[\]]+|\[\]", path):
            node = node.setdefault(segment, {})
    return tree


def _find_object_paths(fields: Column, prefix: str, tree: _PathTree) -> Column:
    """Return the paths in ``tree`` that are present in a JSON object, each prefixed with ``prefix``."""
    path_arrays = [
        when(
            map_contains_key(fields, name),
            _find_value_paths(_extract_path(fields, name), prefix + name, subtree),
        )
        for name, subtree in tree.items()
        if name != _ARRAY_MARKER
    ]
    return flatten(array_compact(array(*path_arrays)))


def _find_value_paths(value: Column, path: str, tree: _PathTree) -> Column:
    """Return a value's own ``path``, plus the nested paths in ``tree`` that are present in the value."""
    path_arrays = [lit([path])]
    if _ARRAY_MARKER in tree:
        element_paths = transform(
            _parse_json_array(value),
            lambda element: _find_value_paths(
                element, path + _ARRAY_MARKER, tree[_ARRAY_MARKER]
            ),
        )
        path_arrays.append(flatten(element_paths))
    if tree.keys() - {_ARRAY_MARKER}:
        path_arrays.append(
            bind_once(
                _fields(value),
                lambda fields: _find_object_paths(fields, f"{path}.", tree),
            )
        )
    return flatten(array_compact(array(*path_arrays))) if tree else path_arrays[0]


def _extract_path(fields: Column, path: str) -> Column:
    """Return the value at ``path`` in a JSON object as a string, or null if it is missing."""
    name, _, rest = path.partition(".")
    value = try_element_at(fields, lit(name))
    return _extract_path(_fields(value), rest) if rest else value


def _fields(json: Column) -> Column:
    return from_json(json, "map<string, string>", {"allowSingleQuotes": "false"})


def _parse_json_array(json: Column) -> Column:
    return from_json(json, "array<string>", {"allowSingleQuotes": "false"})


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
