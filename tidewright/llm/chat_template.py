"""Format canonical chat turns as training text with a loss mask, and parse it back, using only Spark built-ins."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    rpad,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

# A loss mask has one of these characters for each code point of the formatted text.
TRAINED, IGNORED, TURN_START = "1", "0", "^"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing`` and a line feed.

    Control strings inside a role or text are escaped by inserting a backslash after the ``<``. Already escaped forms
    get one more backslash, so unescaping restores any text exactly. Nothing else is changed.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self._markers
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "the control strings must differ and be of the form <name>"
            )

    def format_chats(self, chats: DataFrame) -> DataFrame:
        """Format rows of ``conv_id`` and ``turns``, returning ``conv_id``, ``formatted`` and ``loss_mask``.

        The mask is 1 on the trained role's text, ``^`` on the first code point of each turn and 0 elsewhere.
        An empty ``turns`` array yields empty strings, and a null one yields nulls. Each input row, including
        duplicates, produces one output row, so empty input returns no rows. Other columns are ignored, regardless of
        their names.
        """

        def build_turn_parts(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
            )
            header = concat(lit(self.opening), role, lit(self.separator))
            mask_char = when(turn["role"] == self.trained_role, TRAINED).otherwise(
                IGNORED
            )
            return struct(
                header.alias("head"), text.alias("text"), mask_char.alias("loss")
            )

        def render_turn(turn_parts: Column) -> Column:
            return concat(turn_parts["head"], turn_parts["text"], lit(self._ending))

        def build_turn_mask(turn_parts: Column) -> Column:
            return concat(
                rpad(lit(TURN_START), length(turn_parts["head"]), lit(IGNORED)),
                repeat(turn_parts["loss"], length(turn_parts["text"])),
                lit(IGNORED * len(self._ending)),
            )

        return chats.select(
            "conv_id", transform("turns", build_turn_parts).alias("parts")
        ).select(
            "conv_id",
            array_join(transform("parts", render_turn), "").alias("formatted"),
            array_join(transform("parts", build_turn_mask), "").alias("loss_mask"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = substring_index(formatted_turn, self.separator, 1)
            text = substring_index(
                substring_index(formatted_turn, self.separator, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(_split_after_marker(formatted, self.opening), parse_turn)

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the text selected by the loss mask, unescaped and concatenated in order without separators."""

        def extract_trained_text(formatted_turn: Column, mask: Column) -> Column:
            start = instr(mask, TRAINED) + len(TURN_START) - len(self.opening)
            return self.unescape(
                substring(formatted_turn, start, length(replace(mask, lit(IGNORED))))
            )

        turn_texts = zip_with(
            _split_after_marker(formatted, self.opening),
            _split_after_marker(loss_mask, TURN_START),
            extract_trained_text,
        )
        return array_join(turn_texts, "")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, rf"<(?=\\*+{self._names})", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"<\\(?=\\*+{self._names})", "<")

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def _names(self) -> str:
        """Regex matching any control string without its leading ``<``."""
        return "(?:" + "|".join(rf"\Q{marker[1:]}\E" for marker in self._markers) + ")"

    @property
    def _ending(self) -> str:
        return self.closing + "\n"


def _split_after_marker(text: Column, marker: str) -> Column:
    """Split ``text`` on ``marker``, dropping the segment before the first occurrence."""
    return F.filter(split(text, rf"\Q{marker}\E"), lambda _, index: index > 0)
