"""A chat template that prevents control token injection, and expressions to parse its output."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    floor,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from vicinal.errors import InvalidArgument
from vicinal.llm.rows import bind

# Control tokens used by common tokenizers and chat formats.
COMMON_CONTROL_TOKENS = (
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_PAGE_CHARS = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    Turn markers and ``reserved`` tokens in a role or text are escaped by replacing their first
    character with a numeric character reference: ``</s>`` becomes ``&#60;/s>``. The ``&`` of a
    literal ``&#`` is escaped too, which makes escaping reversible. The loss mask covers only the
    text of ``trained_roles``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\w&#;\\\n][^&#;\\\n]*", token)
            for token in self._controls()
        ):
            raise InvalidArgument(
                r"a control string starts with a symbol and has none of &#;\ "
            )

    def header(self, role: Column) -> Column:
        """Return the prefix of a turn: the start marker, the escaped role and a newline."""
        escaped_role = _replace(self.escape(role), "\n", _to_char_reference("\n"))
        return concat(lit(self.turn_start), escaped_role, lit("\n"))

    def footer(self) -> Column:
        """Return the suffix of a turn: the end marker and a newline."""
        return lit(f"{self.turn_end}\n")

    def escape(self, text: Column) -> Column:
        for token in ("&#", *self._controls()):
            text = _replace(text, token, _to_char_reference(token[0]) + token[1:])
        return text

    def unescape(self, text: Column) -> Column:
        for character in (*sorted({token[0] for token in self._controls()}), "\n", "&"):
            text = _replace(text, _to_char_reference(character), character)
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into ``(role, text)`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, "\n", 1)
            length = F.length(turn) - F.length(role) - 1 - F.length(self.footer())
            text = substr(turn, F.length(role) + 2, length)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_start}\E"), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss mask span."""

        def extract_span(pages: Column, span: Column) -> Column:
            first_page, last_page = (
                floor(span[field] / _PAGE_CHARS) for field in ("start", "end")
            )
            page_text = concat_ws(
                "", F.slice(pages, first_page + 1, last_page - first_page + 1)
            )
            length = span["end"] - span["start"]
            return self.unescape(
                substr(page_text, span["start"] % _PAGE_CHARS + 1, length)
            )

        # Seeking to a code point is a linear scan, so split long conversations into pages first.
        paged = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        return bind(
            paged,
            lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
        )

    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
