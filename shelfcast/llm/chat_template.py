"""The standard chat template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.

Text is escaped to prevent turn injection. A control token, from this template or the common ``[INST]`` format,
gets a backslash after its first character, as in ``<\\/s>``. A token that already has backslashes there gets one
more, so escaping is always reversible.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_AFTER_ANGLE = r"\\*(?:\||/?s>|</?SYS>>)"
_AFTER_BRACKET = r"\\*/?INST\]"
_CONTROL_TOKEN_PATTERN = re.compile(rf"<(?={_AFTER_ANGLE})|\[(?={_AFTER_BRACKET})")
_ESCAPE_PATTERN = re.compile(
    rf"\\(?:(?<=<\\)(?={_AFTER_ANGLE})|(?<=\[\\)(?={_AFTER_BRACKET}))"
)


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return (
        _CONTROL_TOKEN_PATTERN.sub(r"\g<0>\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub("", text)


def render(turns: Sequence[Turn]) -> str:
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}" for role, text in turns
    )


def parse(rendered: str) -> list[Turn]:
    """Parse the output of ``render`` back into the original turns."""
    blocks = (
        block.removesuffix(TURN_END).partition("\n")
        for block in rendered.split(TURN_START)[1:]
    )
    return [Turn(unquote(role), unescape(text)) for role, _, text in blocks]
