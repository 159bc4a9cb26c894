"""The default chat template, whose output can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


# Control strings: the start-of-conversation token, the text delimiters for each standard role, and, for custom roles,
# the role name delimiters and the end-of-turn token.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(token for pair in ROLE_DELIMITERS.values() for token in pair),
    ROLE_START,
    ROLE_END,
    TURN_END,
)

# The only context a turn's output depends on is whether another turn precedes it.
LOOK_BACK = 1

# Matches a control string's first character plus any backslashes between it and the rest of the string.
_ESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(control[0])}\\*(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_START = {start: role for role, (start, _) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    r"""Escape each control string with a backslash, as in ``<\/s>``. Already escaped ones get an extra backslash.

    All other text, including backslashes, is unchanged.
    """
    return (
        _ESCAPE_PATTERN.sub(lambda match: match[0] + "\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: match[0].removesuffix("\\"), text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as one string, escaping any control strings in its roles and texts."""
    pieces = [BOS_TOKEN]
    for role, text in turns:
        start, end = ROLE_DELIMITERS.get(role) or (
            ROLE_START + escape(role) + ROLE_END,
            TURN_END,
        )
        pieces += start, escape(text), end
    return "".join(pieces)


def parse(formatted: str) -> list[Turn]:
    """Parse turns from the output of :func:`render`, or from any substring of it made up of complete turns."""
    pieces = _CONTROL_PATTERN.split(formatted)
    turns = []
    custom_role = ""
    for control, content in zip(pieces[1::2], pieces[2::2]):
        if control == ROLE_START:
            custom_role = unescape(content)
        elif control == ROLE_END or control in _ROLE_BY_START:
            turns.append(
                Turn(_ROLE_BY_START.get(control, custom_role), unescape(content))
            )
    return turns
