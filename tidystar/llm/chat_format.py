r"""A text template for chat turns that can be taken apart again.

A turn reads ``<turn:role>text</turn>`` and a line break.  Inside roles and texts a backslash is
doubled, and one is put into every ``<turn:`` and ``</turn>`` after its first character, so
neither mark ever appears in them.
"""

from __future__ import annotations

import re

_MARKS = re.compile(r"\\|(?<=<)(?=turn:|/turn>)")
_ROLE_MARKS = re.compile(r"[\\>]|(?<=<)(?=turn:|/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn:((?:[^\\>]|\\.)*)>(.*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARKS.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """The opening mark, the escaped text and the closing mark of a turn."""
    return "<turn:" + _ROLE_MARKS.sub(r"\\\g<0>", role) + ">", escape(text), "</turn>\n"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)
