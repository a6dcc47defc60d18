"""Serialize a conversation to a single text, escaping content so that it can't be mistaken for a turn delimiter."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, the role, `separator`, the text and `closing`.

    These three delimiters and the `reserved` strings, which a tokenizer may also treat as control tokens, are escaped
    in roles and texts by replacing their first character with a numeric character reference: `</s>` becomes `&#60;/s>`.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        is_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]&#;]+[>\]]", text)
            for text in self.control_strings
        )
        if not is_bracketed or len({self.opening, self.separator, self.closing}) != 3:
            raise ValueError(
                "Control strings must differ and look like <name> or [name], so that none can overlap."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: str) -> str:
        """Escape the control strings in `text`. Any existing `&#` is escaped too, which keeps this reversible."""
        return self._unsafe.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def turn(self, role: str, text: str) -> tuple[str, str, str]:
        """Format a turn as `(prefix, escaped text, suffix)`."""
        return (
            f"{self.opening}{self.escape(role)}{self.separator}",
            self.escape(text),
            self.closing,
        )

    def read(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation and yield the role and text of each turn."""
        for turn in formatted_text.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _unsafe(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ("&#", *self.control_strings))))
