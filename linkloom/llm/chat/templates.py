"""Chat templates: turn markers, and escaping that prevents control token injection.

A control token inside a text is escaped with a backslash after its first character, so ``</s>``
becomes ``<\\/s>``. If it already has backslashes there, one more is added, which keeps escaping
reversible. All other text, including other backslashes, is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import permutations
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc

_QUOTED_NAME_PATTERN = "[A-Za-z0-9_.~%-]*"


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: ``begin``, followed by a header, text and footer for each turn.

    ``own_marks`` maps roles to their role-specific header and footer. Other roles fall back to
    ``named_marks``, with the percent-encoded role name and a newline after the header. Every marker
    must start with a token in ``controls``; only ``begin`` and one role's header may be empty.
    """

    controls: tuple[str, ...]
    named_marks: tuple[str, str]
    own_marks: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    begin: str = ""

    def __post_init__(self) -> None:
        if problem := next(self._ambiguities(), None):
            raise ValueError(f"the template could not be read back: {problem}")

    def marks(self, role: str) -> tuple[str, str]:
        """Return the turn header and footer for ``role``."""
        header, footer = self.named_marks
        return self.own_marks.get(role) or (f"{header}{quote(role, safe='')}\n", footer)

    def escaped(self, texts: pa.Array) -> pa.Array:
        """Escape every control token in ``texts``."""
        for first_char, suffixes in self._rests.items():
            texts = pc.replace_substring_regex(
                texts, rf"({first_char})(\\*{suffixes})", r"\1\\\2"
            )
        return texts

    def unescaped(self, text: str) -> str:
        """Reverse :meth:`escaped` to recover the original text."""
        return self._escapes.sub("", text) if "\\" in text else text

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and unescaped text of each turn."""
        pos = len(self.begin) if formatted.startswith(self.begin) else 0
        while pos < len(formatted):
            header = self._header.match(formatted, pos)
            footer = header and self._control.search(formatted, header.end())
            role = header and self._roles.get(header[0], unquote(header["name"] or ""))
            if not footer or not formatted.startswith(
                self.marks(role)[1], footer.start()
            ):
                raise ValueError(f"no whole turn starts at character {pos}")
            yield role, self.unescaped(formatted[header.end() : footer.start()])
            pos = footer.start() + len(self.marks(role)[1])

    @cached_property
    def _rests(self) -> dict[str, str]:
        """Map each control token's first character to its possible suffixes, both as regexes."""
        return {
            re.escape(first_char): _build_alternation(
                token[1:] for token in self.controls if token[0] == first_char
            )
            for first_char in sorted({token[0] for token in self.controls})
        }

    @cached_property
    def _escapes(self) -> re.Pattern:
        patterns = (
            rf"(?<={first_char})\\(?=\\*{suffixes})"
            for first_char, suffixes in self._rests.items()
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(_build_alternation(self.controls))

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {header: role for role, (header, _) in self.own_marks.items()}

    @cached_property
    def _header(self) -> re.Pattern:
        named_header = (
            rf"{re.escape(self.named_marks[0])}(?P<name>{_QUOTED_NAME_PATTERN})\n"
        )
        return re.compile(
            f"{named_header}|{_build_alternation(self._roles)}"
            if self._roles
            else named_header
        )

    def _ambiguities(self) -> Iterator[str]:
        if not self.controls or any(
            len(token) < 2 or "\\" in token for token in self.controls
        ):
            yield "control strings need two characters or more, and no backslash"
        first_chars = {token[0] for token in self.controls}
        if any(
            first_chars & set(token[1:]) for token in self.controls
        ) or _has_prefix_conflict(self.controls):
            yield "control strings can overlap"
        headers, footers = zip(self.named_marks, *self.own_marks.values())
        start_markers = [marker for marker in (self.begin, *headers) if marker]
        for marker in (headers[0], *start_markers, *footers):
            if not self._control.match(marker) or first_chars & set(
                self._control.sub("", marker)
            ):
                yield f"{marker!r} must start with a control string, and hold no part of one"
        if _has_prefix_conflict(start_markers) or headers.count("") > 1:
            yield "two headers start alike"


def _build_alternation(texts: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(texts, key=len, reverse=True)))})"


def _has_prefix_conflict(texts: Iterable[str]) -> bool:
    return any(text.startswith(prefix) for text, prefix in permutations(texts, 2))


# Two common chat formats for instruction-tuned models.
INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
    ),
    named_marks=("[ROLE]", "[/ROLE]"),
    own_marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    begin="<s>",
)
CHAT_MARKUP = ChatTemplate(
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    named_marks=("<|im_start|>", "<|im_end|>\n"),
)
TEMPLATES = {"instruct": INSTRUCT, "chat-markup": CHAT_MARKUP}
