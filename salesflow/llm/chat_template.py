"""Chat template for rendering and parsing turns and their typed parts.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Every special token starts with ``<|``, so
text is escaped by adding a backslash between any ``<`` and ``|`` separated by zero or more backslashes.
This prevents text from injecting turns or attachments. Removing that backslash restores the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Each turn adds two special tokens and two newlines.
_TURN_OVERHEAD_TOKENS = 4


@dataclass(frozen=True)
class TokenCosts:
    """A model's token costs for each part type. Text defaults to one token per word."""

    count_text: Callable[[str], int] = lambda text: len(text.split())
    patch_pixels: int = 28
    unsized_image: int = 256
    per_audio_second: int = 25
    per_document_page: int = 768


class Segment(NamedTuple):
    """A segment of formatted text. Attachment placeholders also carry a ``kind`` and ``uri``."""

    text: str
    n_tokens: int
    kind: str | None = None
    uri: str | None = None


class PartVisitor:
    """Converts typed parts to segments by dispatching to ``visit_<type>`` methods.

    Subclass to support more types. Untyped parts are treated as text, and unknown types become a one-token
    ``file``. Missing or non-positive sizes fall back to the base cost for the part type.
    """

    def __init__(self, costs: TokenCosts = TokenCosts()):
        self.costs = costs

    def frame(self, role: str | None) -> tuple[Segment, Segment]:
        """Return the prefix and suffix segments that wrap a turn's content."""
        role = quote(role or "", safe="")
        n_tokens = _TURN_OVERHEAD_TOKENS + self.costs.count_text(role)
        return Segment(f"{TURN_START}{role}\n", n_tokens), Segment(f"{TURN_END}\n", 0)

    def flatten(self, parts: list[dict | None] | None) -> Iterator[Segment]:
        """Yield a turn's content segments in order, skipping null parts."""
        groups = groupby(
            filter(None, parts or []), lambda part: part.get("type") or "text"
        )
        for index, (kind, group) in enumerate(groups):
            if kind == "text":
                # Merge adjacent text parts before escaping, since a special token could be split across them.
                group = [
                    {
                        "text": "".join(part.get("text") or "" for part in group),
                        "before": "" if index else "\n",
                    }
                ]
            yield from map(getattr(self, f"visit_{kind}", self.visit_file), group)

    def visit_text(self, part: dict) -> Segment:
        """Escape the text and count the tokens it adds, allowing for merges with the role's newline in ``before``."""
        text = escape(part["text"])
        prefix = part.get("before", "")
        return Segment(
            text, self.costs.count_text(prefix + text) - self.costs.count_text(prefix)
        )

    def visit_image(self, part: dict) -> Segment:
        cols, rows = (
            math.ceil(_get_dimension(part, dim) / self.costs.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, cols * rows or self.costs.unsized_image)

    def visit_audio(self, part: dict) -> Segment:
        return self.placeholder(
            "audio",
            part,
            math.ceil(_get_dimension(part, "seconds") * self.costs.per_audio_second),
        )

    def visit_document(self, part: dict) -> Segment:
        """Return a document placeholder whose token count covers both pages and extracted text."""
        page_tokens = (
            math.ceil(_get_dimension(part, "pages")) or 1
        ) * self.costs.per_document_page
        return self.placeholder(
            "document",
            part,
            page_tokens + self.costs.count_text(part.get("text") or ""),
        )

    def visit_file(self, part: dict) -> Segment:
        return self.placeholder("file", part, 1)

    def placeholder(self, kind: str, part: dict, n_tokens: int) -> Segment:
        """Build the placeholder segment that a data loader replaces with the attachment's tokens."""
        return Segment(f"<|{kind}|>", max(n_tokens, 1), kind, part.get("uri"))


def escape(text: str) -> str:
    """Escape any sequence that could start a special token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in the formatted text."""
    for turn in formatted_text.split(f"{TURN_END}\n")[:-1]:
        role, _, content = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), unescape(content)


def _get_dimension(part: dict, name: str) -> float:
    size = part.get(name) or 0
    return size if 0 < size < math.inf else 0
