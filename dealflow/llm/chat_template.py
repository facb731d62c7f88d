"""The chat template for formatted conversations, and its parser.

    <s>[SYS]Be brief.[/SYS][INST]What is this?<|image|>[/INST][ANSWER]A fern.</s>[ROLE]tool[SAYS]42[/ROLE]

Special tokens in message text are escaped by replacing their first character with an entity. Ampersands that would
be parsed as one of these entities are escaped too. All other text, including code and markup, is left unchanged.
"""

import re
from collections.abc import Iterator

BEGIN = "<s>"
ASSISTANT = "assistant"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# For any other role, the role name goes between the first two markers.
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _ENTITIES.items()}
_MARKER_TO_ROLE = {
    start_marker: role for role, (start_marker, _) in TURN_MARKERS.items()
}
_CLOSING_MARKERS = {
    OTHER_ROLE_MARKERS[2],
    *(end_marker for _, end_marker in TURN_MARKERS.values()),
}
_MARKERS = {BEGIN, *OTHER_ROLE_MARKERS, *_MARKER_TO_ROLE, *_CLOSING_MARKERS}


def _compile_alternation(*strings: str) -> re.Pattern:
    return re.compile("(" + "|".join(map(re.escape, sorted(strings))) + ")")


_MARKER_PATTERN = _compile_alternation(*_MARKERS)
_ENTITY_PATTERN = _compile_alternation(*_ENTITY_TO_CHAR)
_RESERVED_PATTERN = _compile_alternation(
    *_MARKERS, *PLACEHOLDERS.values(), *_ENTITY_TO_CHAR
)


def escape(text: str) -> str:
    """Escape special tokens and reserved entities in the text."""
    return _RESERVED_PATTERN.sub(
        lambda match: _ENTITIES[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. Media placeholders are left in the text."""
    chunks = _MARKER_PATTERN.split(formatted)
    role = ""
    for preceding_text, marker in zip(chunks[::2], chunks[1::2]):
        if marker in _CLOSING_MARKERS:
            yield role, unescape(preceding_text)
        else:
            role = _MARKER_TO_ROLE.get(marker) or unescape(preceding_text)
