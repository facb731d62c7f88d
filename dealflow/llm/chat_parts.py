"""The typed parts of a chat message, and the visitor that flattens them into text and placeholders."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from dealflow.llm.chat_template import PLACEHOLDERS, escape

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


@dataclass(frozen=True)
class MediaCosts:
    """Model settings that determine how many tokens each type of media placeholder expands to."""

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: float
    height: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


def typed(part: dict | None) -> Text | Image | Audio | Document:
    """Deserialize a message part. A missing type defaults to text, and an unknown type is treated as a document."""
    part = part or {}

    def get_size(field_name: str) -> float:
        return value if (value := part.get(field_name)) and 0 < value < math.inf else 0

    match part.get("type") or "text":
        case "text":
            return Text(part.get("text") or "")
        case "image":
            return Image(part.get("uri"), get_size("width"), get_size("height"))
        case "audio":
            return Audio(part.get("uri"), get_size("seconds"))
        case _:
            return Document(part.get("uri"), get_size("pages"))


class Flattener:
    """Builds a formatted string from markers and parts, tracking attachments, loss spans and the token count.

    A marker counts as one token. An attachment counts as its expanded length, or one token if its size is unknown.
    """

    def __init__(self, count_tokens: Callable[[str], int], costs: MediaCosts):
        self._count_tokens = count_tokens
        self._costs = costs
        self._output = []
        self._pending = []
        self._in_loss = False
        self.length = 0
        self.n_tokens = 0
        self.attachments = []
        self.loss_spans = []

    def visit_text(self, part: Text) -> None:
        """Buffer text so adjacent parts are escaped together, because a special token could span them."""
        self._pending.append(part.text)

    def visit_image(self, part: Image) -> None:
        patch_cols, patch_rows = (
            math.ceil(pixels / self._costs.patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            min(patch_cols * patch_rows, self._costs.max_image_tokens),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, part.seconds * self._costs.tokens_per_second)

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, part.pages * self._costs.tokens_per_page)

    def mark(
        self, marker: str, *, in_loss: bool = False, then_in_loss: bool = False
    ) -> None:
        """Append a marker. `in_loss` includes it in the loss, and `then_in_loss` includes the text that follows."""
        if text := escape("".join(self._pending)):
            self._append(text, self._count_tokens(text), self._in_loss)
        self._append(marker, 1, in_loss)
        self._pending, self._in_loss = [], then_in_loss

    def text(self) -> str:
        """Return the formatted output up to and including the last marker."""
        return "".join(self._output)

    def _attach(self, media_type: str, uri: str | None, n_tokens: float) -> None:
        n_tokens = max(math.ceil(n_tokens), 1)
        self.mark(PLACEHOLDERS[media_type], then_in_loss=self._in_loss)
        self.n_tokens += n_tokens - 1
        start = self.length - len(PLACEHOLDERS[media_type])
        self.attachments.append(
            {"type": media_type, "uri": uri, "start": start, "n_tokens": n_tokens}
        )

    def _append(self, text: str, n_tokens: int, in_loss: bool) -> None:
        if in_loss:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._output.append(text)
        self.length += len(text)
        self.n_tokens += n_tokens
