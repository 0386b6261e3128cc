"""Provider client protocol and its request and response types."""

import json
from collections.abc import Iterable
from typing import Any, Protocol


class RecipientBatch(list):
    """A list of recipient dicts for one batch, identified by ``batch_no``.

    ``called_at`` is the time of the current call on the sender's clock, in seconds since the epoch.

    Each recipient has the six audience fields and an ``idempotency_key``. The key is stable for a
    given renter, campaign and run date, so the provider can deduplicate messages.
    """

    def __init__(self, batch_no: int, recipients: Iterable[dict[str, Any]]):
        super().__init__(recipients)
        self.batch_no = batch_no
        self.called_at: float | None = None


class Response(Protocol):
    """A provider response. The ``text`` attribute, if present, is used as the raw body."""

    status_code: int

    def json(self) -> Any:
        """Return the decoded body."""


class Client(Protocol):
    """A connection to the provider. Each sending task creates its own and calls it sequentially."""

    def send_batch(self, campaign_id: str, recipients: RecipientBatch) -> Response:
        """Send one batch. An exception means that no response was received."""


def get_response_body(response: Response) -> str | None:
    """Return the response body, or None if unreadable; only the status determines the outcome."""
    try:
        text = getattr(response, "text", None)
        return (
            text if isinstance(text, str) else json.dumps(response.json(), default=str)
        )
    except Exception:
        return None
