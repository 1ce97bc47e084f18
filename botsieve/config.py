"""Detection parameters shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectionParams:
    """Parameters of both detection policies.

    threshold: requests per window that flag an IP. The event-time policy
        flags at ``>= threshold``; the per-batch policy at ``> threshold``.
    window_seconds: tumbling window size.
    watermark_seconds: how far behind the highest event time the streaming
        detector still accepts rows.
    ttl_seconds: how long a blocklist entry stays live after its last write.
    batch_seconds: arrival-batch length of the per-batch policy.
    click_type: the one ``event_type`` value that counts as a click.
    """

    threshold: int = 20
    window_seconds: int = 10
    watermark_seconds: int = 10
    ttl_seconds: int = 600
    batch_seconds: int = 10
    click_type: str = "click"

    def __post_init__(self) -> None:
        for name in ("threshold", "window_seconds", "ttl_seconds", "batch_seconds"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.watermark_seconds < 0:
            raise ValueError("watermark_seconds must not be negative")

    @property
    def ttl_batches(self) -> int:
        """Batches a per-batch flag stays live: ``(b - f) * batch < ttl``."""
        return (self.ttl_seconds - 1) // self.batch_seconds + 1


DEFAULTS = DetectionParams()
