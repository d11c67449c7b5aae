"""Detection rules and their parameters.

Every rule of the screening engine reads its thresholds and windows from one
frozen :class:`Rules` value, so a batch run, a streaming run and the evaluator
can be pointed at the same profile and cannot silently drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

# Reason texts carried by alerts, and the defaults the alert stores fill in.
AMOUNT_REASON = "Unusual Amount Detected"
VELOCITY_REASON = "High Transaction Frequency"
VELOCITY_STORE_DEFAULT_REASON = "High Frequency Transactions Detected"

# Names of the three topics the streaming detector writes.
VELOCITY_TOPIC = "fraud-alert-hf"
AMOUNT_TOPIC = "fraud-alerts"
VALID_TOPIC = "valid-transactions"


@dataclass(frozen=True)
class Rules:
    """Parameters of the amount rule and the velocity ("high frequency") rule.

    amount_threshold: an amount strictly above it is an alert, at or below it is valid.
    max_count: a user with more than this many transactions in one window is alerted.
    batch_window: tumbling window of the batch detector and of the truth labels.
    stream_window: tumbling window of the streaming detector.
    watermark_delay: how long the streaming detector waits for late events.
    """

    amount_threshold: float = 90000.0
    max_count: int = 3
    batch_window: str = "5 minutes"
    stream_window: str = "15 minutes"
    watermark_delay: str = "15 minutes"


DEFAULT_RULES = Rules()


def interval_seconds(text: str) -> int:
    """Seconds in a simple interval such as '5 minutes', '6 hours' or '30 seconds'."""
    number, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(number) * scale
