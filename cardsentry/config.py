"""Rule parameters and fixed names shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Rule names, in the order in which fired rules are listed.
HIGH_VALUE = "high_value"
FREQUENT = "frequent_transaction"
LOCATION_CHANGE = "location_change"
RULE_ORDER = (HIGH_VALUE, FREQUENT, LOCATION_CHANGE)

# State key of messages that carry no card id.
UNKNOWN_CARD = "UNKNOWN"

# Defaults used when a raw message lacks an amount or a limit.
DEFAULT_VALUE = 0.0
DEFAULT_LIMIT = 1e12

# Mean earth radius used by the great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0

# The ten fields that a later delivery of a scored transaction overwrites.
MUTABLE_FIELDS = (
    "producer_ts_ms",
    "proc_ts_ms",
    "card_id",
    "user_id",
    "latitude",
    "longitude",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
    "anomaly",
)


@dataclass(frozen=True)
class RuleConfig:
    """Settings of the three per-card rules.

    A window, threshold or distance of zero or less switches its rule off.
    ``split_ms`` is the time span of one slice of a card's history in batch
    scoring; slices let one busy card spread over many tasks.  It is raised to the
    rules' longest window when smaller.  Events of one such window are read twice per
    slice, so it should be several times as long.
    """

    freq_window_sec: int = 60
    freq_threshold: int = 6
    loc_distance_km: float = 1500.0
    loc_window_min: int = 15
    split_ms: int = 14_400_000

    @property
    def freq_on(self) -> bool:
        return self.freq_window_sec > 0 and self.freq_threshold > 0

    @property
    def loc_on(self) -> bool:
        return self.loc_distance_km > 0 and self.loc_window_min > 0

    @property
    def freq_window_ms(self) -> int:
        return int(self.freq_window_sec) * 1000

    @property
    def loc_window_ms(self) -> int:
        return int(self.loc_window_min) * 60_000

    @property
    def slice_ms(self) -> int:
        return max(int(self.split_ms), self.freq_window_ms, 1)
