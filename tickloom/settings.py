"""Business rules shared by batch and streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Settings:
    """Settings for tick validation, bar aggregation and anomaly detection.

    Attributes:
        bar_width: Duration of a bar. Windows are aligned to the epoch.
        lateness: Watermark delay, i.e. how far a streamed tick may lag the latest event time.
        price_threshold: Absolute percent change at which a bar is flagged as a price anomaly.
        volume_threshold: Multiple of the symbol's mean volume at which a bar is flagged as a volume anomaly.
        finite_prices: Whether validation rejects NaN and infinity, which Spark treats as greater than zero.
    """

    bar_width: timedelta = timedelta(minutes=1)
    lateness: timedelta = timedelta(minutes=10)
    price_threshold: float = 1.0
    volume_threshold: float = 3.0
    finite_prices: bool = True

    def __post_init__(self) -> None:
        if self.bar_width <= timedelta(0):
            raise ValueError(f"bar_width must be positive, got {self.bar_width}")
        if self.lateness < timedelta(0):
            raise ValueError(f"lateness must not be negative, got {self.lateness}")
        if not (self.price_threshold > 0 and self.volume_threshold > 0):
            raise ValueError("anomaly thresholds must be positive")


DEFAULTS = Settings()
