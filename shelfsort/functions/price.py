"""Price transforms: natural log, then min-max scaling with bounds fitted once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_price(col: Column | str) -> Column:
    """ln(price); null for a null, zero or negative price (Spark's ln already gives null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.ln(c))


@dataclass(frozen=True)
class PriceScaler:
    """Fitted bounds of ln(price). Both null when no positive price was seen."""

    lo: float | None
    hi: float | None

    @staticmethod
    def fit(df: DataFrame, col: str = "price") -> "PriceScaler":
        # One partial + final aggregation; only two numbers reach the driver.
        row = df.agg(F.min(log_price(col)).alias("lo"), F.max(log_price(col)).alias("hi")).first()
        return PriceScaler(row["lo"], row["hi"])

    def column(self, col: Column | str = "price") -> Column:
        """(ln(price) - lo) / (hi - lo) as float; null when undefined. Not clipped."""
        if self.lo is None or self.hi is None or self.hi == self.lo:
            return F.lit(None).cast("float")
        lo, span = F.lit(float(self.lo)), F.lit(float(self.hi) - float(self.lo))
        return ((log_price(col) - lo) / span).cast("float")

    def to_dict(self) -> dict:
        return {"lo": self.lo, "hi": self.hi}

    @staticmethod
    def from_dict(d: dict) -> "PriceScaler":
        return PriceScaler(d.get("lo"), d.get("hi"))
