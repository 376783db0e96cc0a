"""Daily consumer price indices from online shop prices, computed on Spark."""

from pricetide.period import INDEX_PERIOD, Period
from pricetide.session import build_session

__all__ = ["INDEX_PERIOD", "Period", "build_session"]
__version__ = "0.1.0"
