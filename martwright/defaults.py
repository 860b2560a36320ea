"""Fixed seed and run time that make the built-in queries reproducible."""

from datetime import datetime

SEED = 42
RUN_TIME = datetime(2026, 7, 1, 2, 0)
TODAY = RUN_TIME.date()
