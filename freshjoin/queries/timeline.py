"""Fixed run timestamps that make the built-in queries reproducible.

The tables are a snapshot, and the write logs cover the three days after it. All times are UTC.
"""

from datetime import datetime

LAST_SYNC_AT = datetime(2025, 6, 27)
SNAPSHOT_AT = datetime(2025, 7, 1)
NEXT_DAY = datetime(2025, 7, 2)
AFTER_WRITES = datetime(2025, 7, 5)
