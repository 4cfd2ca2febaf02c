"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a salt and the row id. Unlike `rand(seed)`, it does not
depend on partitioning, so a retried task generates the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, lit, pmod, xxhash64

CENT = Decimal("0.01")


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns keyed by `row_id`. Different salts give independent values."""

    seed: int
    row_id: str = "id"

    def number(self, salt: str) -> Column:
        """Generate a uniform 64-bit integer, usable as a random sort key."""
        return xxhash64(lit(f"{self.seed}:{salt}"), col(self.row_id).cast("long"))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Generate a uniform integer between `low` and `high`, inclusive."""
        return pmod(self.number(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Select one of `options` uniformly at random."""
        return element_at(
            lit(list(options)), self.integer(salt, 1, len(options)).cast("int")
        )

    def amount(self, salt: str, low: Decimal, high: Decimal) -> Column:
        """Generate a uniform monetary amount between `low` and `high`, in whole cents."""
        cents = self.integer(salt, int(low / CENT), int(high / CENT))
        return (cents * lit(CENT)).cast("decimal(18,2)")
