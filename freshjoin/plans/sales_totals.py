"""Persisted sales totals, maintained incrementally as the shop changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructField

from freshjoin.models import SHOP, Frames
from freshjoin.models.columns import (
    LONG,
    REVENUE,
    TEXT,
    TIMESTAMP_NTZ,
    optional,
    required,
    make_schema,
)
from freshjoin.operators.impact import join_deltas
from freshjoin.operators.merge import union_all
from freshjoin.operators.writes import get_latest_upserts
from freshjoin.reports.sales import MEASURES, to_sales_facts, totals
from freshjoin.runtime import ScratchSpace
from freshjoin.sources.stored import KeyedTable

BY_CITY_AND_CATEGORY = (optional("city", TEXT), optional("category", TEXT))
BY_HOUR_AND_CATEGORY = (
    optional("hour_start", TIMESTAMP_NTZ),
    optional("category", TEXT),
)

_FINGERPRINT = "concat_ws(':', count(*), sum(hash(to_json(struct(*))))) AS fingerprint"


class BatchConflictError(ValueError):
    """Raised when applying a batch would double-count sales and skipping it would lose some."""


class SalesTotals:
    """Persisted totals per group, updated incrementally from numbered batches of deltas.

    The batch number and an input fingerprint are committed atomically with the sums, so a batch is
    never applied twice or mistaken for a different batch with the same number.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimensions: Sequence[StructField]
    ):
        self._groups = [field.name for field in dimensions]
        batch_fields = (required("batch_no", LONG), required("batch_input", TEXT))
        schema = make_schema(
            *dimensions, *MEASURES, required("revenue_change", REVENUE), *batch_fields
        )
        self._table = KeyedTable(spark, path, schema, self._groups)

    def read(self) -> DataFrame:
        """Return the totals for every group that has ever had an order line."""
        return self._table.read().select(*self._groups, *MEASURES.names)

    def read_with_change(self, batch_no: int) -> DataFrame:
        """Return the totals with the `revenue_change` from the latest batch, `batch_no`."""
        change = when(col("batch_no") == batch_no, col("revenue_change")).otherwise(0)
        totals_df = self._table.read().withColumn("revenue_change", change)
        return totals_df.drop("batch_no", "batch_input")

    def add(
        self, facts: DataFrame, batch_no: int, made_from: DataFrame | None = None
    ) -> None:
        """Add `build_sales_facts` rows, skipping a replay of the last batch.

        Only the affected groups are written.

        Args:
            made_from: the input fingerprinted to detect a replay; defaults to the batch's sums.

        Raises:
            BatchConflictError: if `batch_no` is below the last one, or was used for another input.
        """
        stored = self._table.read()
        with ScratchSpace(self._table.spark) as scratch:
            sums, metrics = scratch.measure(
                facts.groupBy(self._groups).agg(*totals()), _FINGERPRINT
            )
            if made_from is not None:
                metrics = made_from.selectExpr(_FINGERPRINT).first()
            batch = {"batch_no": batch_no, "batch_input": metrics["fingerprint"]}
            if self._table.exists() and _is_replayed_batch(stored, batch):
                return
            change = F.sum(when(col("batch_no").isNull(), coalesce("revenue", lit(0))))
            merged = union_all([stored, sums]).groupBy(self._groups)
            merged = merged.agg(*totals(), change.alias("revenue_change"))
            batch_cols = {name: lit(value) for name, value in batch.items()}
            self._table.upsert(
                merged.filter("revenue_change IS NOT NULL").withColumns(batch_cols)
            )

    def add_writes(self, before: Frames, writes: DataFrame, batch_no: int) -> None:
        """Update the totals with inserts and updates made since the `before` snapshot of the shop.

        Each affected order line is retracted with its old values and added with its new ones,
        which also handles lines that change group, are new, or no longer join.
        """
        with ScratchSpace(self._table.spark) as scratch:
            upserts = scratch.keep(get_latest_upserts(SHOP, writes))
            deltas = join_deltas(SHOP, before, upserts, scratch)
            self.add(to_sales_facts(deltas, col("weight")), batch_no, made_from=upserts)


def _is_replayed_batch(stored: DataFrame, batch: dict[str, int | str]) -> bool:
    (last_batch,) = stored.agg(F.max(struct(*batch))).first()
    if last_batch.batch_no >= batch["batch_no"] and last_batch.asDict() != batch:
        raise BatchConflictError(
            f"batch {batch['batch_no']} is no repeat of batch {last_batch.batch_no}, the last one"
            " that was added; a stream with a new checkpoint needs new totals"
        )
    return last_batch.asDict() == batch
