"""Registry of the reports available from the command line."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from freshjoin.cli.places import Places
from freshjoin.models import CHAIN, SHOP, Frames
from freshjoin.plans.analytics import find_missed_changes
from freshjoin.plans.capture import find_uncaptured_rows
from freshjoin.plans.joined import detect_drift
from freshjoin.plans.order_sync import preview_sync
from freshjoin.reports import checks, impact, orders, queue, sales
from freshjoin.reports.forecast import HOURS_PER_WEEK, forecast_hourly_events


class ReportInputs:
    """Input data for reports, loaded lazily when a report requests it."""

    def __init__(self, resolver: Places, now: datetime):
        self.now = now
        self._places = resolver

    def shop(self) -> Frames:
        return self._places.source(SHOP).read()

    def chain(self) -> Frames:
        return self._places.source(CHAIN).read()

    def lines(self) -> DataFrame:
        return self._places.target(SHOP).read()

    def view(self) -> DataFrame:
        return self._places.target(CHAIN).read()

    def events(self) -> DataFrame:
        return self._places.queue().read()

    def backlog(self) -> DataFrame:
        return self._places.queue().pending()

    def cursor(self) -> datetime:
        return self._places.warehouse.sync_state().cursor()

    def next_sync(self) -> DataFrame:
        state = self._places.warehouse.sync_state()
        return preview_sync(self._places.source(SHOP), state, self.now)

    def runs(self) -> DataFrame:
        return self._places.warehouse.sync_state().runs()


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "sync-runs": ReportInputs.runs,
    "sync-preview": ReportInputs.next_sync,
    "sync-causes": lambda inputs: orders.count_change_causes(
        inputs.shop(), inputs.cursor()
    ),
    "sync-fanout": lambda inputs: orders.compute_change_fanout(
        inputs.shop(), inputs.cursor()
    ),
    "sync-misses": lambda inputs: find_missed_changes(inputs.shop(), inputs.lines()),
    "join-losses": lambda inputs: orders.find_unmatched_rows(inputs.shop()),
    "daily-revenue": lambda inputs: sales.compute_daily_revenue(inputs.shop()),
    "top-products": lambda inputs: sales.get_top_products_by_city(inputs.shop()),
    "shop-hot-keys": lambda inputs: checks.find_hot_keys(SHOP, inputs.shop()),
    "chain-hot-keys": lambda inputs: checks.find_hot_keys(CHAIN, inputs.chain()),
    "subtree-sizes": lambda inputs: impact.compute_subtree_sizes(inputs.chain()),
    "view-drift": lambda inputs: detect_drift(CHAIN, inputs.chain(), inputs.view()),
    "view-staleness": lambda inputs: impact.compute_staleness_by_root(
        inputs.chain(), inputs.backlog()
    ),
    "refresh-size": lambda inputs: impact.estimate_refresh_size(
        inputs.chain(), inputs.backlog()
    ),
    "impacted-leaves": lambda inputs: impact.summarize_impacted_leaves(
        inputs.chain(), inputs.backlog()
    ),
    "impact-per-event": lambda inputs: impact.compute_event_fanout(
        inputs.chain(), inputs.backlog()
    ),
    "impact-per-batch": lambda inputs: impact.compute_work_per_batch(
        inputs.chain(), inputs.backlog()
    ),
    "capture-gaps": lambda inputs: find_uncaptured_rows(
        CHAIN, inputs.chain(), inputs.events()
    ),
    "changed-rows": lambda inputs: queue.summarize_changed_rows(
        CHAIN, inputs.chain(), inputs.backlog()
    ),
    "backlog": lambda inputs: queue.backlog(inputs.events()),
    "backlog-by-hour": lambda inputs: queue.compute_hourly_backlog(inputs.events()),
    "overtaken-events": lambda inputs: queue.find_out_of_order_events(inputs.events()),
    "rows-by-day": lambda inputs: queue.estimate_daily_distinct_rows(inputs.events()),
    "delay-by-day": lambda inputs: queue.estimate_daily_delay(inputs.events()),
    "load-forecast": lambda inputs: forecast_hourly_events(
        inputs.events(), inputs.now, HOURS_PER_WEEK
    ),
}
