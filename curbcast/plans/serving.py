"""Serve multiple dashboard requests from a single read of the forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from curbcast.operators.dashboard import Dashboard
from curbcast.sources.scratch import materialize
from curbcast.sources.tables import Table


class DashboardSession:
    """A snapshot of the forecast and zone tables that changes only on :meth:`refresh`.

    The snapshot is materialized in the scratch folder and cached on the executors, so neither a request nor a lost
    executor triggers a reread of the tables. Use the session as a context manager to release the cache.
    """

    def __init__(self, forecast: Table, zones: Table) -> None:
        self._forecast, self._zones = forecast, zones
        self._served = self._snapshot()

    def __enter__(self) -> DashboardSession:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()

    def request(
        self,
        zone_names: Sequence[str] = (),
        boroughs: Sequence[str] = (),
        start: date | None = None,
        end: date | None = None,
    ) -> Dashboard:
        """Filter the snapshot with :meth:`Dashboard.select`. The result is unaffected by later refreshes."""
        return self._served.select(zone_names, boroughs, start, end)

    def refresh(self) -> None:
        """Reload the tables. On failure, the session keeps its current snapshot."""
        snapshot = self._snapshot()
        self._release()
        self._served = snapshot

    def _snapshot(self) -> Dashboard:
        dashboard = Dashboard.of(self._forecast.read(), self._zones.read())
        return Dashboard(
            materialize(dashboard.demand).persist(),
            materialize(dashboard.zones).persist(),
        )

    def _release(self) -> None:
        self._served.demand.unpersist()
        self._served.zones.unpersist()
