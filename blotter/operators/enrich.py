"""Attach the offence class to each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every task instead of
# shuffling the incidents. The code table has a few hundred rows.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(dimension: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether the dimension has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return dimension.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(dimension: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The dimension with a broadcast hint when it is proven small, else unchanged."""
    return F.broadcast(dimension) if fits_broadcast(dimension, max_rows) else dimension


def lookup_join(facts: DataFrame, dimension: DataFrame, key: str,
                max_broadcast_rows: int = BROADCAST_MAX_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Left join facts to a keyed dimension; facts without a match keep NULLs.

    The dimension is broadcast only when its row count is proven to be within
    ``max_broadcast_rows`` (pass ``broadcast`` to reuse an earlier check);
    otherwise the planner's shuffle join is used. NULL keys never match, so
    they are dropped from the dimension first.
    """
    dim = dimension.where(F.col(key).isNotNull())
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        dim = F.broadcast(dim)
    return facts.join(dim, key, "left")


def enrich(incidents: DataFrame, dimension: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Incidents with ``index_code`` and both descriptions of their code.

    The code must equal the dimension key as exact text, case included.
    Unknown and NULL codes keep the incident with NULL attributes.
    """
    dim = dimension.select("code", "index_code", "primary_description", "secondary_description")
    joined = lookup_join(incidents, dim, "code", broadcast=broadcast)
    return joined.select(*incidents.columns, "index_code", "primary_description", "secondary_description")
