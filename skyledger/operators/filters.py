"""Row filters that support predicate pushdown to the Parquet scan."""

from datetime import datetime
from operator import ge, le

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.functions import clock
from skyledger.sources.store import DAY_COLUMN

ALL_CITIES = ""


def filter_by_time_range(
    observations: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the rows whose ``timestamp_utc`` is between ``start`` and ``end``, inclusive.

    ``None`` leaves that side unbounded. Rows read from a store are also filtered on the day
    column to enable partition pruning.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is None:
            continue
        observations = observations.filter(
            compare(col("timestamp_utc"), clock.timestamp_lit(bound))
        )
        if DAY_COLUMN in observations.columns:
            day = lit(clock.as_utc(bound).date())
            observations = observations.filter(
                compare(col(DAY_COLUMN).try_cast("date"), day)
            )
    return observations


def filter_by_cities(observations: DataFrame, city_names: str) -> DataFrame:
    """Filter by a '|'-delimited list of exact city names; an empty string selects all cities."""
    if city_names == ALL_CITIES:
        return observations
    return observations.filter(col("city_name").isin(city_names.split("|")))
