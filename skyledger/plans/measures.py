"""Extend the observations schema with measures that the API returns but were never stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from skyledger.functions.evaluation import repartition_if_needed
from skyledger.plans import loading
from skyledger.plans.hourly import FORECASTS
from skyledger.plans.responses import is_ok, with_parsed_body, with_current_fields
from skyledger.schemas import DOUBLE, INT
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from skyledger.sources.tables import OBSERVATIONS

# Fields of a response's ``current`` object that are requested but not stored, keyed by API name.
OPTIONAL_MEASURES = dict(
    is_day=INT,
    precipitation=DOUBLE,
    rain=DOUBLE,
    showers=DOUBLE,
    snowfall=DOUBLE,
    surface_pressure=DOUBLE,
    wind_gusts_10m=DOUBLE,
)


def extend_measures(
    store: Store,
    responses: DataFrame,
    measures: Mapping[str, DataType] = OPTIONAL_MEASURES,
) -> list[str]:
    """Add a column for each missing measure, and return the names of the new columns.

    Rows loaded by the hourly job are backfilled from their source response; other rows get nulls.
    Only partitions with loaded rows are rewritten. Later loads populate the columns directly.
    """
    if not all(
        name.isidentifier() and data_type in (INT, DOUBLE)
        for name, data_type in measures.items()
    ):
        raise ValueError("A measure needs a plain name, and the type int or double.")
    with store.transaction():
        existing_columns = {name.lower() for name in store.read(OBSERVATIONS).columns}
        new_measures = {
            name: data_type
            for name, data_type in measures.items()
            if name.lower() not in existing_columns
        }
        if not new_measures:
            return []
        loading.claim(store, FORECASTS)
        parsed = with_current_fields(
            with_parsed_body(repartition_if_needed(responses).filter(is_ok())),
            new_measures,
        )
        deduplicated = parsed.select("response_id", *new_measures).dropDuplicates(
            ["response_id"]
        )
        updates = materialize(
            deduplicated.join(loading.loaded_ids(store, FORECASTS), "response_id")
        )
        min_id = updates.agg(F.min("id")).first()[0]
        candidates = store.read(OBSERVATIONS).filter(col("id") >= min_id)
        days = OBSERVATIONS.days_of(candidates.join(updates, "id", "left_semi"))
        backfilled = store.read(OBSERVATIONS, days).join(updates, "id", "left")
        store.add_columns(OBSERVATIONS, new_measures)
        store.replace(OBSERVATIONS, backfilled, days)
    return list(new_measures)
