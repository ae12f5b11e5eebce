"""Daily roster job: list the people currently in space and build a message for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from skyledger.functions import json_values as json
from skyledger.functions.weather import format_nullable
from skyledger.operators.expand import replicate_rows
from skyledger.operators.serial import with_sequential_ids
from skyledger.operators.skew import salted_join
from skyledger.plans.writing import filter_unseen_rows
from skyledger.schemas import BIGINT, BOOLEAN, TIMESTAMP, INT, TEXT, columns
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, Table

# Placeholders, in order: name, craft and greeting.
MESSAGE_TEMPLATE = "%s is currently in space flying on the %s! %s"
GREETING = "Hello! :)"

_HEADCOUNT_FIELDS = dict(number_of_people=INT, used_fallback=BOOLEAN)
RUNS = Table(
    "roster_runs",
    columns(
        response_id=BIGINT,
        run_at=TIMESTAMP,
        **_HEADCOUNT_FIELDS,
        listed=INT,
        skipped=INT
    ),
)
MESSAGES = Table(
    "roster_messages",
    columns(
        response_id=BIGINT,
        position=INT,
        name=TEXT,
        craft=TEXT,
        message=TEXT,
        **_HEADCOUNT_FIELDS
    ),
)
SKIPPED = Table(
    "roster_skipped", columns(response_id=BIGINT, position=INT, element=TEXT)
)


def read_rosters(responses: DataFrame, fallback: DataFrame) -> DataFrame:
    """Parse responses into one row per run, with a ``people`` array and a ``listed`` entry count.

    Each entry has a ``name`` and a ``craft``; invalid entries keep their JSON in ``element``. If
    the API call failed, the array is empty and the counts are set to the fallback row count.
    """
    number = json.value_at(".number")
    people = json.value_at(".people")
    is_integer = schema_of_variant(number) == "BIGINT"
    runs = (
        json.with_parsed_json(responses, when(col("status") < 400, col("body")))
        .select(
            "response_id",
            "run_at",
            when(is_integer, number.try_cast("int")).alias("number_of_people"),
            (number.isNull() | people.isNull()).alias("used_fallback"),
            coalesce(
                transform(json.elements_at(".people"), _parse_entry), array()
            ).alias("people"),
        )
        .dropDuplicates(["response_id"])
    )
    used_fallback = col("used_fallback")
    fallback_count = when(used_fallback, lit(fallback.count()))
    return runs.withColumns(
        {
            "listed": coalesce(fallback_count, size("people")),
            "number_of_people": coalesce(fallback_count, "number_of_people"),
            "people": when(used_fallback, array()).otherwise(col("people")),
        }
    )


def _parse_entry(element: Column) -> Column:
    name, craft = (
        try_variant_get(element, path, "variant") for path in ("$.name", "$.craft")
    )
    has_name, has_craft = (
        json.json_type(node).isin("string", "null") for node in (name, craft)
    )
    return struct(
        name.cast(TEXT).alias("name"),
        craft.cast(TEXT).alias("craft"),
        when(has_name & has_craft, None).otherwise(to_json(element)).alias("element"),
    )


def _fallback_entries(rosters: DataFrame, fallback: DataFrame) -> DataFrame:
    """Pair each failed run with every fallback row. The fallback is never collected, so it can be any size."""
    numbered_fallback, _ = with_sequential_ids(fallback, "position", ["seat"], after=0)
    failed_runs = rosters.filter("used_fallback").select(
        "response_id", "listed", *_HEADCOUNT_FIELDS
    )
    replicated_runs = replicate_rows(failed_runs, "listed").withColumn(
        "position", col("copy").cast(BIGINT)
    )
    joined = salted_join(
        replicated_runs, numbered_fallback, ["position"], ["response_id"]
    )
    return joined.withColumn("position", col("position").cast(INT)).drop("copy", "seat")


def headcounts(rosters: DataFrame) -> DataFrame:
    """Return each run's reported headcount with its ``listed`` and ``skipped`` entry counts."""
    skipped_entries = F.filter("people", lambda entry: entry["element"].isNotNull())
    return rosters.withColumn("skipped", size(skipped_entries)).select(
        *RUNS.schema.names
    )


def _entries(rosters: DataFrame) -> DataFrame:
    exploded = rosters.select("*", posexplode("people").alias("index", "entry"))
    position = (col("index") + 1).alias("position")
    return exploded.select("response_id", position, "entry.*", *_HEADCOUNT_FIELDS)


def build_messages(
    rosters: DataFrame, fallback: DataFrame, greeting: str = GREETING
) -> DataFrame:
    """Build one message per valid entry in each run."""
    name = format_nullable(col("name"))
    craft = format_nullable(col("craft"))
    return (
        _entries(rosters)
        .filter("element IS NULL")
        .unionByName(_fallback_entries(rosters, fallback), allowMissingColumns=True)
        .withColumn(
            "message", format_string(MESSAGE_TEMPLATE, name, craft, lit(greeting))
        )
        .select(*MESSAGES.schema.names)
    )


def run_roster_job(
    store: Store, responses: DataFrame, fallback: DataFrame, greeting: str = GREETING
) -> None:
    """Append the headcounts, messages and skipped elements of all new runs in one transaction."""
    if store.has(RUNS):
        responses = filter_unseen_rows(responses, store.read(RUNS), "response_id")
    rosters = materialize(read_rosters(responses, fallback))
    with store.transaction():
        store.claim(RUNS.name)
        store.append(RUNS, headcounts(rosters))
        store.append(MESSAGES, build_messages(rosters, fallback, greeting))
        store.append(SKIPPED, _entries(rosters).filter("element IS NOT NULL"))
