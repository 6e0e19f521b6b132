"""Parse the available billing periods and select the most recent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import bind, cached_expression
from salesflow.functions.compact import finish_draft
from salesflow.functions.payload import (
    as_string,
    as_text,
    first_non_empty,
    is_empty,
    get_member,
    parse_value,
)
from salesflow.functions.responses import fails
from salesflow.functions.text import is_blank
from salesflow.operators.nested import explode_list, with_computed_once
from salesflow.plans.billing.answers import pivot_step_responses
from salesflow.sources.tables import read_table

# Accepted JSON field names for the period list and period attributes, each in order of preference.
LIST_MEMBERS = ("periods", "results", "data")
END_MEMBERS = ("to", "end_date", "date_to", "until", "period_to")
START_MEMBERS = ("from", "start_date", "date_from", "since", "period_from")
KEY_MEMBERS = ("key", "period_key", "id")

_PERIOD_FIELDS_DDL = ", ".join(
    f"`{name}`: variant" for name in (*END_MEMBERS, *START_MEMBERS, *KEY_MEMBERS)
)
_LIST_SCHEMA = f"array<struct<{_PERIOD_FIELDS_DDL}>>"


def with_period_list(answers: DataFrame, body: str) -> DataFrame:
    """Parse the JSON column ``body`` into ``offered``, an array of periods with their key, start and end."""
    parsed = answers.withColumn("offer", parse_value(body))
    return with_computed_once(parsed, offered=_extract_period_list(body)).drop("offer")


@cached_expression
def _extract_period_list(body: str) -> Column:
    """Extract periods from a top-level array, else a known field, else the first field if all are arrays."""
    payload = F.col("offer")
    arrays_by_field = payload.try_cast(f"map<string, {_LIST_SCHEMA}>")
    first_array = F.try_element_at(arrays_by_field, F.get(F.json_object_keys(body), 0))
    periods = F.coalesce(
        payload.try_cast(_LIST_SCHEMA),
        *(get_member(payload, name, _LIST_SCHEMA) for name in LIST_MEMBERS),
        F.when(F.forall(F.map_values(arrays_by_field), F.isnotnull), first_array),
    )
    candidate_fields = (
        F.when(F.isnotnull(get_member(payload, name, "array<variant>")), name)
        for name in LIST_MEMBERS
    )
    list_field = F.coalesce(*candidate_fields, F.get(F.json_object_keys(body), 0))
    list_json = F.coalesce(
        F.try_element_at(F.from_json(body, "map<string, string>"), list_field), body
    )
    raw_periods = F.from_json(list_json, "array<string>")
    return F.transform(
        periods, lambda period, index: _parse_period(period, F.get(raw_periods, index))
    )


def _parse_period(period: Column, raw_json: Column) -> Column:
    """Normalize a period. VARIANT sorts object fields, so object and array keys are read from ``raw_json``."""

    def get_first_nonempty_string(members: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(F.nullif(as_string(period[name]), F.lit("")) for name in members)
        )

    def format_key(key: Column) -> Column:
        key_field = F.coalesce(
            *(F.when(~is_empty(period[name]), name) for name in KEY_MEMBERS)
        )
        key_json = bind(
            F.try_element_at(F.from_json(raw_json, "map<string, string>"), key_field),
            finish_draft,
        )
        return F.coalesce(
            F.when(F.schema_of_variant(key).rlike("^(OBJECT|ARRAY)"), key_json),
            as_text(key),
        )

    key = first_non_empty(*(period[name] for name in KEY_MEMBERS))
    return F.struct(
        bind(key, format_key).alias("period_key"),
        get_first_nonempty_string(START_MEMBERS).alias("period_from"),
        get_first_nonempty_string(END_MEMBERS).alias("period_to"),
        F.coalesce(as_string(key), F.lit("")).alias("sort_key"),
        period.isNotNull().alias("is_object"),
    )


def with_latest_period(answers: DataFrame, body: str) -> DataFrame:
    """Add ``period_outcome``, ``period_count`` and the latest period's ``period_pos`` and ``period_key``."""
    has_key = ~is_blank("winner.period.period_key")
    outcome = (
        F.when(F.isnull("winner"), "no_periods")
        .when(~F.col("winner.period.is_object"), "not_object")
        .when(has_key, "chosen")
        .otherwise("no_key")
    )
    return (
        with_period_list(answers, body)
        .withColumn("winner", F.array_max(F.transform("offered", _period_sort_key)))
        .withColumns(
            {
                "period_outcome": outcome,
                "period_count": F.coalesce(F.array_size("offered"), F.lit(0)),
                "period_pos": F.col("winner.pos"),
                "period_key": F.when(has_key, F.col("winner.period.period_key")),
            }
        )
        .drop("offered", "winner")
    )


def _period_sort_key(period: Column, pos: Column) -> Column:
    """Build a sort key that ranks periods with an end date highest, then those with only a start date.

    Undated periods rank lowest, ordered by key. Values compare as strings, and ties go to the last
    position. Nulls sort lowest, so a single struct expresses the whole ranking.
    """
    sort_date = F.coalesce(period["period_to"], period["period_from"])
    return F.struct(
        period["period_to"].alias("by_end"),
        sort_date.alias("by_date"),
        F.coalesce(sort_date, period["sort_key"]).alias("by_key"),
        pos.alias("pos"),
        period.alias("period"),
    )


def _read_period_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    step_responses = pivot_step_responses(
        read_table(spark, data_dir, "report_responses"), "periods"
    )
    return step_responses.where(~fails("periods.http_status")).select(
        "report_id", "periods.body"
    )


def billing_periods_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the available billing periods into rows, normalizing response shapes and field names."""
    period_lists = with_period_list(_read_period_responses(spark, data_dir), "body")
    return explode_list(period_lists, F.col("offered"), "pos", "period").select(
        "report_id",
        "pos",
        "period.period_key",
        "period.period_from",
        "period.period_to",
    )


def billing_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent billing period for each report run, or the reason none was selected."""
    return with_latest_period(_read_period_responses(spark, data_dir), "body").select(
        "report_id",
        F.col("period_outcome").alias("outcome"),
        F.col("period_count").alias("periods"),
        F.col("period_pos").alias("pos"),
        "period_key",
    )
