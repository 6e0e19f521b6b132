"""Parse search pages into typed order records.

A *record* is any element of the ``results`` array of a page with HTTP status 200. It is *valid*
if it has an id and none of its four ids fails to parse. Nothing else rejects a record: an
unparsable amount or timestamp becomes null.

Duplicate pages are parsed again and their records deduplicated afterwards, which compares a few
typed columns instead of sorting every page body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import cached_expression
from salesflow.functions.payload import is_empty, is_failed_cast
from salesflow.operators.json_lists import explode_json_list, explode_json_objects
from salesflow.operators.json_text import JsonObject
from salesflow.operators.nested import with_computed_once
from salesflow.plans.orders.pages import PAGE_ORDER, answered_body
from salesflow.schemas import ORDER_KEY, PARTY_COLUMNS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_for_parsing

# Source JSON paths for each id column, in order of precedence.
ID_MEMBERS = {
    "order_id": ("id",),
    "pack_id": ("pack_id", "packId"),
    "buyer_id": ("buyer.id",),
    "shipping_id": ("shipping.id",),
}
TEXT_FIELDS = ("status", "status_detail", "order_type", "currency_id")
AMOUNT_FIELDS = ("total_amount", "paid_amount")
TIME_FIELDS = ("date_created", "date_closed", "last_updated")

# The columns that are overwritten on every upsert of an order.
STATE_COLUMNS = (*TEXT_FIELDS, *AMOUNT_FIELDS, *TIME_FIELDS)
ORDER_COLUMNS = (*ORDER_KEY, *PARTY_COLUMNS, *STATE_COLUMNS)
RECORD_ORDER = (*PAGE_ORDER, "pos")

ORDER = JsonObject(
    source="raw_json",
    name="record",
    texts=(*TEXT_FIELDS, *TIME_FIELDS),
    numbers=(
        *(path for paths in ID_MEMBERS.values() for path in paths),
        *AMOUNT_FIELDS,
    ),
    lists=("order_items",),
)


def explode_records(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per record, with its page's columns, its index ``pos`` and its ``raw_json``."""
    responses = pages.withColumn("body", answered_body())
    return explode_json_list(responses, "body", "results", "pos", keep_empty)


def with_order_fields(records: DataFrame) -> DataFrame:
    """Add the typed fields of a parsed ``ORDER``, ``lacks_items`` and the rejection ``reason``, if any."""
    return (
        with_computed_once(records, **_id_columns())
        .transform(with_computed_once, reason=_rejection_reason())
        .withColumns(_attribute_columns())
    )


@cached_expression
def _id_columns() -> dict[str, Column]:
    return {name: ORDER.integer(*paths) for name, paths in ID_MEMBERS.items()}


@cached_expression
def _rejection_reason() -> Column:
    reason = (
        F.when(F.isnull(ORDER.name), "not_object")
        .when(ORDER.is_null("id"), "missing_id")
        .when(F.isnull("order_id"), "bad_id")
    )
    for name in ("pack_id", "buyer_id", "shipping_id"):
        reason = reason.when(
            is_failed_cast(ORDER.value(*ID_MEMBERS[name]), name), f"bad_{name}"
        )
    return reason


@cached_expression
def _attribute_columns() -> dict[str, Column]:
    has_elements = F.array_size("record.order_items") > 0
    lacks_items = F.when(has_elements, False).otherwise(
        is_empty(ORDER.look_up("order_items"))
    )
    return {
        **{name: ORDER.text(name) for name in TEXT_FIELDS},
        **{name: ORDER.amount(name) for name in AMOUNT_FIELDS},
        **{name: ORDER.time(name) for name in TIME_FIELDS},
        "lacks_items": lacks_items,
    }


def parse_records(pages: DataFrame, keep_unparsable: bool = False) -> DataFrame:
    """Return one typed row per record, valid or not, with its ``raw_json``.

    ``item_drafts`` lets ``explode_lines`` avoid reparsing most records. With ``keep_unparsable``, a page
    whose body is not valid JSON yields one row with a null ``pos`` and the reason ``unparsable_page``.
    """
    records = _fill_missing_date_created(
        ORDER.parse(explode_records(pages, keep_empty=keep_unparsable))
    )
    if keep_unparsable:
        reason = F.when(F.isnull("pos"), "unparsable_page").otherwise(F.col("reason"))
        records = records.where("pos IS NOT NULL OR is_unparsable").withColumn(
            "reason", reason
        )
    return records.withColumn(
        "item_drafts", F.when(F.col("is_plain"), F.col("record.order_items"))
    )


def parse_record_fields(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse records without their raw JSON and items, which avoids splitting most page bodies.

    With ``keep_empty``, a page without records yields one row with a null ``pos``.
    """
    responses = pages.withColumn("body", answered_body())
    records = explode_json_objects(
        responses, "body", "results", "pos", ORDER, keep_empty
    )
    return _fill_missing_date_created(records).drop(ORDER.source)


def _fill_missing_date_created(records: DataFrame) -> DataFrame:
    """Add the order fields, defaulting a missing or unparsable ``date_created`` to ``fetched_at``."""
    date_created = F.coalesce("date_created", "fetched_at")
    return with_order_fields(records).withColumn("date_created", date_created)


def valid(records: DataFrame) -> DataFrame:
    """Return the records that pass validation."""
    return records.where("reason IS NULL")


def rejected(records: DataFrame) -> DataFrame:
    """Return distinct quarantine rows for rejected records."""
    return (
        records.where("reason IS NOT NULL")
        .withColumnRenamed("raw_json", "record_json")
        .select(
            "page_id", "pos", "run_id", "seller_id", "order_id", "reason", "record_json"
        )
        .distinct()
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the page log, including those from duplicate pages."""
    return parse_records(read_for_parsing(spark, data_dir, "order_pages"))


def read_valid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fields of the page log's valid records, including those from duplicate pages."""
    return valid(parse_record_fields(read_for_parsing(spark, data_dir, "order_pages")))


def orders_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid order record into a typed row, with leniently parsed amounts and UTC timestamps."""
    records = read_valid_fields(spark, data_dir)
    return records.select("page_id", "pos", "run_id", *ORDER_COLUMNS).distinct()


def order_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save rejected records with their rejection reason, so that none is dropped silently.

    They are written to a separate table, leaving the quarantine of earlier loads unchanged.
    """
    store = Store(spark, out_dir)
    store.publish({"skipped_records": rejected(read_records(spark, data_dir))})
    return store.read("skipped_records").drop("record_json")
