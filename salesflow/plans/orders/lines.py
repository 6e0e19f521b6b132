"""Parse orders into typed order lines.

A *line* is an element of an order's ``order_items`` array that has a listing id. It is *valid*
unless its variation id cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions import payload
from salesflow.functions.columns import cached_expression
from salesflow.operators.json_lists import explode_json_list
from salesflow.operators.json_text import JsonObject
from salesflow.operators.nested import with_computed_once
from salesflow.plans.orders.records import read_records, valid
from salesflow.schemas import LINE_KEY
from salesflow.sources.store import Store

# Source JSON paths for each line field, in order of precedence.
LISTING_MEMBERS = ("item.id", "item_id")
VARIATION_MEMBERS = ("item.variation_id", "variation_id")
TITLE_MEMBERS = ("item.title", "title")
SKU_MEMBERS = ("item.seller_sku", "item.sku", "seller_sku", "sku")
PRICE_FIELDS = ("unit_price", "full_unit_price", "sale_fee")

LINE_COLUMNS = (*LINE_KEY, "title", "sku", "quantity", "currency_id", *PRICE_FIELDS)
LINE_POSITION_COLUMNS = ("page_id", "pos", "line_pos")

LINE = JsonObject(
    source="raw_json",
    name="line",
    texts=(*LISTING_MEMBERS, *TITLE_MEMBERS, *SKU_MEMBERS, "currency_id"),
    numbers=(*VARIATION_MEMBERS, "quantity", *PRICE_FIELDS),
)

_LINE_KEYS_SCHEMA = """struct<order_items: array<struct<
    item: struct<id: variant, variation_id: variant>, item_id: variant, variation_id: variant>>>"""


def explode_lines(orders: DataFrame) -> DataFrame:
    """Explode each order's ``raw_json`` into one row per item, or one with a null ``line_pos`` if it has none.

    ``raw_json`` is replaced by the element's JSON, and ``currency_id`` by the element's currency if set.
    ``reason`` is null for a valid line and otherwise says why the row is skipped.
    """
    drafts_column = "item_drafts" if "item_drafts" in orders.columns else None
    elements = explode_json_list(
        orders,
        "raw_json",
        "order_items",
        "line_pos",
        keep_empty=True,
        drafts=drafts_column,
    )
    return with_computed_once(LINE.parse(elements), **_key_columns()).withColumns(
        _attribute_columns()
    )


@cached_expression
def _key_columns() -> dict[str, Column]:
    return {
        "item_id": F.when(F.isnotnull("line_pos"), LINE.filled(*LISTING_MEMBERS)),
        "variation_id": LINE.integer(*VARIATION_MEMBERS),
    }


@cached_expression
def _attribute_columns() -> dict[str, Column]:
    no_element_reason = F.when(payload.is_empty_json("raw_json"), "no_items").otherwise(
        "not_list"
    )
    reason = (
        F.when(F.isnull("line_pos"), no_element_reason)
        .when(F.isnull(LINE.name), "not_object")
        .when(F.isnull("item_id"), "no_item_id")
        .when(
            payload.is_failed_cast(LINE.value(*VARIATION_MEMBERS), "variation_id"),
            "bad_variation",
        )
    )
    return {
        "title": LINE.text(*TITLE_MEMBERS),
        "sku": LINE.text(*SKU_MEMBERS),
        "quantity": F.coalesce(LINE.integer("quantity"), F.lit(0)),
        "currency_id": F.coalesce(LINE.filled("currency_id"), "currency_id"),
        **{name: LINE.amount(name) for name in PRICE_FIELDS},
        "reason": reason,
    }


def valid_line_count(order_json: str) -> Column:
    """Count an order's valid lines, for use where exploded rows cannot be re-aggregated."""

    def is_valid_line(line: Column) -> Column:
        item_id = payload.first_non_empty(line["item"]["id"], line["item_id"])
        variation_id = payload.first_non_empty(
            line["item"]["variation_id"], line["variation_id"]
        )
        has_invalid_variation = payload.is_failed_cast(
            variation_id, payload.as_integer(variation_id)
        )
        return ~payload.is_empty(item_id) & ~has_invalid_variation

    lines = payload.parse(order_json, _LINE_KEYS_SCHEMA)["order_items"]
    return F.coalesce(F.array_size(F.filter(lines, is_valid_line)), F.lit(0)).cast(
        "bigint"
    )


def sound(lines: DataFrame) -> DataFrame:
    """Return the lines that pass validation."""
    return lines.where("reason IS NULL")


def get_rejected_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct quarantine rows for rejected elements. ``line_pos`` is -1 for a non-array value."""
    return (
        lines.where("reason != 'no_items'")
        .withColumnRenamed("raw_json", "element_json")
        .select(
            *LINE_POSITION_COLUMNS,
            *extra_columns,
            "order_id",
            "item_id",
            "reason",
            "element_json",
        )
        .fillna({"line_pos": -1})
        .distinct()
    )


def read_embedded_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the position and given columns of the valid lines embedded in valid records, deduplicated."""
    lines = sound(explode_lines(valid(read_records(spark, data_dir))))
    return lines.select(*LINE_POSITION_COLUMNS, *columns).distinct()


def order_items_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid record's embedded items into typed lines, skipping invalid elements."""
    return read_embedded_lines(spark, data_dir, *LINE_COLUMNS)


def item_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the item elements that the load skips or cannot convert, with the rejection reason."""
    elements = explode_lines(valid(read_records(spark, data_dir)))
    store = Store(spark, out_dir).publish(
        {"rejected_elements": get_rejected_lines(elements)}
    )
    return store.read("rejected_elements").drop("element_json")
