"""Reference implementations of the jobs that parse and load orders, line items and derived tables."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import batched

from tests.brute_force.tables import (
    expects,
    get_first_matching_label,
    group_by_key,
    index_by_key,
    select_columns,
    get_column_values,
)
from tests.brute_force.values import (
    INVALID,
    SECOND,
    amount,
    dump,
    get,
    integer,
    load,
    text,
    time,
)

ID_FIELD_PATHS = {
    "order_id": ["id"],
    "pack_id": ["pack_id", "packId"],
    "buyer_id": ["buyer.id"],
    "shipping_id": ["shipping.id"],
}
STATE_FIELD_CONVERTERS = {
    **dict.fromkeys(["status", "status_detail", "order_type", "currency_id"], text),
    **dict.fromkeys(["total_amount", "paid_amount"], amount),
    **dict.fromkeys(["date_created", "date_closed", "last_updated"], time),
}
RELATED_ID_COLUMNS = ("seller_id", "pack_id", "buyer_id", "shipping_id")
PRICE_COLUMNS = ("unit_price", "full_unit_price", "sale_fee")
LINE_KEY = ("order_id", "item_id", "variation_id")


def answer(response):
    body = load(response["body"]) if response["http_status"] == 200 else None
    return body if isinstance(body, dict) else None


def get_array_field(payload, name):
    value = get(payload, name)
    return value if isinstance(value, list) else []


def parse_order_fields(order):
    ids = {
        name: integer(get(order, *paths), INVALID)
        for name, paths in ID_FIELD_PATHS.items()
    }
    reject_reason = get_first_matching_label(
        not_object=not isinstance(order, dict),
        missing_id=ids["order_id"] is None,
        **{
            "bad_" + name.removeprefix("order_"): value is INVALID
            for name, value in ids.items()
        },
    )
    return {
        **{name: None if value is INVALID else value for name, value in ids.items()},
        **{
            name: convert(get(order, name))
            for name, convert in STATE_FIELD_CONVERTERS.items()
        },
        "reason": reject_reason,
    }


def records(tables):
    for page in tables.order_pages:
        body = answer(page)
        for pos, order in enumerate(get_array_field(body, "results")):
            record = page | parse_order_fields(order)
            yield record | {
                "pos": pos,
                "order": order,
                "raw_json": dump(order),
                "synced_at": page["fetched_at"],
                "date_created": record["date_created"] or page["fetched_at"],
                "total": integer(get(body, "paging.total")) or 0,
            }


def taken(rows):
    return [row for row in rows if row["reason"] is None]


def lines(record, order):
    for line_pos, element in enumerate(get_array_field(order, "order_items")):
        raw_item_id = get(element, "item.id", "item_id")
        raw_variation_id = get(element, "item.variation_id", "variation_id")
        yield record | {
            "line_pos": line_pos,
            "element": element,
            "item_id": text(raw_item_id or None),
            "variation_id": integer(raw_variation_id),
            "title": text(get(element, "item.title", "title")),
            "sku": text(
                get(element, "item.seller_sku", "item.sku", "seller_sku", "sku")
            ),
            "quantity": integer(get(element, "quantity")) or 0,
            "currency_id": text(
                get(element, "currency_id") or get(order, "currency_id")
            ),
            **{name: amount(get(element, name)) for name in PRICE_COLUMNS},
            "raw_json": dump(element),
            "reason": get_first_matching_label(
                not_object=not isinstance(element, dict),
                no_item_id=not raw_item_id,
                bad_variation=integer(raw_variation_id, INVALID) is INVALID,
            ),
        }


def attach_valid_lines(tables):
    """Yield each valid order record with its detail API calls, detail ID and valid line items."""
    calls_by_key = group_by_key(tables.order_details, "run_id", "order_id")
    for record in taken(records(tables)):
        calls = calls_by_key[get_column_values(record, "run_id", "order_id")]
        successful_calls = [call for call in calls if call["http_status"] == 200]
        detail = answer(successful_calls[-1]) if successful_calls else None
        source = record["order"] if get(record["order"], "order_items") else detail
        yield record | {
            "calls": calls,
            "detail_id": successful_calls[-1]["detail_id"] if detail else None,
            "lines": taken(lines(record, source)),
            "meets_unsound_line": any(
                line["reason"] == "bad_variation" for line in lines(record, source)
            ),
        }


def group_order_versions(tables):
    return group_by_key(
        tables.stored_orders + taken(records(tables)), "order_id"
    ).values()


@expects
def orders_flatten(tables):
    return taken(records(tables))


@expects
def order_rejects(tables):
    return [record for record in records(tables) if record["reason"]]


def find_unparsable_pages(tables):
    for page in tables.order_pages:
        if (
            page["http_status"] == 200
            and page["body"] not in (None, "null")
            and load(page["body"]) is None
        ):
            yield page | {"pos": None, "order_id": None, "reason": "unparsable_page"}


@expects
def order_page_scan(tables):
    for record in records(tables):
        yield record | {
            "seq": record["page_offset"] + record["pos"],
            "record_json": record["raw_json"],
        }


@expects
def raw_json_compact(tables):
    return index_by_key(taken(records(tables)), "order_id").values()


@expects
def order_items_explode(tables):
    for record in taken(records(tables)):
        yield from taken(lines(record, record["order"]))


@expects
def item_rejects(tables):
    for record in taken(records(tables)):
        items = get(record["order"], "order_items")
        if items and not isinstance(items, list):
            yield record | {"line_pos": -1, "item_id": None, "reason": "not_list"}
        yield from (line for line in lines(record, record["order"]) if line["reason"])


@expects
def detail_backfill(tables):
    for record in attach_valid_lines(tables):
        if not get(record["order"], "order_items"):
            outcome = get_first_matching_label(
                "failed",
                filled=record["lines"],
                no_lines=record["detail_id"] is not None,
                not_asked=not record["calls"],
                not_found=record["calls"] and record["calls"][-1]["http_status"] == 404,
            )
            yield record | compute_line_totals(record["lines"]) | {"outcome": outcome}


def compute_line_totals(rows):
    return {"line_count": len(rows), "units": sum(row["quantity"] for row in rows)}


@expects
def orders_sync(tables):
    return [
        versions[-1] | select_columns(versions[0], *RELATED_ID_COLUMNS)
        for versions in group_order_versions(tables)
    ]


@expects
def orders_database_upsert(tables):
    return orders_sync(tables)


@expects
def order_items_database_upsert(tables):
    return order_items_sync(tables)


@expects
def stream_orders_upsert(tables):
    return orders_sync(tables)


@expects
def orders_upsert_newest(tables):
    for versions in group_order_versions(tables):
        latest = sorted(versions, key=lambda row: row["last_updated"] or datetime.min)[
            -1
        ]
        yield latest | select_columns(versions[0], *RELATED_ID_COLUMNS)


@expects
def order_items_sync(tables):
    incoming_lines = [
        line for record in attach_valid_lines(tables) for line in record["lines"]
    ]
    return index_by_key(tables.stored_items + incoming_lines, *LINE_KEY).values()


@expects
def stream_items_upsert(tables):
    return order_items_sync(tables)


@expects
def orders_sync_restart(tables):
    items_by_order = group_by_key(order_items_sync(tables), "order_id")
    return [
        order | compute_line_totals(items_by_order[order["order_id"]])
        for order in orders_sync(tables)
    ]


@expects
def orders_database_sync(tables, size=100):
    last_page_by_run, committed = index_by_key(tables.order_pages, "run_id"), []
    for run_id, run_records in group_by_key(
        attach_valid_lines(tables), "run_id"
    ).items():
        for batch in batched(run_records, size):
            if any(record["meets_unsound_line"] for record in batch):
                break
            if len(batch) == size or answer(last_page_by_run[run_id]) is not None:
                committed += batch
    committed.sort(
        key=lambda record: get_column_values(record, "fetched_at", "page_id", "pos")
    )
    incoming_lines = [line for record in committed for line in record["lines"]]
    items_by_order = group_by_key(
        index_by_key(tables.stored_items + incoming_lines, *LINE_KEY).values(),
        "order_id",
    )
    for order_id, versions in group_by_key(
        tables.stored_orders + committed, "order_id"
    ).items():
        sync_metadata = {
            "lines_synced_at": max(
                (item["synced_at"] for item in items_by_order[order_id]), default=None
            )
        }
        yield versions[-1] | select_columns(
            versions[0], *RELATED_ID_COLUMNS
        ) | compute_line_totals(items_by_order[order_id]) | sync_metadata


@expects
def loaded_tables_browse(tables):
    orders = [
        order | dict.fromkeys(["item_id", "variation_id", "quantity"])
        for order in orders_sync(tables)
    ]
    items = [
        item | dict.fromkeys(["status", "total_amount"])
        for item in order_items_sync(tables)
    ]
    for table_name, rows in (("loaded_orders", orders), ("loaded_items", items)):
        rows.sort(
            key=lambda row: (
                *get_column_values(row, *LINE_KEY[:2]),
                row["variation_id"] is not None,
                row["variation_id"],
            )
        )
        rows.sort(key=lambda row: row["synced_at"], reverse=True)
        last_page = (len(rows) + 49) // 50
        for index, row in enumerate(rows):
            if index // 50 + 1 in (1, (last_page + 1) // 2, last_page):
                yield row | {
                    "table_name": table_name,
                    "row_no": index + 1,
                    "page_no": index // 50 + 1,
                }


def find_validation_errors(record):
    items = get(record["order"], "order_items")
    yield get_first_matching_label(
        bad_order=record["reason"], bad_items=items and not isinstance(items, list)
    )
    for line in lines(record, record["order"]):
        item = get(line["element"], "item")
        yield get_first_matching_label(
            bad_element=line["reason"] == "not_object"
            or (item and not isinstance(item, dict)),
            bad_variation=line["reason"] == "bad_variation",
        )


@expects
def orders_strict_load(tables):
    for run_id, run_records in group_by_key(records(tables), "run_id").items():
        errors = [
            record | {"fault": error}
            for record in run_records
            for error in find_validation_errors(record)
            if error
        ]
        line_count = sum(
            len(taken(lines(record, record["order"]))) for record in run_records
        )
        yield {
            **(errors[0] if errors else dict.fromkeys(["fault", "page_id", "pos"])),
            "run_id": run_id,
            "outcome": "rolled_back" if errors else "committed",
            "orders_applied": 0 if errors else len(run_records),
            "lines_applied": 0 if errors else line_count,
        }


def walk_json(value, path="$"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json(member, f"{path}.{name}")
    if isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


@expects
def payload_field_profile(tables):
    observations_by_field = defaultdict(list)
    for record in records(tables):
        for field_key, count in Counter(walk_json(record["order"])).items():
            observations_by_field[field_key].append((record["fetched_at"], count))
    for (path, json_type), observations in observations_by_field.items():
        yield {
            "path": path,
            "json_type": json_type,
            "occurrences": sum(count for _, count in observations),
            "records": len(observations),
            "first_seen": observations[0][0],
            "last_seen": observations[-1][0],
        }


@expects
def cast_failure_report(tables):
    counts = defaultdict(lambda: dict.fromkeys(["missing", "converted", "failed"], 0))
    for record in taken(records(tables)):
        casts = [
            (record["order"], name, convert)
            for name, convert in STATE_FIELD_CONVERTERS.items()
            if convert is not text
        ]
        for line in taken(lines(record, record["order"])):
            casts += [(line["element"], name, amount) for name in PRICE_COLUMNS]
            casts += [(line["element"], "quantity", integer)]
        for payload, name, convert in casts:
            value = payload.get(name)
            outcome = get_first_matching_label(
                "converted", missing=value is None, failed=convert(value) is None
            )
            counts[record["fetched_at"].date(), name][outcome] += 1
    return [
        {"day": day, "field": field, **outcome_counts}
        for (day, field), outcome_counts in counts.items()
    ]


@expects
def stored_orders_replay(tables):
    for stored in tables.stored_orders:
        reparsed = parse_order_fields(load(stored["raw_json"]))
        reparsed["date_created"] = reparsed["date_created"] or stored["date_created"]
        mismatched_columns = [
            name
            for name in [*ID_FIELD_PATHS, *STATE_FIELD_CONVERTERS]
            if reparsed[name] != stored[name]
        ]
        for name in ["raw_json"] if reparsed["reason"] else mismatched_columns:
            yield stored | {"column_name": name}


@expects
def run_load_audit(tables):
    counts = {
        run_id: Counter(run_id=run_id, responses=len(pages))
        for run_id, pages in group_by_key(tables.order_pages, "run_id").items()
    }
    orders = index_by_key(tables.stored_orders, "order_id")
    for record in records(tables):
        existing = orders.get(record["order_id"])
        outcome = get_first_matching_label(
            "changed",
            rejected=record["reason"],
            inserted=existing is None,
            unchanged=existing
            and get_column_values(existing, *STATE_FIELD_CONVERTERS)
            == get_column_values(record, *STATE_FIELD_CONVERTERS),
        )
        counts[record["run_id"]].update(["records", outcome])
        if outcome == "changed" and record["last_updated"] and existing["last_updated"]:
            counts[record["run_id"]]["stale"] += (
                record["last_updated"] < existing["last_updated"]
            )
        if outcome != "rejected":
            orders[record["order_id"]] = record
    return counts.values()


@expects
def order_status_history(tables):
    for versions in group_order_versions(tables):
        history = []
        for row in versions:
            if not history or history[-1]["status"] != row["status"]:
                if history:
                    history[-1]["valid_to"] = row["synced_at"]
                scd_fields = {
                    "valid_from": row["synced_at"],
                    "valid_to": None,
                    "sightings": 0,
                }
                history.append(row | scd_fields | {"version": len(history) + 1})
            history[-1]["sightings"] += 1
        yield from history


@expects
def orders_snapshot_diff(tables):
    for versions in group_order_versions(tables):
        before_cutoff = [
            row
            for row in versions
            if row.get("fetched_at", datetime.min) < datetime(2025, 12, 6)
        ]
        old, new = before_cutoff[-1] if before_cutoff else {}, versions[-1]
        changed_columns = ",".join(
            name for name in STATE_FIELD_CONVERTERS if old.get(name) != new[name]
        )
        if changed_columns:
            yield {
                "order_id": new["order_id"],
                "change": "update" if old else "insert",
                "changed_columns": changed_columns if old else None,
                **{f"old_{name}": old.get(name) for name in STATE_FIELD_CONVERTERS},
                **{f"new_{name}": new[name] for name in STATE_FIELD_CONVERTERS},
            }


@expects
def insert_only_conflicts(tables):
    for versions in group_order_versions(tables):
        for name in RELATED_ID_COLUMNS:
            initial_value = versions[0][name]
            latest_value = versions[-1][name]
            conflict = get_first_matching_label(
                "different",
                never_filled=initial_value is None,
                withdrawn=latest_value is None,
            )
            if initial_value != latest_value:
                values = {"kept_value": initial_value, "latest_value": latest_value}
                yield versions[0] | values | {"column_name": name, "conflict": conflict}


@expects
def dropped_order_lines(tables):
    latest_by_order = index_by_key(
        (record for record in attach_valid_lines(tables) if record["lines"]), "order_id"
    )
    for item in order_items_sync(tables):
        record = latest_by_order.get(item["order_id"])
        if record and get_column_values(item, *LINE_KEY) not in index_by_key(
            record["lines"], *LINE_KEY
        ):
            yield item | {"newest_page_id": record["page_id"]}


@expects
def stream_detail_match(tables):
    for record in attach_valid_lines(tables):
        for call in [] if get(record["order"], "order_items") else record["calls"]:
            delay_seconds = (call["fetched_at"] - record["fetched_at"]) / SECOND
            if call["http_status"] == 200 and 0 <= delay_seconds <= 600:
                line_totals = compute_line_totals(taken(lines(record, answer(call))))
                yield record | line_totals | {
                    "detail_id": call["detail_id"],
                    "waited_seconds": int(delay_seconds),
                }


@expects
def stream_sales_totals(tables):
    orders = [
        order | {"day": order["date_created"].date()} for order in orders_sync(tables)
    ]
    paid_orders = [
        order for order in orders if (order["status"] or "").lower() == "paid"
    ]
    for rows in group_by_key(paid_orders, "seller_id", "currency_id", "day").values():
        revenue = sum((row["total_amount"] or 0 for row in rows), Decimal(0))
        yield rows[0] | {"sale_count": len(rows), "revenue": revenue}
