"""Reference implementations of the sync run, seller and pagination jobs."""

from collections import Counter
from datetime import datetime, timedelta

from tests.brute_force.orders import (
    answer,
    get_array_field,
    order_items_sync,
    orders_sync,
    records,
    taken,
)
from tests.brute_force.tables import (
    expects,
    get_first_matching_label,
    group_by_key,
    index_by_key,
)
from tests.brute_force.values import (
    SECOND,
    dump,
    get,
    integer,
    is_blocked,
    load,
    number,
    seconds,
    parse_seller_id,
    text,
)

BASIC_SELLER_COLUMNS = ["nickname", "site_id", "email"]
FULL_SELLER_COLUMNS = [*BASIC_SELLER_COLUMNS, "first_name", "last_name", "country_id"]


def runs(tables):
    for run in tables.sync_runs:
        bundle = load(run["bundle_json"])
        window_end = run["started_at"].replace(microsecond=0)
        profiles = [get(bundle, "me"), load(run["profile_json"])]
        yield run | {
            "bundle": bundle,
            "token": text(get(bundle, "access_token") or ""),
            "seller_id": parse_seller_id(get(bundle, "seller_id") or run["seller_ref"]),
            "profile": next(
                (
                    profile
                    for profile in profiles
                    if profile and isinstance(profile, dict)
                ),
                None,
            ),
            "window": (window_end - timedelta(days=7), window_end),
        }


def upsert_sellers(tables, rows, columns):
    sellers = index_by_key(tables.stored_sellers, "seller_id")
    for row in rows:
        seller = sellers.setdefault(
            row["seller_id"], dict.fromkeys(FULL_SELLER_COLUMNS)
        )
        seller.update({name: text(get(row["profile"], name)) for name in columns})
        seller.update(
            seller_id=row["seller_id"], raw_json=row["profile"] and dump(row["profile"])
        )
    return sellers.values()


@expects
def sellers_sync(tables):
    valid_runs = [run for run in runs(tables) if run["token"] and run["seller_id"]]
    return upsert_sellers(tables, valid_runs, BASIC_SELLER_COLUMNS)


@expects
def sellers_database_upsert(tables):
    return sellers_sync(tables)


@expects
def sellers_wide_upsert(tables):
    return upsert_sellers(
        tables, [run for run in runs(tables) if run["seller_id"]], FULL_SELLER_COLUMNS
    )


@expects
def seller_directory(tables):
    sources = [seller | {"profile": seller} for seller in tables.stored_sellers] + list(
        runs(tables)
    )
    for seller_id, rows in group_by_key(sources, "seller_id").items():
        history = {
            name: [(text(get(row["profile"], name)) or "").strip() for row in rows]
            for name in BASIC_SELLER_COLUMNS
        }
        seller = {
            name: next(filter(None, reversed(history[name])), None)
            for name in BASIC_SELLER_COLUMNS
        }
        if seller_id is not None:
            yield seller | {
                "seller_id": seller_id,
                "display_name": seller["nickname"] or seller["email"] or "unknown",
            }


@expects
def sales_facts_refresh(tables):
    orders = index_by_key(orders_sync(tables), "order_id")
    sellers = index_by_key(sellers_sync(tables), "seller_id")
    for line in order_items_sync(tables):
        order, price = orders.get(line["order_id"], {}), line["unit_price"] or 0
        if (order.get("status") or "").lower() == "paid":
            full_price = line["full_unit_price"]
            fee = line["sale_fee"] or 0
            discount = 0 if full_price is None else max(full_price - price, 0)
            amounts = {
                "gross": price,
                "discount": discount,
                "fees": fee,
                "net": price - fee,
            }
            yield line | {
                **{
                    name: (
                        None
                        if line["unit_price"] is None
                        else amounts[name] * line["quantity"]
                    )
                    for name in amounts
                },
                **{name: order[name] for name in ("seller_id", "buyer_id")},
                "site_id": sellers.get(order["seller_id"], {}).get("site_id"),
                "day": order["date_created"].date(),
            }


@expects
def search_requests(tables):
    for run in runs(tables):
        outcome = get_first_matching_label(
            "ok", no_token=not run["token"], bad_seller=not run["seller_id"]
        )
        expiry = integer(number(get(run["bundle"], "expires_at"))) or 0
        request = {
            "seller_id": run["seller_id"],
            "date_from": run["window"][0].isoformat() + ".000-00:00",
            "date_to": run["window"][1].isoformat() + ".000-00:00",
            "token_expiry": expiry,
            "renew_first": expiry != 0 and expiry <= seconds(run["started_at"]) + 60,
        }
        yield run | (request if outcome == "ok" else dict.fromkeys(request)) | {
            "outcome": outcome
        }


@expects
def orders_trailing_week(tables):
    orders_by_seller = group_by_key(tables.stored_orders, "seller_id")
    for run in runs(tables):
        for order in orders_by_seller[run["seller_id"]]:
            if run["window"][0] <= order["date_created"] <= run["window"][1]:
                yield order | {"run_id": run["run_id"]}


def total(page):
    return integer(get(answer(page), "paging.total"))


@expects
def run_page_walk(tables):
    for run_id, pages in group_by_key(tables.order_pages, "run_id").items():
        pages_by_offset = index_by_key(pages, "page_offset")
        stop_reason, offset, page_sizes = None, -50, []
        while not stop_reason:
            offset += 50
            page = pages_by_offset.get(offset)
            results = page and get_array_field(answer(page), "results")
            stop_reason = get_first_matching_label(
                missing=not page,
                blocked=page and is_blocked(page),
                failed=page and answer(page) is None,
                empty=not results,
                complete=page and offset + 50 >= (total(page) or 0),
            )
            page_sizes += [len(results)] if results else []
        counts = {"pages_read": len(page_sizes), "records_read": sum(page_sizes)}
        yield {"run_id": run_id, "ending": stop_reason, "stop_offset": offset, **counts}


@expects
def missing_page_plan(tables):
    for run_id, pages in group_by_key(tables.order_pages, "run_id").items():
        reported_total = max(
            (total(page) for page in pages if total(page) is not None), default=0
        )
        for offset in range(0, max(reported_total, 1), 50):
            attempts = [page for page in pages if page["page_offset"] == offset]
            if all(answer(page) is None for page in attempts):
                yield {
                    "run_id": run_id,
                    "page_offset": offset,
                    "total": reported_total,
                    "attempts": len(attempts),
                    "last_status": attempts[-1]["http_status"] if attempts else None,
                }


@expects
def commit_batches(tables, size=100):
    last_pages = index_by_key(tables.order_pages, "run_id")
    for run_id, run_records in group_by_key(taken(records(tables)), "run_id").items():
        for start in range(0, len(run_records), size):
            batch = run_records[start : start + size]
            yield {
                "run_id": run_id,
                "batch_no": start // size,
                "records": len(batch),
                "first_order_id": batch[0]["order_id"],
                "last_order_id": batch[-1]["order_id"],
                "committed": len(batch) == size
                or answer(last_pages[run_id]) is not None,
            }


@expects
def policy_blocked_runs(tables):
    last_pages = index_by_key(tables.order_pages, "run_id")
    runs_by_id = index_by_key(runs(tables), "run_id")
    blocked_responses = filter(is_blocked, tables.order_pages + tables.order_details)
    for run_id, responses in group_by_key(blocked_responses, "run_id").items():
        needs_fallback = run_id in last_pages and is_blocked(last_pages[run_id])
        yield {
            "run_id": run_id,
            "seller_id": runs_by_id.get(run_id, {}).get("seller_id"),
            "blocked_pages": sum("page_id" in response for response in responses),
            "blocked_details": sum("detail_id" in response for response in responses),
            "first_blocked_at": min(response["fetched_at"] for response in responses),
            "needs_fallback": needs_fallback,
            "body_prefix": last_pages[run_id]["body"][:500] if needs_fallback else None,
            "token_prefix": runs_by_id.get(run_id, {}).get("token", "")[:12],
        }


@expects
def sync_coverage_gaps(tables):
    start = datetime(2025, 12, 1)
    end = datetime(2025, 12, 15)
    stop_reasons = {
        summary["run_id"]: summary["ending"] for summary in run_page_walk(tables)
    }
    for seller_id, rows in group_by_key(
        [*runs(tables), *tables.stored_sellers], "seller_id"
    ).items():
        completed_runs = [
            row
            for row in rows
            if stop_reasons.get(row.get("run_id")) in ("complete", "empty")
        ]
        covered_until = start
        for window_start, window_end in sorted(
            [*(run["window"] for run in completed_runs), (end, datetime.max)]
        ):
            if seller_id is not None and covered_until < window_start:
                gap = {
                    "gap_from": covered_until,
                    "gap_to": window_start,
                    "gap_seconds": (window_start - covered_until) // SECOND,
                }
                yield {"seller_id": seller_id, **gap}
            covered_until = max(covered_until, window_end)


@expects
def seller_sync_health(tables):
    table_names = ("stored_sellers", "stored_tokens", "stored_orders", "order_pages")
    sellers, tokens, orders, pages = (
        group_by_key(getattr(tables, name), "seller_id") for name in table_names
    )
    for seller_id in {*sellers, *tokens, *orders, *pages}:
        last_success_at, consecutive_failures = None, 0
        for page in pages[seller_id]:
            consecutive_failures += 1
            if answer(page) is not None:
                last_success_at = page["fetched_at"]
                consecutive_failures = 0
        yield {
            "seller_id": seller_id,
            "has_profile": seller_id in sellers,
            "has_token": seller_id in tokens,
            "stored_order_count": len(orders[seller_id]),
            "last_synced_at": max(
                (order["synced_at"] for order in orders[seller_id]), default=None
            ),
            "last_good_at": last_success_at,
            "failures_since": consecutive_failures,
        }


@expects
def stream_response_windows(tables):
    outcomes_by_status = {
        200: "succeeded",
        429: "throttled",
        401: "denied",
        403: "denied",
        404: "not_found",
    }
    hourly_counts = {}
    for endpoint, responses in (
        ("search", tables.order_pages),
        ("detail", tables.order_details),
    ):
        for response in responses:
            hour = response["fetched_at"].replace(minute=0, second=0, microsecond=0)
            outcome = (
                "blocked"
                if is_blocked(response)
                else outcomes_by_status.get(response["http_status"], "failed")
            )
            counts = hourly_counts.setdefault(
                (endpoint, hour), Counter(endpoint=endpoint, hour_start=hour)
            )
            counts.update(["responses", outcome])
    return hourly_counts.values()
