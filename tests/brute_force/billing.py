"""Reference implementations of the billing report and charge jobs."""

import csv
import io
import re
from collections import Counter, defaultdict

from tests.brute_force.runs import policy_blocked_runs
from tests.brute_force.tables import (
    expects,
    get_first_matching_label,
    group_by_key,
    index_by_key,
)
from tests.brute_force.values import (
    SECOND,
    amount,
    digest,
    get,
    integer,
    load,
    text,
    time,
)

CSV_HEADER = (
    "charge_id,charged_at,order_id,item_id,charge_type,description,amount,currency_id"
)
EMPTY_RESPONSE = dict.fromkeys(["http_status", "body", "content_type", "response_id"])


def fails(response):
    return response["http_status"] is None or response["http_status"] >= 400


def get_responses_by_report(tables, step):
    responses = [
        response for response in tables.report_responses if response["step"] == step
    ]
    return defaultdict(lambda: EMPTY_RESPONSE, index_by_key(responses, "report_id"))


def get_first_nonempty_string(period, field_names):
    values = [get(period, name) for name in field_names.split()]
    return next((value for value in values if value and isinstance(value, str)), None)


def periods(response):
    body = load(response["body"])
    members = list(body.values()) if isinstance(body, dict) else []
    candidates = [body, *(get(body, name) for name in ("periods", "results", "data"))]
    candidates += members if {type(member) for member in members} == {list} else []
    for pos, period in enumerate(
        next((c for c in candidates if isinstance(c, list)), [])
    ):
        key = get(period, "key", "period_key", "id")
        yield response | {
            "pos": pos,
            "is_object": isinstance(period, dict),
            "string_key": key if isinstance(key, str) else "",
            "period_key": text(key),
            "period_from": get_first_nonempty_string(
                period, "from start_date date_from since period_from"
            ),
            "period_to": get_first_nonempty_string(
                period, "to end_date date_to until period_to"
            ),
        }


@expects
def billing_periods_explode(tables):
    for response in get_responses_by_report(tables, "periods").values():
        yield from [] if fails(response) else periods(response)


def rank(period):
    sort_values = [period["string_key"], period["period_from"], period["period_to"]]
    priority = max(
        index for index, value in enumerate(sort_values) if value is not None
    )
    return priority, sort_values[priority], period["pos"]


@expects
def billing_latest_period(tables):
    for response in get_responses_by_report(tables, "periods").values():
        candidates = list(periods(response))
        latest_period = max(candidates, key=rank, default={})
        outcome = get_first_matching_label(
            "chosen",
            no_periods=not candidates,
            not_object=not latest_period.get("is_object"),
            no_key=not (latest_period.get("period_key") or "").strip(),
        )
        key = latest_period["period_key"] if outcome == "chosen" else None
        if not fails(response):
            period_result = {
                "periods": len(candidates),
                "pos": latest_period.get("pos"),
                "period_key": key,
            }
            yield response | period_result | {"outcome": outcome}


@expects
def report_poll_status(tables):
    all_polls = [
        response for response in tables.report_responses if response["step"] == "status"
    ]
    for report_id, polls in group_by_key(all_polls, "report_id").items():
        first_poll_at = polls[0]["received_at"]
        result = {
            "outcome": "status_failed" if fails(polls[-1]) else "pending",
            "decided_at": None,
        }
        for poll_count, poll in enumerate(polls, start=1):
            status = (
                text(get(load(poll["body"]), "status", "state", "report_status")) or ""
            ).upper()
            terminal_outcome = get_first_matching_label(
                ready=status == "READY",
                report_failed=status in ("ERROR", "FAILED", "CANCELLED"),
                timeout=poll["received_at"] - first_poll_at >= 600 * SECOND,
            )
            if terminal_outcome and not fails(poll):
                result = {
                    "outcome": terminal_outcome,
                    "decided_at": poll["received_at"],
                }
                break
        yield {
            "report_id": report_id,
            "first_poll_at": first_poll_at,
            "polls": poll_count,
            **result,
        }


@expects
def stream_report_status(tables):
    return report_poll_status(tables)


@expects
def report_download_links(tables):
    link_responses = get_responses_by_report(tables, "link")
    for report_id, download in get_responses_by_report(tables, "download").items():
        url = text(get(load(download["body"]), "url", "download_url", "link"))
        outcome = get_first_matching_label(
            "linked",
            download_failed=fails(download),
            direct="application/json" not in (download["content_type"] or "").lower(),
            no_link=not url,
            link_failed=fails(link_responses[report_id]),
        )
        url = url if outcome in ("linked", "link_failed") else None
        file_response = {"direct": download, "linked": link_responses[report_id]}.get(
            outcome
        )
        yield {
            "report_id": report_id,
            "outcome": outcome,
            "url": url,
            "is_http": url and url.startswith(("http://", "https://")),
            "file_response_id": file_response and file_response["response_id"],
            "file": file_response,
        }


@expects
def billing_report_fetch(tables):
    period_responses = get_responses_by_report(tables, "periods")
    create_responses = get_responses_by_report(tables, "create")
    steps = (billing_latest_period, report_poll_status, report_download_links)
    step_results = [index_by_key(step(tables), "report_id") for step in steps]
    defaults = {"billing_group": "ML", "document_type": "BILL", "report_format": "CSV"}
    for run in tables.report_runs:
        period_result, poll_result, download_result = (
            result.get(run["report_id"], {}) for result in step_results
        )
        settings = {
            name: (run[name] or default).strip().upper()
            for name, default in defaults.items()
        }
        file_id = text(
            get(
                load(create_responses[run["report_id"]]["body"]),
                "fileId",
                "file_id",
                "id",
                "file",
            )
        )
        checks = [
            ("bad_settings", "" in settings.values()),
            ("periods_failed", fails(period_responses[run["report_id"]])),
            ("no_period", period_result.get("outcome") != "chosen"),
            ("create_failed", fails(create_responses[run["report_id"]])),
            ("no_file_id", not file_id),
            (
                poll_result.get("outcome", "pending"),
                poll_result.get("outcome") != "ready",
            ),
            (
                download_result.get("outcome", "download_failed"),
                not download_result.get("file"),
            ),
            ("saved", True),
        ]
        checks_passed, outcome = next(
            (i, label) for i, (label, should_stop) in enumerate(checks) if should_stop
        )
        file_response = download_result["file"] if outcome == "saved" else None
        yield run | settings | {
            "outcome": outcome,
            "period_key": period_result["period_key"] if checks_passed > 2 else None,
            "file_id": file_id if checks_passed > 4 else None,
            "size_bytes": file_response and len(file_response["file_bytes"] or b""),
            "file": file_response,
        }


@expects
def billing_report_landing(tables):
    for run in billing_report_fetch(tables):
        if file_response := run["file"]:
            content_type = (file_response["content_type"] or "unknown").lower()
            mime_hints = {
                "xlsx": ("spreadsheet", "xlsx"),
                "csv": ("csv", "text/plain"),
                "bin": ("",),
            }
            extension = next(
                candidate
                for candidate, hints in mime_hints.items()
                if run["report_format"] == candidate.upper()
                or any(hint in content_type for hint in hints)
            )
            file_name = "sales_report_{billing_group}_{document_type}_{period_key}_{file_id}".format(
                **run
            )
            file_name += f"_{file_response['received_at']:%Y%m%dT%H%M%SZ}.{extension}"
            yield run | {
                "file_name": re.sub(r"[^\w.@-]", "_", file_name),
                "extension": extension,
                "content_type": content_type,
                "digest": digest(file_response["file_bytes"] or b""),
            }


@expects
def report_folder_scan(tables):
    files = {row["response_id"]: row["file_bytes"] for row in tables.report_responses}
    content_counts = Counter(files.values())
    for response_id, content in files.items():
        if content is not None:
            metadata = {"size_bytes": len(content), "digest": digest(content)}
            yield {
                "file_name": f"{response_id}.bin",
                "copies": content_counts[content],
                **metadata,
            }


def parse_charge_rows(tables):
    for response in tables.report_responses:
        try:
            content = (response["file_bytes"] or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        header, _, csv_body = content.partition("\n")
        if fails(response) or header.removesuffix("\r") != CSV_HEADER:
            continue
        for fields in csv.reader(io.StringIO(csv_body, newline="")):
            row = defaultdict(
                str, zip(CSV_HEADER.split(","), (field or None for field in fields))
            )
            converters = {
                "charge_id": integer,
                "charged_at": time,
                "order_id": integer,
                "amount": amount,
            }
            row.update(
                {name: convert(row[name]) for name, convert in converters.items()}
            )
            if len(fields) == 8 and None not in (row["charge_id"], row["amount"]):
                yield row | {"report_id": response["report_id"]}


@expects
def billing_charges_load(tables):
    seller_by_report = {
        run["report_id"]: run["seller_id"] for run in tables.report_runs
    }
    for rows in group_by_key(parse_charge_rows(tables), "charge_id").values():
        yield rows[-1] | {
            "seller_id": seller_by_report.get(rows[-1]["report_id"]),
            "sightings": len(rows),
        }


@expects
def seller_billing_statement(tables):
    column_by_charge_type = {
        "sale_fee": "sale_fees",
        "shipping": "shipping",
        "advertising": "advertising",
    }
    column_by_charge_type |= {"fee_refund": "fee_refunds"}
    statements = defaultdict(Counter)

    def add_to_statement(row, timestamp_column, **amounts):
        month = row[timestamp_column] and row[timestamp_column].date().replace(day=1)
        statements[row["seller_id"], month, row["currency_id"]].update(amounts)

    for order in tables.stored_orders:
        if (order["status"] or "").lower() == "paid":
            add_to_statement(
                order, "date_created", sale_count=1, revenue=order["total_amount"] or 0
            )
    for charge in billing_charges_load(tables):
        if charge["seller_id"] is not None:
            column = column_by_charge_type.get(charge["charge_type"], "other_charges")
            add_to_statement(
                charge,
                "charged_at",
                charge_count=1,
                billed=charge["amount"],
                **{column: charge["amount"]},
            )
    for (seller_id, month, currency_id), totals in statements.items():
        net = totals["revenue"] - totals["billed"] if totals["charge_count"] else None
        yield defaultdict(
            int,
            totals,
            seller_id=seller_id,
            month=month,
            currency_id=currency_id,
            net=net,
        )


@expects
def billing_fallback_orders(tables):
    blocked_sellers = {
        run["seller_id"] for run in policy_blocked_runs(tables) if run["needs_fallback"]
    }
    stored_orders = index_by_key(tables.stored_orders, "order_id")
    fees = [
        charge
        for charge in billing_charges_load(tables)
        if charge["charge_type"] == "sale_fee"
    ]
    for (order_id, seller_id, _), charges in group_by_key(
        fees, "order_id", "seller_id", "currency_id"
    ).items():
        if None not in (order_id, seller_id):
            yield charges[0] | {
                "first_charged_at": min(
                    index_by_key(charges, "charged_at").keys() - {None}, default=None
                ),
                "listings": len(index_by_key(charges, "item_id").keys() - {None}),
                "fees": sum(charge["amount"] for charge in charges),
                "is_stored": order_id in stored_orders,
                "search_blocked": seller_id in blocked_sellers,
            }


@expects
def billing_fee_reconciliation(tables):
    join_keys = ("order_id", "item_id", "currency_id")
    deduplicated_lines = index_by_key(
        tables.stored_items, "order_id", "item_id", "variation_id"
    )
    lines_by_key = group_by_key(deduplicated_lines.values(), *join_keys)
    fees = [
        charge
        for charge in billing_charges_load(tables)
        if charge["charge_type"] == "sale_fee"
    ]
    for key_values, charges in group_by_key(fees, *join_keys).items():
        lines, billed = lines_by_key[key_values], sum(
            charge["amount"] for charge in charges
        )
        is_fee_known = lines and all(line["sale_fee"] is not None for line in lines)
        expected = (
            sum(line["sale_fee"] * line["quantity"] for line in lines)
            if is_fee_known
            else None
        )
        status = get_first_matching_label(
            no_line=not lines, fee_unknown=not is_fee_known
        ) or get_first_matching_label(
            "match", overbilled=billed > expected, underbilled=billed < expected
        )
        if None not in key_values[:2]:
            yield charges[0] | {
                "charges": len(charges),
                "billed": billed,
                "expected": expected,
                "difference": billed - expected if is_fee_known else None,
                "verdict": status,
            }
