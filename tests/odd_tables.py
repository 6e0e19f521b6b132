"""Generate small edge-case input tables.

The tables have low-cardinality ids, skewed keys, tied timestamps, duplicate rows and malformed
values in every field. All data is synthetic, including the tokens, states and corrupted payloads.
"""

import hashlib
import random
import re
from decimal import Decimal

from tests.brute_force.billing import CSV_HEADER
from tests.brute_force.values import dump
from tests.support import at

ABSENT = object()
EMPTY_VALUES = [None, "", 0, False, [], {}]
MALFORMED_VALUES = [
    *EMPTY_VALUES,
    True,
    "0",
    "null",
    "[]",
    " ",
    "x",
    7,
    "12.0",
    Decimal("3.7"),
    [1],
    {"v": 1},
    '{"id":1}',
]
INTEGERS = [
    " 3 ",
    "+2",
    "-0",
    "\t1",
    "٣",
    "1_0",
    "1e1",
    -1,
    2**63,
    Decimal("-0.9"),
    Decimal("2E+0"),
]
AMOUNTS = [
    *map(
        Decimal,
        ["1.00005", "-1.00005", "12345678901234.56785", "1E+30", "15E-1", "0.00004"],
    ),
    *[
        " 1.5 ",
        ".5",
        "5.",
        "+1e2",
        "1,5",
        "NaN",
        "1d",
        "1e-99999",
        "0e99",
        "9999999999999999.99995",
    ],
]
TIMES = [
    *[
        "2025-11-28",
        "20251128",
        20251128,
        "2025-11-28T10",
        "2025-11-28 10:30Z",
        "20251128T103015",
    ],
    *[
        "2025-11-28T10:30:15,1234567+0530",
        "2025-11-28T10-03",
        "2025-11-28T23:59:59.9999999-18:00",
    ],
    *[
        "2025-11-28T10:30:15+18:01",
        "2025-02-30",
        "2025-11-28T24:00:00Z",
        "2025-11-28T10:30:60Z",
    ],
    *[
        "2025",
        "2025-11",
        "10:30:15",
        " 2025-11-28",
        "2025-11-28\n",
        "2025-11-28Z",
        "0000-01-01",
    ],
    *["2025-11-28T10:30:15 UTC", "2025-03-09T02:30:00", "2025-11-02T01:30:00-00:00"],
]
TEXTS = [
    "é\U0001f381",
    'a,"b"\r\nc\rd\n',
    " pad ",
    "back\\slash\\",
    "\\uD83C\\uDF81",
    "\t\x00",
    "#",
    '""',
]
SKUS = [
    None,
    "",
    "café",
    "CAFE",
    "café",
    "cafe ",
    "ca-fe",
    "A",
    "a",
    "B",
    "C",
    "D",
    "E",
    "F",
]
VERIFIERS = [
    None,
    "",
    " \xa0",
    "v" * 42,
    "v" * 128,
    "v" * 129,
    "v" * 43 + "\n",
    "é" * 50,
]
ERROR_BODIES = [
    {"blocked_by": "PolicyAgent", "code": "PA_HELD", "message": "é" * 600},
    {"blocked_by": "PolicyAgent", "code": "PA_"},
    {"blocked_by": "policyagent", "code": "PA_HELD"},
    {"blocked_by": "PolicyAgent", "code": ["PA_"]},
]
SECONDS_PER_DAY = 86_400


class EdgeCaseRowGenerator(random.Random):
    """Generate random test rows. Each method named after a table returns one row of that table."""

    def tables(self):
        log_row_counts = {"order_pages": 160, "order_details": 250, "auth_events": 400}
        log_row_counts |= {"token_requests": 500, "report_responses": 1200}
        row_counts = {
            "sync_runs": 60,
            "stored_orders": 150,
            "stored_items": 500,
            "stored_sellers": 5,
        }
        row_counts |= {
            "stored_tokens": 9,
            "stored_states": 25,
            "report_runs": 90,
            **log_row_counts,
        }
        tables = {
            name: list(map(getattr(self, name), range(n_rows)))
            for name, n_rows in row_counts.items()
        }
        for name, n_rows in log_row_counts.items():
            tables[name] += self.choices(tables[name], k=n_rows // 8) + tables[name][
                :1
            ] * (n_rows // 2)
            self.shuffle(tables[name])
        return tables

    def mostly(self, default, alternatives, keep_prob=0.8):
        return default if self.random() < keep_prob else self.choice(alternatives)

    def maybe(self, *candidates):
        return self.mostly(self.choice(candidates), [None], 0.85)

    def key(self, cardinality):
        return self.mostly(self.randrange(cardinality), [1], 0.67)

    def moment(self, *base_offsets):
        jitter_seconds = self.choice(
            [0, 0, 1, 59, 60, 61, 62, 300, 599, 600, 601, 1200, 3540, 3600]
        )
        return at(
            self.choice(base_offsets or [0])
            + jitter_seconds
            + self.choice([0, 0, 0, 0.5, 0.999999])
        )

    def money(self):
        return self.maybe(
            *map(
                Decimal,
                ["0", "-2.5", "10", "10", "20", "0.0001", "123456789012345.6789"],
            )
        )

    def members(self, **fields):
        present_fields = [item for item in fields.items() if item[1] is not ABSENT]
        return dict(self.sample(present_fields, len(present_fields)))

    def loose(self, keep_prob=0.8, **fields):
        replacements = [ABSENT, *MALFORMED_VALUES]
        return self.members(
            **{
                name: self.mostly(value, replacements, keep_prob)
                for name, value in fields.items()
            }
        )

    def written(self, value, keep_prob=0.93):
        text = dump(value)
        if self.random() < 0.3:
            text = re.sub(
                r'"(?:[^"\\]|\\.)*"|[,:]', lambda match: f" {match[0]}\n", text
            )
            text = re.sub("[^\0-~]", lambda match: _escape_unicode(match[0]), text)
        corrupted_payloads = [
            None,
            "",
            "<html>",
            text[:-1],
            text + "}",
            text + " x",
            "[]",
            "{}",
            "null",
            f"[{text}]",
        ]
        return self.mostly(text, corrupted_payloads, keep_prob)

    def status(self, success_prob=0.85):
        return self.mostly(
            200, [None, 201, 302, 400, 401, 403, 403, 404, 429, 500], success_prob
        )

    def line(self, keep_prob):
        def make_listing(id_field):
            return self.loose(
                keep_prob,
                **{id_field: self.choice(["A", "a", "B", "é", 5])},
                variation_id=self.mostly(
                    self.choice([None, 1, 2]), INTEGERS, keep_prob
                ),
                title=self.choice(TEXTS),
                seller_sku=self.choice(SKUS[:4]),
                sku=self.choice(SKUS[:4]),
            )

        price_fields = ("unit_price", "full_unit_price", "sale_fee")
        line_item = self.loose(
            keep_prob,
            item=make_listing("id"),
            quantity=self.mostly(2, INTEGERS),
            currency_id=self.choice(["BRL", ABSENT]),
            **{name: self.mostly(Decimal("9.9"), AMOUNTS) for name in price_fields},
        )
        return self.mostly(
            line_item | self.choice([{}, make_listing("item_id")]),
            MALFORMED_VALUES,
            keep_prob,
        )

    def order(self, keep_prob=0.9):
        def make_id(cardinality):
            return self.mostly(self.key(cardinality), INTEGERS, keep_prob)

        items = [self.line(keep_prob) for _ in range(self.randrange(4))]
        timestamps = ["2025-11-27T22:10:53.000-03:00", "2025-11-29T01:00:00Z"]
        order = self.loose(
            keep_prob,
            id=self.mostly(make_id(12), [200, 201, 202, 203, 204, 205]),
            pack_id=self.choice([None, make_id(5)]),
            packId=self.choice([ABSENT, 0, make_id(5)]),
            buyer=self.loose(keep_prob, id=make_id(5)),
            shipping=self.loose(keep_prob, id=make_id(5)),
            status=self.mostly("paid", ["PAID", "cancelled", None]),
            status_detail=self.mostly(None, TEXTS, keep_prob),
            currency_id=self.mostly("BRL", ["MXN"], keep_prob),
            total_amount=self.mostly(10, AMOUNTS, keep_prob),
            paid_amount=self.mostly(10, AMOUNTS, keep_prob),
            date_created=self.mostly(timestamps[0], TIMES, keep_prob),
            date_closed=self.mostly(None, TIMES, keep_prob**6),
            last_updated=self.mostly(self.choice(timestamps), TIMES, keep_prob),
            order_items=items,
            **self.mostly(
                {},
                [{"a.b": [[{"c": None}]], "a": {"b": [[{"c": 1}]]}, "ID": 3, "": {}}],
            ),
        )
        return self.mostly(order, MALFORMED_VALUES, keep_prob)

    def response(self, body):
        status = self.status(0.75)
        return {
            "http_status": status,
            "body": self.written(self.choice(ERROR_BODIES) if status == 403 else body),
        }

    def order_pages(self, page_id):
        run_id = self.key(40)
        orders = [
            self.order(0.9 if run_id % 2 else 0.995)
            for _ in range(self.choice([0, 1, 3, 20]))
        ]
        total = self.mostly(self.choice([0, 50, 51, 100, 150, 400]), ["101", -5, 2**63])
        return {
            "page_id": page_id,
            "run_id": run_id,
            "seller_id": self.key(12),
            "page_offset": self.mostly(
                self.choice([0, 0, 0, 50, 50, 100]), [-50, 25, 200], 0.9
            ),
            "fetched_at": self.moment(0, 5 * SECONDS_PER_DAY - 1),
            **self.response(
                self.loose(0.92, results=orders, paging=self.loose(total=total))
            ),
        }

    def order_details(self, detail_id):
        request = {
            "run_id": self.key(42),
            "order_id": self.key(12),
            "fetched_at": self.moment(0, 5 * SECONDS_PER_DAY - 1),
        }
        return {"detail_id": detail_id, **request, **self.response(self.order())}

    def profile(self):
        text_fields = (
            "nickname",
            "site_id",
            "email",
            "first_name",
            "last_name",
            "country_id",
        )
        return self.loose(
            id=self.key(14), **{name: self.choice(TEXTS) for name in text_fields}
        )

    def grant(self, **extra_fields):
        return self.loose(
            0.87,
            access_token=f"made-up-access-{self.randrange(999)}",
            refresh_token=f"made-up-refresh-{self.randrange(999)}",
            token_type="Bearer",
            scope="read",
            expires_in=self.choice([1, 60, 61, 62, 120, "660", -5, Decimal("360.5")]),
            **extra_fields,
        )

    def seller_ref(self):
        return self.mostly(
            str(self.key(12)),
            [None, "", "me", "0", "ID-0.2", "٣", "9" * 20, "0" * 30 + "3"],
        )

    def sync_runs(self, run_id):
        bundle = self.grant(
            seller_id=self.choice([self.seller_ref(), self.key(12), ABSENT]),
            expires_at=self.choice(
                [1764547260, 1764547261, " 1764547260.9 ", "17e8", -1, None, "soon"]
            ),
            me=self.choice([self.profile(), ABSENT]),
        )
        return {
            "run_id": run_id,
            "seller_ref": self.seller_ref(),
            "started_at": self.moment(
                *(day * SECONDS_PER_DAY for day in (-1, 0, 0, 2, 7, 9, 14, 21, 30))
            ),
            "bundle_json": self.written(bundle),
            "profile_json": self.written(self.profile(), 0.7),
        }

    def stored_orders(self, order_id):
        return {
            "order_id": order_id,
            "seller_id": self.key(8),
            "pack_id": self.choice([None, self.key(40)]),
            "buyer_id": self.maybe(self.key(12)),
            "shipping_id": self.maybe(self.randrange(200)),
            "status": self.mostly("paid", ["Paid", "paid ", "CANCELLED", None], 0.6),
            "currency_id": self.maybe("BRL", "BRL", "MXN"),
            "total_amount": self.money(),
            "paid_amount": self.money(),
            "date_created": self.moment(
                *(-day * SECONDS_PER_DAY for day in (0, 1, 6, 7, 8, 13, 14, 25, 31, 70))
            ),
            "last_updated": self.maybe(
                self.moment(
                    -4 * SECONDS_PER_DAY, -3 * SECONDS_PER_DAY, -2 * SECONDS_PER_DAY
                )
            ),
            "raw_json": self.written(self.order()),
            "synced_at": self.moment(-SECONDS_PER_DAY, 9 * SECONDS_PER_DAY),
        }

    def stored_items(self, line_id):
        return {
            "line_id": line_id,
            "order_id": self.key(160),
            "item_id": self.mostly(
                self.choice("AaBé￿\U0001f381"), [f"L{line_id % 40}"], 0.6
            ),
            "variation_id": self.choice([None, None, 0, 1]),
            "title": self.maybe("", *TEXTS),
            "sku": self.choice(SKUS),
            "quantity": self.choice([-1, 0, 1, 1, 2]),
            "currency_id": self.mostly("BRL", [None, "MXN"]),
            **{
                name: self.money()
                for name in ("unit_price", "full_unit_price", "sale_fee")
            },
            "raw_json": self.written(self.line(0.9)),
            "synced_at": self.moment(-SECONDS_PER_DAY, 9 * SECONDS_PER_DAY),
        }

    def stored_sellers(self, seller_id):
        return {
            "seller_id": seller_id,
            "site_id": self.maybe("XA", "XB"),
            "first_name": "Ana",
            "email": "",
        }

    def stored_tokens(self, row_index):
        return {
            "seller_id": row_index + 1,
            "access_token": self.mostly("made-up-access", [None, ""]),
            "refresh_token": self.mostly(
                "made-up-refresh", [None, ""], 0.6 if row_index else 1
            ),
            "obtained_at": at(-SECONDS_PER_DAY),
            "expires_at": self.maybe(self.moment()),
            "last_refresh_at": at(-SECONDS_PER_DAY),
            "revoked_at": self.choice([None, at(-5)]),
        }

    def stored_states(self, row_index):
        state_hash = hashlib.sha256(f"{row_index + 2:a>32}".encode()).hexdigest()
        return {
            "state_hash": self.mostly(state_hash, [state_hash[1:]], 0.9),
            "code_verifier": self.mostly("v" * 43, VERIFIERS, 0.4),
            "expires_at": self.maybe(self.moment(0, 0, -30 * SECONDS_PER_DAY - 60)),
            "requester": self.maybe("\U0001f381" * 255, "r" * 256),
            "used_at": self.mostly(
                None, [self.moment(0, -30 * SECONDS_PER_DAY - 60)], 0.6
            ),
        }

    def auth_events(self, event_id):
        state = f"{self.key(70):a>32}"
        return {
            "event_id": event_id,
            "kind": self.mostly(self.choice(["start", "callback"]), ["START"], 0.98),
            "event_at": self.moment(-600, 0, 0),
            "state_text": self.mostly(
                state, [None, "", state[1:], state.upper(), state + "\n"], 0.9
            ),
            "client_host": self.maybe("192.0.2.1", "\xa0host"),
            "user_agent": self.maybe("agent\n", "\U0001f381 " * 200),
            "code_verifier": self.mostly(f"{event_id:~>43}", VERIFIERS),
            "auth_code": self.mostly("made-up-code", [None, ""], 0.9),
            "token_status": self.status(),
            "token_body": self.written(self.grant()),
            "profile_status": self.status(),
            "profile_body": self.written(self.profile()),
        }

    def token_requests(self, request_id):
        error_codes = ["invalid_grant", "other", ABSENT]
        grant = self.grant(
            error=self.choice(error_codes), message=self.choice(error_codes)
        )
        return {
            "request_id": request_id,
            "seller_ref": self.seller_ref(),
            "requested_at": self.moment(-120, 0, 7200),
            "refresh_status": self.status(0.7),
            "refresh_body": self.written(grant),
        }

    def report_runs(self, report_id):
        edge_values = [None, "", " \t", "\xa0x/ß ", "xlsx", "pdf"]
        settings = {
            "billing_group": "ml",
            "document_type": "BILL",
            "report_format": "pdf",
        }
        run = {"report_id": report_id, "seller_id": self.key(9), "started_at": at(0)}
        return run | {
            name: self.mostly(default, edge_values)
            for name, default in settings.items()
        }

    def period(self):
        date_fields = "to end_date until period_to from since date_from".split()
        dates = {
            name: self.choice(["2025-10", "2025-9", "￿", "\U0001f381"])
            for name in date_fields
        }
        sampled_dates = dict(self.sample(sorted(dates.items()), self.randrange(3)))
        key = {
            self.choice(["key", "period_key", "id"]): self.choice(
                ["k1", "../mês 2", 7, "k" * 300]
            )
        }
        return self.mostly(self.loose(**sampled_dates, **key), MALFORMED_VALUES, 0.9)

    def charge_file(self):
        def make_csv_row():
            fields = [
                self.mostly(str(self.key(150)), ["", " 7 ", "1.0", '"8"']),
                self.choice(["2025-11-07T06:08:55.000-03:00", "20251107", "", "soon"]),
                self.mostly(str(self.key(9)), ["", "x"]),
                self.choice(["A", "a", "é", '""']),
                self.mostly("sale_fee", ["Sale_Fee", "shipping"]),
                self.choice(['"a,""b""\r\nc\n"', " pad ", "", "back\\", '""""', "#"]),
                self.mostly(
                    self.choice(["10", "20", "-2.50005"]), ["", "1e2", '"1,5"']
                ),
                self.choice(["BRL", "BRL", ""]),
            ]
            return ",".join(self.mostly(fields, [fields[:7], [*fields, ""], []], 0.9))

        header = self.mostly(
            self.choice(["", "﻿"]) + CSV_HEADER,
            [CSV_HEADER + ",x", " " + CSV_HEADER],
            0.9,
        )
        rows = [
            header,
            *(make_csv_row() for _ in range(self.randrange(5))),
            *self.choice([[], [""]]),
        ]
        content = self.choice(["\n", "\r\n"]).join(rows).encode()
        return self.mostly(content, [None, b"", content + b"\xff", b"\x1f\x8b"])

    def report_responses(self, response_id):
        periods = [self.period() for _ in range(self.choice([0, 1, 2, 3, 4, 5]))]
        period_payloads = [periods, {"z": periods, "a": []}, {"z": periods, "n": 1}]
        report_status = self.mostly(
            self.choice(["ready", "wait"]), ["READY ", "Failed", "error", "CANCELLED"]
        )
        bodies = {
            "periods": self.choice(
                [*period_payloads, self.loose(0.5, periods=ABSENT, data=periods)]
            ),
            "create": self.loose(
                fileId=self.choice([ABSENT, "../f ²"]), id=self.choice([3, "f"])
            ),
            "status": self.loose(
                status=self.choice([ABSENT, report_status]), report_status=report_status
            ),
            "download": self.loose(
                url=ABSENT, link=self.choice(["https://x.example", "HTTP://x"])
            ),
            "link": None,
        }
        step = self.choice([*bodies, "status"])
        content_types = [
            None,
            "",
            "Application/JSON; x",
            "Text/CSV",
            "text/plain",
            "x-spreadsheet",
            "other",
        ]
        return {
            "response_id": response_id,
            "report_id": self.mostly(self.key(60), [95], 0.98),
            "step": step,
            "received_at": self.moment(),
            "http_status": self.status(),
            "content_type": self.choice(content_types + content_types[2:3]),
            "body": self.written(bodies[step]),
            "file_bytes": self.charge_file() if step in ("download", "link") else None,
        }


def _escape_unicode(character):
    code_units = character.encode("utf-16-be").hex(" ", 2).split()
    return "".join(f"\\u{unit}" for unit in code_units)
