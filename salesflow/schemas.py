"""Table schemas and keys. Timestamps are stored in UTC without a time zone."""

MONEY = "DECIMAL(20,4)"
MONEY_TOTAL = "DECIMAL(38,4)"

SCHEMAS = {
    "sync_runs": """
        run_id BIGINT, seller_ref STRING, started_at TIMESTAMP_NTZ,
        bundle_json STRING, profile_json STRING""",
    "order_pages": """
        page_id BIGINT, run_id BIGINT, seller_id BIGINT, page_offset BIGINT,
        fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "order_details": """
        detail_id BIGINT, run_id BIGINT, order_id BIGINT,
        fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "stored_orders": f"""
        order_id BIGINT, seller_id BIGINT, pack_id BIGINT, buyer_id BIGINT, shipping_id BIGINT,
        status STRING, status_detail STRING, order_type STRING, currency_id STRING,
        total_amount {MONEY}, paid_amount {MONEY},
        date_created TIMESTAMP_NTZ, date_closed TIMESTAMP_NTZ, last_updated TIMESTAMP_NTZ,
        raw_json STRING, synced_at TIMESTAMP_NTZ""",
    "stored_items": f"""
        line_id BIGINT, order_id BIGINT, item_id STRING, variation_id BIGINT,
        title STRING, sku STRING, quantity BIGINT, currency_id STRING,
        unit_price {MONEY}, full_unit_price {MONEY}, sale_fee {MONEY},
        raw_json STRING, synced_at TIMESTAMP_NTZ""",
    "stored_sellers": """
        seller_id BIGINT, nickname STRING, site_id STRING, email STRING,
        first_name STRING, last_name STRING, country_id STRING, raw_json STRING""",
    "stored_tokens": """
        seller_id BIGINT, access_token STRING, refresh_token STRING, token_type STRING,
        scope STRING, obtained_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ,
        last_refresh_at TIMESTAMP_NTZ, revoked_at TIMESTAMP_NTZ""",
    "stored_states": """
        state_hash STRING, code_verifier STRING, expires_at TIMESTAMP_NTZ,
        requester STRING, used_at TIMESTAMP_NTZ""",
    "auth_events": """
        event_id BIGINT, kind STRING, event_at TIMESTAMP_NTZ, state_text STRING,
        client_host STRING, user_agent STRING, code_verifier STRING, auth_code STRING,
        token_status INT, token_body STRING, profile_status INT, profile_body STRING""",
    "token_requests": """
        request_id BIGINT, seller_ref STRING, requested_at TIMESTAMP_NTZ,
        refresh_status INT, refresh_body STRING""",
    "report_runs": """
        report_id BIGINT, seller_id BIGINT, started_at TIMESTAMP_NTZ,
        billing_group STRING, document_type STRING, report_format STRING""",
    "report_responses": """
        response_id BIGINT, report_id BIGINT, step STRING, received_at TIMESTAMP_NTZ,
        http_status INT, content_type STRING, body STRING, file_bytes BINARY""",
}

# Deduplication key for each log table, since a row may be delivered more than once.
LOG_ID_COLUMNS = {
    "order_pages": "page_id",
    "order_details": "detail_id",
    "auth_events": "event_id",
    "token_requests": "request_id",
    "report_responses": "response_id",
}

ORDER_KEY = ("order_id",)
# This key compares variation_id with null-safe equality.
LINE_KEY = ("order_id", "item_id", "variation_id")
# These order columns are set on insert and never updated.
PARTY_COLUMNS = ("seller_id", "pack_id", "buyer_id", "shipping_id")
