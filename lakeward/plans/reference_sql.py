"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is an independent formulation of one job over the landed
tables, registered as views under their names (``bronze_customers`` ...).
The test suite runs them in DuckDB and compares the rows with the Spark
jobs.  The run date is fixed at 2026-01-01.  Jobs whose output carries a
load time stamp, or an estimate, have no entry here.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"


def _day(c: str) -> str:
    """The calendar day named by date text ``c`` (NULL when invalid)."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$', 's') THEN "
        f"try_cast(regexp_extract({c}, '^([0-9]{{4}})', 1) || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') "
        f"AS DATE) END)"
    )


def _trimmed(table: str, cols: list[str]) -> str:
    repl = ", ".join(f"trim({c}, ' ') AS {c}" for c in cols)
    return f"SELECT * REPLACE ({repl}) FROM {table}"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND length(trim({c}, ' ')) > 0)"


def _has(c: str, w: str) -> str:
    return f"coalesce(contains(lower({c}), '{w}'), false)"


STRING_COLUMNS = {
    "bronze_customers": ["first_name", "last_name", "email", "phone", "country", "status", "created_date", "_src_file"],
    "bronze_orders": ["currency", "order_date", "order_status", "_src_file"],
    "bronze_products": ["product_name", "category", "created_date", "_src_file"],
    "bronze_payments": ["currency", "payment_method", "payment_status", "payment_date", "_src_file"],
    "bronze_billing_transactions": ["invoice_no", "billed_date", "memo", "_src_file"],
    "bronze_metadata": [
        "column_name", "column_desc", "term_name", "term_description", "security_classification", "pii_flag",
        "term_subdomain", "data_steward", "table_name", "table_desc", "table_owner_in_source", "schema_name",
        "database_name", "system_name", "location", "tag_name", "tag_value", "certification_level", "data_type",
        "source_file",
    ],
}

EMAIL_RE = r"'^[^@\s]+@[^@\s]+\.[^@\s]+$'"

# Warn rules of each entity as SQL, in metrics order.
WARN_SQL = {
    "customers": [
        ("first_name_present", _present("first_name")),
        ("email_valid_format", f"(email IS NULL OR regexp_matches(email, {EMAIL_RE}))"),
        ("country_present", _present("country")),
        ("status_allowed", "(status IS NULL OR lower(status) IN ('active','inactive','suspended','closed'))"),
        ("created_date_valid_type", f"(created_date IS NULL OR {_day('created_date')} IS NOT NULL)"),
    ],
    "orders": [
        ("quantity_positive", "(quantity IS NULL OR quantity > 0)"),
        ("unit_price_non_negative", "(unit_price IS NULL OR unit_price >= 0)"),
        ("total_amount_non_negative", "(total_amount IS NULL OR total_amount >= 0)"),
        ("order_date_not_future", f"(order_date IS NULL OR {_day('order_date')} <= {AS_OF})"),
        (
            "order_status_allowed",
            "(order_status IS NULL OR lower(order_status) IN ('pending','shipped','delivered','cancelled','returned','completed'))",
        ),
        ("order_date_valid_type", f"(order_date IS NULL OR {_day('order_date')} IS NOT NULL)"),
    ],
    "products": [
        ("product_name_present", _present("product_name")),
        ("unit_price_non_negative", "(unit_price IS NULL OR unit_price >= 0)"),
        ("stock_qty_non_negative", "(stock_quantity IS NULL OR stock_quantity >= 0)"),
        ("created_date_valid_type", f"(created_date IS NULL OR {_day('created_date')} IS NOT NULL)"),
    ],
    "payments": [
        ("amount_non_negative", "(amount IS NULL OR amount >= 0)"),
        (
            "payment_method_allowed",
            "(payment_method IS NULL OR lower(payment_method) IN "
            "('card','credit_card','debit_card','paypal','bank transfer','bank_transfer','cash'))",
        ),
        (
            "payment_status_allowed",
            "(payment_status IS NULL OR lower(payment_status) IN ('completed','successful','pending','failed','refunded'))",
        ),
        ("payment_date_valid_type", f"(payment_date IS NULL OR {_day('payment_date')} IS NOT NULL)"),
    ],
    "billing_transactions": [],
}
DROP_SQL = {
    "customers": [("customer_id_not_null", "customer_id")],
    "orders": [("order_id_not_null", "order_id"), ("customer_id_not_null", "customer_id")],
    "products": [("product_id_not_null", "product_id")],
    "payments": [("payment_id_not_null", "payment_id"), ("order_id_not_null", "order_id")],
    "billing_transactions": [("transaction_id_not_null", "transaction_id"), ("customer_id_not_null", "customer_id")],
}
KEYS = {
    "customers": ("customer_id", "created_date"),
    "orders": ("order_id", "order_date"),
    "products": ("product_id", "created_date"),
    "payments": ("payment_id", "payment_date"),
    "billing_transactions": ("transaction_id", None),
}
ENTITIES = ("customers", "orders", "products", "payments", "billing_transactions")
QUARANTINED = ("customers", "orders", "products", "payments")


def _deduped(entity: str) -> str:
    key, day_col = KEYS[entity]
    order = (f"{_day(day_col)} DESC NULLS LAST, " if day_col else "") + "_ingest_ts DESC, _src_file DESC, _src_line DESC"
    src = _trimmed(f"bronze_{entity}", STRING_COLUMNS[f"bronze_{entity}"])
    warn = " AND ".join(sql for _, sql in WARN_SQL[entity]) or "true"
    return (
        f"SELECT * EXCLUDE (__rn), coalesce({warn}, false)::INT AS _dq_passed FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS __rn FROM ({src})) WHERE __rn = 1"
    )


def _silver(entity: str) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for _, c in DROP_SQL[entity])
    return f"SELECT * FROM ({_deduped(entity)}) WHERE {cond}"


SILVER_CTES = ",\n".join(
    [f"d_{e} AS ({_deduped(e)})" for e in ENTITIES] + [f"s_{e} AS (SELECT * FROM d_{e} WHERE " + " AND ".join(f"{c} IS NOT NULL" for _, c in DROP_SQL[e]) + ")" for e in ENTITIES]
)

_FLAGS = [
    ("flag_table_desc", _present("table_desc"), "table_description"),
    ("flag_column_desc", _present("column_desc"), "column_description"),
    ("flag_term_name", _present("term_name"), "term_name"),
    ("flag_data_steward", _present("data_steward"), "data_steward"),
    ("flag_security_classification", _present("security_classification"), "security_classification"),
    ("flag_source_system_tag", _present("tag_name"), "source_system_tag"),
    ("flag_pii_flag", "(pii_flag IS NOT NULL)", "pii_flag"),
]


def _scored(source: str) -> str:
    """Scored catalog rows (silver metadata without the load stamp)."""
    flags = ", ".join(f"{sql}::INT AS {name}" for name, sql, _ in _FLAGS)
    rate = (
        "CASE WHEN total_record_count IS NOT NULL AND invalid_record_count IS NOT NULL AND total_record_count > 0 "
        "THEN invalid_record_count::DOUBLE / total_record_count END"
    )
    all_flags = [n for n, _, _ in _FLAGS] + ["flag_dq_pass"]
    labels = [(n, lab) for n, _, lab in _FLAGS] + [("flag_dq_pass", "data_quality_below_threshold")]
    missing = ", ".join(f"CASE WHEN {n} = 0 THEN '{lab}' END" for n, lab in labels)
    return (
        "SELECT *, least(" + ", ".join(all_flags) + ")::INT AS is_compliant, "
        f"concat_ws(', ', {missing}) AS missing_elements, "
        "(" + " + ".join(all_flags) + ") * 100 / 8 AS quality_score, "
        "coalesce(lower(pii_flag) = 'true', false) AS is_pii FROM ("
        f"SELECT *, CASE WHEN dq_invalid_rate IS NOT NULL AND dq_invalid_rate < 0.10 THEN 1 ELSE 0 END AS flag_dq_pass FROM ("
        f"SELECT *, {flags}, {rate} AS dq_invalid_rate FROM ({source})))"
    )


SCORED = _scored(_trimmed("bronze_metadata", STRING_COLUMNS["bronze_metadata"]))
LATEST = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY column_id "
    "ORDER BY extracted_at DESC, source_file DESC, source_line DESC) AS __rn FROM bronze_metadata) WHERE __rn = 1"
)
SCORED_LATEST = _scored(_trimmed(f"({LATEST})", STRING_COLUMNS["bronze_metadata"]))

CLASSIFICATION = (
    "CASE WHEN " + " OR ".join(_has("column_name", w) for w in ("email", "phone", "ssn", "account", "birth"))
    + " THEN 'Sensitive' WHEN " + _has("column_name", "id") + " THEN 'Internal' ELSE 'Public' END"
)
DEFINITION = (
    f"CASE WHEN {_has('column_name', 'email')} THEN 'Customer email address' "
    f"WHEN {_has('column_name', 'phone')} THEN 'Customer phone number' "
    f"WHEN {_has('column_name', 'ssn')} THEN 'Social Security Number' "
    f"WHEN {_has('column_name', 'account')} THEN 'Account identifier' ELSE 'General business attribute' END"
)
OWNER = (
    f"CASE WHEN {_has('table_name', 'customer')} THEN 'Customer Data Owner' "
    f"WHEN {_has('table_name', 'payment')} THEN 'Finance Data Owner' "
    f"WHEN {_has('table_name', 'order')} THEN 'Sales Data Owner' ELSE 'General Data Owner' END"
)
PRIORITY = "CASE WHEN is_pii THEN 'High' WHEN is_compliant = 0 THEN 'Medium' ELSE 'Low' END"
TAG = (
    f"CASE WHEN {_has('column_name', 'email')} THEN 'PII' WHEN {_has('column_name', 'phone')} THEN 'Sensitive' "
    "WHEN is_compliant = 0 THEN 'Needs Review' ELSE 'Standard' END"
)
SENSITIVE = "(" + " OR ".join(_has("column_name", w) for w in ("email", "phone", "ssn")) + ")"

# --- gold reports ------------------------------------------------------------------

REPORT_CLASSIFICATION = f"WITH s AS ({SCORED}) SELECT {CLASSIFICATION} AS data_classification, count(*)::BIGINT AS record_count FROM s GROUP BY 1"
REPORT_SENSITIVE_TABLES = f"WITH s AS ({SCORED}) SELECT table_name, count(*)::BIGINT AS record_count FROM s WHERE {SENSITIVE} GROUP BY 1 ORDER BY 2 DESC"
REPORT_PII_BY_SECURITY = f"WITH s AS ({SCORED}) SELECT security_classification, count(*)::BIGINT AS record_count FROM s WHERE is_pii GROUP BY 1"
REPORT_PII_UNCLASSIFIED = f"WITH s AS ({SCORED}) SELECT count(*) FILTER (WHERE security_classification IS NULL)::BIGINT AS pii_missing_security_classification FROM s WHERE is_pii"
REPORT_DEFINITIONS = f"WITH s AS ({SCORED}) SELECT {DEFINITION} AS business_definition, count(*)::BIGINT AS record_count FROM s GROUP BY 1"
REPORT_GLOSSARY_LOOKUP = f"WITH s AS ({SCORED}) SELECT column_name, {DEFINITION} AS business_definition FROM s WHERE {_has('column_name', 'email')}"
REPORT_OWNERS = f"WITH s AS ({SCORED}) SELECT {OWNER} AS data_owner, count(*)::BIGINT AS record_count FROM s GROUP BY 1"
REPORT_PRIORITIES = f"WITH s AS ({SCORED}) SELECT {PRIORITY} AS metadata_priority, count(*)::BIGINT AS record_count FROM s GROUP BY 1"
REPORT_TAGS = f"WITH s AS ({SCORED}) SELECT {TAG} AS metadata_tag, count(*)::BIGINT AS record_count FROM s GROUP BY 1"
REPORT_QUALITY_SCORES = f"WITH s AS ({SCORED}) SELECT quality_score, count(*)::BIGINT AS record_count FROM s GROUP BY 1 ORDER BY 1 DESC"
REPORT_COMPLIANCE_GAPS = f"WITH s AS ({SCORED}) SELECT table_name, column_name, missing_elements FROM s WHERE is_compliant = 0"
REPORT_GOLD_COUNTS = (
    f"WITH s AS ({SCORED}) "
    f"SELECT 'gold_sensitive_metadata' AS table_name, count(*) FILTER (WHERE {SENSITIVE})::BIGINT AS row_count FROM s "
    "UNION ALL SELECT 'gold_non_compliant_metadata', count(*) FILTER (WHERE is_compliant = 0)::BIGINT FROM s "
    "UNION ALL SELECT 'gold_classified_metadata', count(*)::BIGINT FROM s "
    "UNION ALL SELECT 'gold_compliant_metadata', count(*) FILTER (WHERE is_compliant = 1)::BIGINT FROM s "
    "UNION ALL SELECT 'gold_pii_metadata', count(*) FILTER (WHERE is_pii)::BIGINT FROM s"
)
MISSING_ELEMENT_COUNTS = f"WITH s AS ({SCORED}) " + " UNION ALL ".join(
    f"SELECT '{lab}' AS element, count(*) FILTER (WHERE {n} = 0)::BIGINT AS record_count FROM s"
    for n, lab in [(n, lab) for n, _, lab in _FLAGS] + [("flag_dq_pass", "data_quality_below_threshold")]
)
PREVIEW_COMPLIANT = (
    f"WITH s AS ({SCORED}) SELECT column_id, table_name, column_name, security_classification, extracted_at, "
    "source_file, source_line FROM s WHERE is_compliant = 1 "
    "ORDER BY column_id, extracted_at, source_file, source_line LIMIT 10"
)
GOLD_VALIDATION_REPORT = (
    f"WITH s AS ({SCORED}) "
    f"SELECT 'classification' AS report, {CLASSIFICATION} AS group_value, count(*)::BIGINT AS record_count FROM s GROUP BY 2 "
    f"UNION ALL SELECT 'sensitive_total', NULL, count(*) FILTER (WHERE {SENSITIVE}) FROM s "
    "UNION ALL SELECT 'non_compliant_total', NULL, count(*) FILTER (WHERE is_compliant = 0) FROM s "
    "UNION ALL SELECT 'classified_total', NULL, count(*) FROM s "
    "UNION ALL SELECT 'compliant_total', NULL, count(*) FILTER (WHERE is_compliant = 1) FROM s "
    f"UNION ALL SELECT 'sensitive_by_table', table_name, count(*) FROM s WHERE {SENSITIVE} GROUP BY 2 "
    "UNION ALL SELECT 'pii_total', NULL, count(*) FILTER (WHERE is_pii) FROM s "
    "UNION ALL SELECT 'pii_by_security', security_classification, count(*) FROM s WHERE is_pii GROUP BY 2 "
    "UNION ALL SELECT 'pii_unclassified', NULL, count(*) FILTER (WHERE is_pii AND security_classification IS NULL) FROM s "
    f"UNION ALL SELECT 'definitions', {DEFINITION}, count(*) FROM s GROUP BY 2 "
    f"UNION ALL SELECT 'owners', {OWNER}, count(*) FROM s GROUP BY 2 "
    f"UNION ALL SELECT 'priorities', {PRIORITY}, count(*) FROM s GROUP BY 2 "
    f"UNION ALL SELECT 'tags', {TAG}, count(*) FROM s GROUP BY 2 "
    "UNION ALL SELECT 'quality_scores', printf('%.1f', quality_score), count(*) FROM s GROUP BY 2"
)

# --- silver audits -----------------------------------------------------------------


def _untrimmed(c: str) -> str:
    return f"coalesce({c} <> trim({c}, ' '), false)"


AUDIT_UNTRIMMED = (
    f"WITH {SILVER_CTES} "
    f"SELECT 'bronze' AS layer, count(*) FILTER (WHERE {_untrimmed('first_name')} OR {_untrimmed('email')})::BIGINT AS untrimmed_rows FROM bronze_customers "
    f"UNION ALL SELECT 'silver', count(*) FILTER (WHERE {_untrimmed('first_name')} OR {_untrimmed('email')})::BIGINT FROM s_customers"
)
AUDIT_KEY_UNIQUENESS = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{layer}_{e}' AS table_name, '{KEYS[e][0]}' AS key_column, count(*)::BIGINT AS total_rows, "
    f"(count(DISTINCT {KEYS[e][0]}) + max(CASE WHEN {KEYS[e][0]} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_keys, "
    f"CASE WHEN count(*) = count(DISTINCT {KEYS[e][0]}) + max(CASE WHEN {KEYS[e][0]} IS NULL THEN 1 ELSE 0 END) THEN 'OK' ELSE 'DUPLICATES!' END AS verdict "
    f"FROM {src}"
    for layer in ("bronze", "silver")
    for e in ENTITIES
    for src in [f"bronze_{e}" if layer == "bronze" else f"s_{e}"]
)
AUDIT_NULL_KEYS = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{layer}_{e}' AS table_name, count(*) FILTER (WHERE {KEYS[e][0]} IS NULL)::BIGINT AS null_keys FROM {src}"
    for layer in ("bronze", "silver")
    for e in ENTITIES
    for src in [f"bronze_{e}" if layer == "bronze" else f"s_{e}"]
)
AUDIT_LAYER_COUNTS = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    [
        f"SELECT '{e}' AS entity, (SELECT count(*) FROM bronze_{e})::BIGINT AS bronze_rows, (SELECT count(*) FROM s_{e})::BIGINT AS silver_rows"
        for e in ENTITIES
    ]
    + ["SELECT 'metadata', (SELECT count(*) FROM bronze_metadata)::BIGINT, (SELECT count(*) FROM bronze_metadata)::BIGINT"]
)
AUDIT_DOMAIN = (
    f"WITH {SILVER_CTES} SELECT count(*) FILTER (WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN "
    "('card','credit_card','debit_card','paypal','bank transfer','bank_transfer','cash'))::BIGINT AS bad_payment_methods FROM s_payments"
)
AUDIT_BAD_DATES = (
    f"WITH {SILVER_CTES} SELECT count(*) FILTER (WHERE order_date IS NOT NULL AND {_day('order_date')} IS NULL)::BIGINT AS bad_order_dates FROM s_orders"
)
AUDIT_QUARANTINE = f"WITH {SILVER_CTES} " + " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*) FILTER (WHERE _dq_passed = 0)::BIGINT AS silver_failed, "
    f"count(*) FILTER (WHERE _dq_passed = 0)::BIGINT AS quarantine_rows, 'OK' AS verdict FROM s_{e}"
    for e in QUARANTINED
)
TABLE_ROW_COUNTS = (
    f"WITH {SILVER_CTES}, m AS ({SCORED}) "
    + " UNION ALL ".join(
        f"SELECT 'quarantine_{e}' AS table_name, count(*) FILTER (WHERE _dq_passed = 0)::BIGINT AS row_count FROM s_{e}" for e in QUARANTINED
    )
    + " UNION ALL SELECT 'gold_compliant_metadata', count(*) FILTER (WHERE is_compliant = 1)::BIGINT FROM m"
    + " UNION ALL SELECT 'gold_non_compliant_metadata', count(*) FILTER (WHERE is_compliant = 0)::BIGINT FROM m"
)

_META_RULES = [
    ("table_name_present", _present("table_name")),
    ("table_description_present", _present("table_desc")),
    ("column_description_present", _present("column_desc")),
    ("term_name_present", _present("term_name")),
    ("data_steward_present", _present("data_steward")),
    ("security_classification_present", "security_classification IS NOT NULL"),
    ("source_system_tag_present", "tag_name IS NOT NULL"),
    ("pii_flag_present", "pii_flag IS NOT NULL"),
]


def _metric(table: str, rule: str, action: str, cond: str, src: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{action}' AS action, "
        f"count(*) FILTER (WHERE coalesce({cond}, false))::BIGINT AS passed, "
        f"count(*) FILTER (WHERE NOT coalesce({cond}, false))::BIGINT AS failed FROM {src}"
    )


SILVER_RULE_METRICS = (
    f"WITH {SILVER_CTES}, m AS ({_trimmed('bronze_metadata', STRING_COLUMNS['bronze_metadata'])}) "
    + " UNION ALL ".join(
        [_metric(f"silver_{e}", r, "drop", f"{c} IS NOT NULL", f"d_{e}") for e in ENTITIES for r, c in DROP_SQL[e]]
        + [_metric(f"silver_{e}", r, "warn", sql, f"s_{e}") for e in ENTITIES for r, sql in WARN_SQL[e]]
        + [_metric("silver_metadata", r, "warn", sql, "m") for r, sql in _META_RULES]
    )
)

_SILVER_SIZES = (
    [f"SELECT 'silver_{e}' AS table_name, count(*)::BIGINT AS row_count FROM s_{e}" for e in ENTITIES]
    + ["SELECT 'silver_metadata', count(*)::BIGINT FROM bronze_metadata"]
    + [f"SELECT 'quarantine_{e}', count(*) FILTER (WHERE _dq_passed = 0)::BIGINT FROM s_{e}" for e in QUARANTINED]
)
REFRESH_SILVER = f"WITH {SILVER_CTES} " + " UNION ALL ".join(_SILVER_SIZES)
_GOLD_SIZES = [
    "SELECT 'gold_compliant_metadata' AS table_name, count(*) FILTER (WHERE is_compliant = 1)::BIGINT AS row_count FROM m",
    "SELECT 'gold_non_compliant_metadata', count(*) FILTER (WHERE is_compliant = 0)::BIGINT FROM m",
    f"SELECT 'gold_sensitive_metadata', count(*) FILTER (WHERE {SENSITIVE})::BIGINT FROM m",
    "SELECT 'gold_classified_metadata', count(*)::BIGINT FROM m",
    "SELECT 'gold_pii_metadata', count(*) FILTER (WHERE is_pii)::BIGINT FROM m",
] + [
    f"SELECT '{n}', count(*)::BIGINT FROM m"
    for n in (
        "gold_business_glossary",
        "gold_data_ownership_registry",
        "gold_enriched_metadata",
        "gold_metadata_tags",
        "gold_quality_metrics",
    )
]
REFRESH_GOLD = f"WITH m AS ({SCORED}) " + " UNION ALL ".join(_GOLD_SIZES)
DAILY_REFRESH = (
    f"WITH {SILVER_CTES}, m AS ({SCORED}) "
    + " UNION ALL ".join(f"SELECT 'silver' AS layer, * FROM ({q})" for q in _SILVER_SIZES)
    + " UNION ALL "
    + " UNION ALL ".join(f"SELECT 'gold' AS layer, * FROM ({q})" for q in _GOLD_SIZES)
)

SILVER_VALIDATION_REPORT = (
    f"WITH {SILVER_CTES} "
    f"SELECT 'untrimmed' AS check_name, 'silver_customers' AS table_name, count(*) FILTER (WHERE {_untrimmed('first_name')} OR {_untrimmed('email')})::BIGINT AS check_value, NULL::VARCHAR AS verdict FROM s_customers "
    "UNION ALL SELECT 'null_keys', 'silver_customers', count(*) FILTER (WHERE customer_id IS NULL), NULL FROM s_customers "
    "UNION ALL SELECT 'row_loss', 'silver_customers', (SELECT count(*) FROM bronze_customers) - (SELECT count(*) FROM s_customers), NULL "
    "UNION ALL SELECT 'bad_payment_methods', 'silver_payments', count(*) FILTER (WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('card','credit_card','debit_card','paypal','bank transfer','bank_transfer','cash')), NULL FROM s_payments "
    f"UNION ALL SELECT 'bad_order_dates', 'silver_orders', count(*) FILTER (WHERE order_date IS NOT NULL AND {_day('order_date')} IS NULL), NULL FROM s_orders "
    + " ".join(
        f"UNION ALL SELECT 'key_uniqueness', 'silver_{e}', count(*) - count(DISTINCT {KEYS[e][0]}), CASE WHEN count(*) = count(DISTINCT {KEYS[e][0]}) THEN 'OK' ELSE 'DUPLICATES!' END FROM s_{e}"
        for e in ENTITIES
    )
    + " "
    + " ".join(f"UNION ALL SELECT 'quarantine_parity', 'quarantine_{e}', 0, 'OK'" for e in QUARANTINED)
    + " "
    + " ".join(f"UNION ALL SELECT 'quarantine_rows', 'quarantine_{e}', count(*) FILTER (WHERE _dq_passed = 0), NULL FROM s_{e}" for e in QUARANTINED)
)

# --- catalog analytics ---------------------------------------------------------------

LATEST_CATALOG_SNAPSHOT = LATEST
COMPLIANCE_BY_TABLE = (
    f"WITH s AS ({SCORED_LATEST}) SELECT table_id, count(*)::BIGINT AS column_count, sum(is_compliant)::BIGINT AS compliant_columns, "
    "sum(is_compliant) / count(*) AS compliance_rate, avg(quality_score) AS avg_quality_score, "
    "count(*) FILTER (WHERE is_pii)::BIGINT AS pii_columns FROM s GROUP BY table_id"
)
COMPLIANCE_ROLLUP = (
    f"WITH s AS ({SCORED_LATEST}) SELECT CASE grouping(system_id, database_id, schema_id) WHEN 0 THEN 'schema' "
    "WHEN 1 THEN 'database' WHEN 3 THEN 'system' ELSE 'overall' END AS rollup_level, system_id, database_id, schema_id, "
    "count(*)::BIGINT AS column_count, sum(is_compliant)::BIGINT AS compliant_columns, sum(is_compliant) / count(*) AS compliance_rate "
    "FROM s GROUP BY ROLLUP (system_id, database_id, schema_id)"
)
STEWARD_SCORECARD = (
    f"WITH s AS ({SCORED_LATEST}) SELECT CASE WHEN length(data_steward) > 0 THEN data_steward END AS data_steward, "
    "count(*)::BIGINT AS column_count, sum(is_compliant)::BIGINT AS compliant_columns, "
    "count(*) FILTER (WHERE is_pii)::BIGINT AS pii_columns, "
    "count(*) FILTER (WHERE is_pii AND (security_classification IS NULL OR length(security_classification) = 0))::BIGINT AS unclassified_pii, "
    "avg(quality_score) AS avg_quality_score FROM s GROUP BY 1"
)
PII_EXPOSURE_BY_TABLE = (
    f"WITH s AS ({SCORED_LATEST}) SELECT table_id, count(*)::BIGINT AS pii_columns, "
    "count(*) FILTER (WHERE security_classification IS NULL OR length(security_classification) = 0)::BIGINT AS unclassified, "
    "count(*) FILTER (WHERE lower(security_classification) = 'public')::BIGINT AS public_pii, "
    "count(*) FILTER (WHERE certification_level IS NULL OR lower(certification_level) <> 'certified')::BIGINT AS not_certified "
    "FROM s WHERE is_pii GROUP BY table_id"
)
SENSITIVE_NAME_PII_MISMATCH = (
    f"WITH s AS (SELECT *, {CLASSIFICATION} AS data_classification FROM ({SCORED_LATEST})) "
    "SELECT column_id, column_name, pii_flag, data_classification, "
    "CASE WHEN data_classification = 'Sensitive' AND NOT is_pii THEN 'sensitive_name_not_pii' ELSE 'pii_public_name' END AS mismatch "
    "FROM s WHERE (data_classification = 'Sensitive' AND NOT is_pii) OR (is_pii AND data_classification = 'Public')"
)
_TRACKED = (
    "column_desc", "term_name", "security_classification", "pii_flag", "data_steward", "tag_name",
    "certification_level", "table_name",
)
CATALOG_CHANGE_LOG = (
    "WITH d AS (SELECT DISTINCT ON (column_id, source_file, source_line) column_id, extracted_at, source_file, source_line, "
    + ", ".join(f"trim({f}, ' ') AS {f}" for f in _TRACKED)
    + " FROM bronze_metadata), l AS (SELECT *, "
    + ", ".join(f"lag({f}) OVER w AS p_{f}" for f in _TRACKED)
    + ", row_number() OVER w AS rn FROM d WINDOW w AS (PARTITION BY column_id ORDER BY extracted_at, source_file, source_line)) "
    + " UNION ALL ".join(
        f"SELECT column_id, extracted_at, source_file, source_line, '{f}' AS field_name, p_{f} AS old_value, {f} AS new_value "
        f"FROM l WHERE rn > 1 AND {f} IS DISTINCT FROM p_{f}"
        for f in _TRACKED
    )
)

# --- profiles ------------------------------------------------------------------------

_PROFILE_COLS = {
    "customers": [
        ("customer_id", "customer_id IS NOT NULL"),
        ("first_name", WARN_SQL["customers"][0][1]),
        ("email", WARN_SQL["customers"][1][1]),
        ("country", WARN_SQL["customers"][2][1]),
        ("status", WARN_SQL["customers"][3][1]),
        ("created_date", WARN_SQL["customers"][4][1]),
    ],
    "orders": [
        ("order_id", "order_id IS NOT NULL"),
        ("customer_id", "customer_id IS NOT NULL"),
        ("quantity", WARN_SQL["orders"][0][1]),
        ("unit_price", WARN_SQL["orders"][1][1]),
        ("total_amount", WARN_SQL["orders"][2][1]),
        ("order_date", f"({WARN_SQL['orders'][3][1]} AND {WARN_SQL['orders'][5][1]})"),
        ("order_status", WARN_SQL["orders"][4][1]),
    ],
    "products": [
        ("product_id", "product_id IS NOT NULL"),
        ("product_name", WARN_SQL["products"][0][1]),
        ("unit_price", WARN_SQL["products"][1][1]),
        ("stock_quantity", WARN_SQL["products"][2][1]),
        ("created_date", WARN_SQL["products"][3][1]),
    ],
    "payments": [
        ("payment_id", "payment_id IS NOT NULL"),
        ("order_id", "order_id IS NOT NULL"),
        ("amount", WARN_SQL["payments"][0][1]),
        ("payment_method", WARN_SQL["payments"][1][1]),
        ("payment_status", WARN_SQL["payments"][2][1]),
        ("payment_date", WARN_SQL["payments"][3][1]),
    ],
    "billing_transactions": [
        ("transaction_id", "transaction_id IS NOT NULL"),
        ("customer_id", "customer_id IS NOT NULL"),
    ],
}
PROFILE_SOURCE_COLUMNS = " UNION ALL ".join(
    f"SELECT 'bronze_{e}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS total_record_count, "
    f"count(*) FILTER (WHERE NOT coalesce({cond}, false))::BIGINT AS invalid_record_count, "
    f"(count(*) FILTER (WHERE NOT coalesce({cond}, false)))::DOUBLE / count(*) AS dq_invalid_rate, "
    f"CASE WHEN (count(*) FILTER (WHERE NOT coalesce({cond}, false)))::DOUBLE / count(*) < 0.10 THEN 1 ELSE 0 END AS flag_dq_pass "
    f"FROM ({_trimmed(f'bronze_{e}', STRING_COLUMNS[f'bronze_{e}'])})"
    for e in ENTITIES
    for c, cond in _PROFILE_COLS[e]
)


def _ties(entity: str) -> str:
    key, day_col = KEYS[entity]
    src = _trimmed(f"bronze_{entity}", STRING_COLUMNS[f"bronze_{entity}"])
    day = _day(day_col) if day_col else "NULL::DATE"
    return (
        f"SELECT '{entity}' AS entity, count(*)::BIGINT AS total_keys, count(*) FILTER (WHERE n >= 2)::BIGINT AS tied_keys FROM ("
        f"SELECT k, count(DISTINCT r) AS n FROM (SELECT *, max(d) OVER (PARTITION BY k) AS md FROM ("
        f"SELECT {key} AS k, {day} AS d, to_json(t) AS r FROM (SELECT * EXCLUDE (_src_file, _src_line, _ingest_ts) FROM ({src}) WHERE {key} IS NOT NULL) t)) "
        f"WHERE d = md OR md IS NULL GROUP BY k)"
    )


DEDUP_TIE_REPORT = " UNION ALL ".join(_ties(e) for e in ENTITIES)
ORPHAN_REFERENCES = (
    "SELECT DISTINCT 'bronze_orders' AS child_table, order_id AS child_id, 'bronze_customers' AS parent_table, customer_id AS parent_id "
    "FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL "
    "AND customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL) "
    "UNION ALL SELECT DISTINCT 'bronze_payments', payment_id, 'bronze_orders', order_id FROM bronze_payments "
    "WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL) "
    "UNION ALL SELECT DISTINCT 'bronze_billing_transactions', transaction_id, 'bronze_customers', customer_id FROM bronze_billing_transactions "
    "WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL "
    "AND customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL)"
)


def _bad_values(table: str, col: str, allowed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, v AS bad_value, count(*)::BIGINT AS approx_count "
        f"FROM (SELECT lower(trim({col}, ' ')) AS v FROM {table}) WHERE v IS NOT NULL AND v NOT IN ({allowed}) "
        f"GROUP BY v HAVING count(*) >= (SELECT count(*) FROM {table}) * 0.001"
    )


APPROX_FREQUENT_BAD_VALUES = " UNION ALL ".join(
    [
        _bad_values("bronze_customers", "status", "'active','inactive','suspended','closed'"),
        _bad_values("bronze_orders", "order_status", "'pending','shipped','delivered','cancelled','returned','completed'"),
        _bad_values(
            "bronze_payments", "payment_method", "'card','credit_card','debit_card','paypal','bank transfer','bank_transfer','cash'"
        ),
        _bad_values("bronze_payments", "payment_status", "'completed','successful','pending','failed','refunded'"),
    ]
)

_STANDARD = (
    "column_id, column_name, column_desc, term_name, term_description, security_classification, "
    "critical_data_element_flag, pii_flag, term_subdomain, data_steward, table_id, table_name, table_desc, "
    "table_owner_in_source, schema_id, schema_name, database_id, database_name, system_id, system_name, location, "
    "total_record_count, invalid_record_count, tag_name, tag_value, certification_level"
)
EXTRACT_STANDARD_METADATA = f"SELECT {_STANDARD} FROM bronze_metadata"

CUSTOMER_HISTORY_SCD2 = (
    f"WITH t AS (SELECT *, {_day('created_date')} AS d FROM ({_trimmed('bronze_customers', STRING_COLUMNS['bronze_customers'])})), "
    "v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, d ORDER BY _ingest_ts DESC, _src_file DESC, _src_line DESC) AS rn "
    "FROM t WHERE customer_id IS NOT NULL AND d IS NOT NULL) WHERE rn = 1), "
    "c AS (SELECT *, lag(d) OVER w AS pd, lag(first_name) OVER w AS pf, lag(email) OVER w AS pe, lag(country) OVER w AS pc, "
    "lag(status) OVER w AS ps FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY d)), "
    "k AS (SELECT * FROM c WHERE pd IS NULL OR first_name IS DISTINCT FROM pf OR email IS DISTINCT FROM pe "
    "OR country IS DISTINCT FROM pc OR status IS DISTINCT FROM ps) "
    "SELECT customer_id, first_name, email, country, status, d AS valid_from, "
    "lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to, "
    "lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current FROM k"
)

QUERIES = {
    "report_classification": REPORT_CLASSIFICATION,
    "report_sensitive_tables": REPORT_SENSITIVE_TABLES,
    "report_pii_by_security": REPORT_PII_BY_SECURITY,
    "report_pii_unclassified": REPORT_PII_UNCLASSIFIED,
    "report_definitions": REPORT_DEFINITIONS,
    "report_glossary_lookup": REPORT_GLOSSARY_LOOKUP,
    "report_owners": REPORT_OWNERS,
    "report_priorities": REPORT_PRIORITIES,
    "report_tags": REPORT_TAGS,
    "report_quality_scores": REPORT_QUALITY_SCORES,
    "report_compliance_gaps": REPORT_COMPLIANCE_GAPS,
    "report_gold_counts": REPORT_GOLD_COUNTS,
    "missing_element_counts": MISSING_ELEMENT_COUNTS,
    "preview_compliant": PREVIEW_COMPLIANT,
    "gold_validation_report": GOLD_VALIDATION_REPORT,
    "audit_untrimmed": AUDIT_UNTRIMMED,
    "audit_key_uniqueness": AUDIT_KEY_UNIQUENESS,
    "audit_null_keys": AUDIT_NULL_KEYS,
    "audit_layer_counts": AUDIT_LAYER_COUNTS,
    "audit_domain": AUDIT_DOMAIN,
    "audit_bad_dates": AUDIT_BAD_DATES,
    "audit_quarantine": AUDIT_QUARANTINE,
    "table_row_counts": TABLE_ROW_COUNTS,
    "silver_rule_metrics": SILVER_RULE_METRICS,
    "refresh_silver": REFRESH_SILVER,
    "refresh_gold": REFRESH_GOLD,
    "daily_refresh": DAILY_REFRESH,
    "silver_validation_report": SILVER_VALIDATION_REPORT,
    "latest_catalog_snapshot": LATEST_CATALOG_SNAPSHOT,
    "compliance_by_table": COMPLIANCE_BY_TABLE,
    "compliance_rollup": COMPLIANCE_ROLLUP,
    "steward_scorecard": STEWARD_SCORECARD,
    "pii_exposure_by_table": PII_EXPOSURE_BY_TABLE,
    "sensitive_name_pii_mismatch": SENSITIVE_NAME_PII_MISMATCH,
    "catalog_change_log": CATALOG_CHANGE_LOG,
    "profile_source_columns": PROFILE_SOURCE_COLUMNS,
    "dedup_tie_report": DEDUP_TIE_REPORT,
    "orphan_references": ORPHAN_REFERENCES,
    "approx_frequent_bad_values": APPROX_FREQUENT_BAD_VALUES,
    "extract_standard_metadata": EXTRACT_STANDARD_METADATA,
    "customer_history_scd2": CUSTOMER_HISTORY_SCD2,
}


# --- landing and streams -------------------------------------------------------------

_NA = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', "
    "'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _landed(table: str) -> str:
    repl = ", ".join(f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END AS {c}" for c in STRING_COLUMNS[table])
    return f"SELECT * REPLACE ({repl}) FROM {table}"


LAND_BRONZE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in (
        "bronze_customers",
        "bronze_orders",
        "bronze_products",
        "bronze_payments",
        "bronze_billing_transactions",
        "bronze_metadata",
    )
)
INGEST_METADATA_CATALOG = _landed("bronze_metadata")
STREAM_LAND_ORDERS = _landed("bronze_orders")
STREAM_CATALOG_COMPLIANCE = COMPLIANCE_BY_TABLE
COMPLIANCE_TREND_MONTHLY = (
    f"WITH s AS ({SCORED}) SELECT date_trunc('month', timezone('UTC', extracted_at)) AS month_start, "
    "count(*)::BIGINT AS extract_rows, sum(is_compliant)::BIGINT AS compliant_rows, "
    "sum(is_compliant) / count(*) AS compliance_rate FROM s GROUP BY 1"
)
_ORDER_RULES = [(r, "drop", f"{c} IS NOT NULL") for r, c in DROP_SQL["orders"]] + [(r, "warn", sql) for r, sql in WARN_SQL["orders"]]
STREAM_RULE_METRICS = " UNION ALL ".join(
    f"SELECT '{r}' AS rule_name, '{a}' AS action, count(*) FILTER (WHERE coalesce({sql}, false))::BIGINT AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({sql}, false))::BIGINT AS failed "
    f"FROM ({_trimmed('bronze_orders', STRING_COLUMNS['bronze_orders'])})"
    for r, a, sql in _ORDER_RULES
)


def _inferred(table: str, columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns):
        v = f"(CASE WHEN CAST({c} AS VARCHAR) IN ({_NA}) THEN NULL ELSE CAST({c} AS VARCHAR) END)"
        n = f"count({v})"
        is_int = f"count(*) FILTER (WHERE regexp_matches({v}, '^[+-]?[0-9]+$') AND try_cast({v} AS BIGINT) IS NOT NULL)"
        is_dec = f"count(*) FILTER (WHERE regexp_matches({v}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))"
        is_bool = f"count(*) FILTER (WHERE lower({v}) IN ('true', 'false'))"
        kind = (
            f"CASE WHEN {n} = 0 THEN 'string' WHEN {is_int} = {n} THEN 'bigint' WHEN {is_dec} = {n} THEN 'double' "
            f"WHEN {is_bool} = {n} THEN 'boolean' ELSE 'string' END"
        )
        parts.append(f"SELECT '{table}' AS table_name, {i + 1}::INT AS column_position, '{c}' AS column_name, {kind} AS inferred_type FROM {table}")
    return " UNION ALL ".join(parts)


def _schema_columns(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


def _infer_all() -> str:
    from lakeward.sources.schemas import BRONZE_SCHEMAS

    return " UNION ALL ".join(_inferred(t, _schema_columns(ddl)) for t, ddl in BRONZE_SCHEMAS.items())


INFER_CSV_SCHEMA = _infer_all()

QUERIES.update(
    {
        "land_bronze": LAND_BRONZE,
        "ingest_metadata_catalog": INGEST_METADATA_CATALOG,
        "stream_land_orders": STREAM_LAND_ORDERS,
        "stream_catalog_compliance": STREAM_CATALOG_COMPLIANCE,
        "compliance_trend_monthly": COMPLIANCE_TREND_MONTHLY,
        "stream_rule_metrics": STREAM_RULE_METRICS,
        "infer_csv_schema": INFER_CSV_SCHEMA,
    }
)


# --- delivery and quarantine profiles -------------------------------------------------


def _reasons(entity: str) -> str:
    fails = [f"(NOT coalesce({sql}, false))" for _, sql in WARN_SQL[entity]]
    n_failed = " + ".join(f"{f}::INT" for f in fails)
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, '{name}' AS rule_name, count(*) FILTER (WHERE {f})::BIGINT AS failing_rows, "
        f"count(*) FILTER (WHERE {f} AND ({n_failed}) = 1)::BIGINT AS sole_reason_rows FROM s_{entity}"
        for (name, _), f in zip(WARN_SQL[entity], fails)
    )


QUARANTINE_REASONS = f"WITH {SILVER_CTES} " + " UNION ALL ".join(_reasons(e) for e in QUARANTINED)


def _lag(entity: str) -> str:
    _, day_col = KEYS[entity]
    lag = f"date_diff('day', {_day(f'trim({day_col}, chr(32))')}, CAST(timezone('UTC', _ingest_ts) AS DATE))"
    bucket = (
        f"CASE WHEN {lag} IS NULL THEN 'no_valid_date' WHEN {lag} <= -1 THEN 'before_business_date' "
        f"WHEN {lag} = 0 THEN 'same_day' WHEN {lag} <= 7 THEN '1_to_7_days' WHEN {lag} <= 30 THEN '8_to_30_days' "
        f"WHEN {lag} <= 90 THEN '31_to_90_days' WHEN {lag} <= 180 THEN '91_to_180_days' ELSE 'over_180_days' END"
    )
    return f"SELECT '{entity}' AS entity, {bucket} AS lag_bucket, count(*)::BIGINT AS rows FROM bronze_{entity} GROUP BY 2"


DELIVERY_LAG_REPORT = " UNION ALL ".join(_lag(e) for e in ENTITIES if KEYS[e][1])
DUPLICATE_DELIVERIES = " UNION ALL ".join(
    f"SELECT 'bronze_{e}' AS table_name, _src_file AS source_file, max(n)::BIGINT AS copies, sum(n - 1)::BIGINT AS repeated_rows "
    f"FROM (SELECT _src_file, _src_line, count(*) AS n FROM bronze_{e} GROUP BY 1, 2) GROUP BY 1, 2 HAVING sum(n - 1) > 0"
    for e in ENTITIES
)

QUERIES.update(
    {
        "quarantine_reasons": QUARANTINE_REASONS,
        "delivery_lag_report": DELIVERY_LAG_REPORT,
        "duplicate_deliveries": DUPLICATE_DELIVERIES,
    }
)
