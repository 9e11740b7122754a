"""Reference SQL (DuckDB dialect) that states what some reports return.

Each constant is run over views named after the tables and compared with the
Spark job in the tests; they are independent statements of the same rules,
not the implementation.
"""

_TEXT_FIELDS = [
    "transactionId", "userId", "merchantId", "transactionTime", "transactionType", "location",
    "paymentMethod", "isInternational", "currency", "channel",
]


def _text(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END AS {field}"
    )


# Payloads decoded by the contract: strings verbatim, other JSON values as their text,
# amount from JSON numbers or a quoted NaN, all nulls for anything but one JSON object.
DECODED_CTE = (
    "raw AS (SELECT \"partition\", \"offset\", \"timestamp\", key, "
    "CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM txn_messages), "
    "obj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM raw), "
    "decoded AS (SELECT \"partition\", \"offset\", \"timestamp\", "
    + ", ".join(_text(f) for f in _TEXT_FIELDS[:3])
    + ", CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
    "THEN CAST(json_extract(j, '$.amount') AS DOUBLE) "
    "WHEN json_type(j, '$.amount') = 'VARCHAR' AND json_extract_string(j, '$.amount') = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "END AS amount, "
    + ", ".join(_text(f) for f in _TEXT_FIELDS[3:])
    + " FROM obj)"
)

# Usable amount in cents: rounded half away from zero on the shortest decimal text.
CENTS = "TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))"

# Event time: exact yyyy-MM-dd HH:mm:ss as UTC, or digits as epoch milliseconds.
EVENT_TS = (
    "CASE WHEN regexp_full_match(transactionTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND substr(transactionTime, 1, 4) <> '0000' "
    "THEN CAST(try_strptime(transactionTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) "
    "WHEN regexp_full_match(transactionTime, '[0-9]+') AND length(transactionTime) <= 15 "
    "AND CAST(transactionTime AS BIGINT) <= 253402300799999 "
    "THEN make_timestamp(CAST(transactionTime AS BIGINT) * 1000) END"
)

MERCHANT_TOTALS = (
    f"WITH {DECODED_CTE} SELECT merchantId, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount FROM decoded GROUP BY merchantId"
)

TOTALS_OVERCOUNT = (
    f"WITH {DECODED_CTE} SELECT merchantId, CAST(count(*) AS BIGINT) AS topicRows, "
    "CAST(count(*) FILTER (WHERE transactionId IS NULL) AS BIGINT) AS nullIdRows, "
    "CAST(count(DISTINCT transactionId) AS BIGINT) AS distinctIds, "
    "CAST(count(*) - count(*) FILTER (WHERE transactionId IS NULL) - count(DISTINCT transactionId) AS BIGINT) AS repeatRows "
    "FROM decoded GROUP BY merchantId"
)

TUMBLING_TOTALS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS ts FROM decoded) "
    "SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end, "
    f"merchantId, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, CAST(count(*) AS BIGINT) AS transactionCount "
    "FROM timed WHERE ts IS NOT NULL GROUP BY ALL"
)

UNKNOWN_REFERENCES = (
    f"WITH {DECODED_CTE} "
    "SELECT 'merchant' AS kind, merchantId AS value, CAST(count(*) AS BIGINT) AS rows FROM decoded "
    "WHERE merchantId IS NOT NULL AND merchantId NOT IN (SELECT merchantId FROM merchants) GROUP BY merchantId "
    "UNION ALL SELECT 'user', userId, CAST(count(*) AS BIGINT) FROM decoded "
    "WHERE userId IS NOT NULL AND userId NOT IN (SELECT userId FROM accounts) GROUP BY userId"
)

PAYLOAD_TEXT = "SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS value FROM txn_messages"

LEDGER_SCAN = (
    "SELECT transactionId, userId, merchantId, amount, transactionTime, transactionType, location, "
    "paymentMethod, isInternational, currency FROM txn_ledger"
)

LEDGER_COUNT = "SELECT CAST(count(*) AS BIGINT) AS rows FROM txn_ledger"

KEY_SKEW_REPORT = (
    "WITH k AS (SELECT \"partition\", decode(key) AS k, count(*) AS n FROM txn_messages GROUP BY ALL), "
    "top AS (SELECT \"partition\", k, n, row_number() OVER (PARTITION BY \"partition\" ORDER BY n DESC, k) AS r "
    "FROM k WHERE k IS NOT NULL) "
    "SELECT k.\"partition\", CAST(sum(k.n) AS BIGINT) AS rows, CAST(count(k.k) AS BIGINT) AS distinctKeys, "
    "CAST(coalesce(sum(k.n) FILTER (WHERE k.k IS NULL), 0) AS BIGINT) AS nullKeyRows, "
    "any_value(t.k) AS topKey, CAST(any_value(t.n) AS BIGINT) AS topKeyRows, any_value(t.n) / sum(k.n) AS topKeyShare "
    "FROM k LEFT JOIN top t ON t.\"partition\" = k.\"partition\" AND t.r = 1 GROUP BY k.\"partition\""
)

VERSION_MIX_DAILY = (
    "WITH raw AS (SELECT \"timestamp\", CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM txn_messages), "
    "v AS (SELECT \"timestamp\", CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN "
    "CASE WHEN list_contains(json_keys(txt), 'channel') THEN 2 ELSE 1 END END AS version FROM raw) "
    "SELECT CAST(timezone('UTC', \"timestamp\") AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages, "
    "CAST(count(*) FILTER (WHERE version = 1) AS BIGINT) AS v1, CAST(count(*) FILTER (WHERE version = 2) AS BIGINT) AS v2, "
    "CAST(count(*) FILTER (WHERE version IS NULL) AS BIGINT) AS undecodable FROM v GROUP BY ALL"
)

# Transactions derived one per event: id from md5 of the event id, merchant and location from props.
EVENT_TRANSACTIONS_CTE = (
    "transactions AS (SELECT "
    "concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS transactionId, "
    "'user_' || CAST(user_id AS VARCHAR) AS userId, 'merchant_' || CAST(k % 3 + 1 AS VARCHAR) AS merchantId, "
    "value AS amount, substr(CAST(ts AS VARCHAR), 1, 19) AS transactionTime, "
    "CASE WHEN event_type = 'error' THEN 'refund' ELSE 'purchase' END AS transactionType, "
    "'location_' || CAST(k % 50 + 1 AS VARCHAR) AS location, "
    "CASE event_id % 3 WHEN 0 THEN 'credit_card' WHEN 1 THEN 'paypal' ELSE 'bank_transfer' END AS paymentMethod, "
    "CASE WHEN event_id % 2 = 0 THEN 'True' ELSE 'False' END AS isInternational, "
    "CASE WHEN event_id % 9 < 3 THEN 'USD' WHEN event_id % 9 < 6 THEN 'EUR' ELSE 'GBP' END AS currency, "
    "CAST(substr(CAST(ts AS VARCHAR), 1, 19) AS TIMESTAMP) AS transactionTimestamp "
    "FROM (SELECT *, md5(CAST(event_id AS VARCHAR)) AS h, CAST(regexp_extract(props, '([0-9]+)', 1) AS INT) AS k FROM events) e)"
)

EVENTS_MERCHANT_TOTALS = (
    f"WITH {EVENT_TRANSACTIONS_CTE} SELECT merchantId, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount FROM transactions GROUP BY merchantId"
)

EVENTS_VELOCITY_BURSTS = (
    f"WITH {EVENT_TRANSACTIONS_CTE}, c AS (SELECT transactionId, userId, transactionTimestamp, "
    "count(*) OVER (PARTITION BY userId ORDER BY transactionTimestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS windowCount "
    "FROM transactions WHERE userId IS NOT NULL AND transactionTimestamp IS NOT NULL) "
    "SELECT transactionId, userId, transactionTimestamp, CAST(windowCount AS BIGINT) AS windowCount FROM c WHERE windowCount >= 3"
)

EVENTS_QUICK_REFUNDS = (
    f"WITH {EVENT_TRANSACTIONS_CTE} SELECT p.transactionId AS purchaseId, r.transactionId AS refundId, p.userId, p.merchantId, "
    "p.transactionTimestamp AS purchaseTime, r.transactionTimestamp AS refundTime, p.amount AS purchaseAmount, r.amount AS refundAmount "
    "FROM transactions p JOIN transactions r ON p.userId = r.userId AND p.merchantId = r.merchantId "
    "AND r.transactionTimestamp > p.transactionTimestamp AND r.transactionTimestamp <= p.transactionTimestamp + INTERVAL 1 HOUR "
    "WHERE p.transactionType = 'purchase' AND r.transactionType = 'refund'"
)

EVENTS_AMOUNT_ANOMALIES = (
    f"WITH {EVENT_TRANSACTIONS_CTE}, s AS (SELECT merchantId, currency, avg(amount) AS histMean, stddev_samp(amount) AS histStddev, "
    "count(*) AS n FROM transactions GROUP BY ALL) "
    "SELECT t.transactionId, t.userId, t.merchantId, t.currency, t.amount, t.transactionTimestamp, s.histMean, s.histStddev, "
    "(t.amount - s.histMean) / s.histStddev AS zScore FROM transactions t JOIN s USING (merchantId, currency) "
    "WHERE s.n >= 2 AND s.histStddev > 0 AND abs((t.amount - s.histMean) / s.histStddev) > 3"
)

EVENTS_CUSTOMER_ENRICHMENT = (
    f"WITH {EVENT_TRANSACTIONS_CTE} SELECT t.transactionId, t.userId, t.merchantId, t.amount, t.transactionTime, "
    "c.c_name, c.c_mktsegment, n.n_name, r.r_name FROM transactions t "
    "LEFT JOIN customer c ON c.c_custkey = TRY_CAST(regexp_extract(t.userId, '^user_([0-9]+)$', 1) AS BIGINT) "
    "LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey LEFT JOIN region r ON r.r_regionkey = n.n_regionkey"
)

_LEDGER_TEXT = "transactionId, userId, merchantId, amount, transactionTime, transactionType, location, paymentMethod, isInternational, currency"

DECODE_TRANSACTIONS = f"WITH {DECODED_CTE} SELECT {_LEDGER_TEXT}, channel FROM decoded"

EVENT_TIME = f"WITH {DECODED_CTE} SELECT {_LEDGER_TEXT}, channel, {EVENT_TS} AS transactionTimestamp FROM decoded"

# Widths of the ledger's text columns, in ledger order.
_WIDTHS = [("transactionId", 36), ("userId", 50), ("merchantId", 50), ("transactionType", 50), ("location", 50),
           ("paymentMethod", 50), ("isInternational", 25), ("currency", 50)]

CHECK_CONSTRAINTS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS ts FROM decoded), "
    "r AS (SELECT *, list_filter([CASE WHEN transactionId IS NULL THEN 'null_id' END, "
    + ", ".join(f"CASE WHEN length({c}) > {w} THEN 'too_long_{c}' END" for c, w in _WIDTHS)
    + ", CASE WHEN transactionTime IS NOT NULL AND ts IS NULL THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons FROM timed) "
    f"SELECT {_LEDGER_TEXT}, len(reasons) = 0 AS accepted, reasons FROM r"
)

LATE_ARRIVALS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS ts FROM decoded), "
    "l AS (SELECT ts, (epoch_us(\"timestamp\") - epoch_us(ts)) / 1e6 AS lateness FROM timed WHERE ts IS NOT NULL) "
    "SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE lateness > 600) AS BIGINT) AS lateRows, "
    "CAST(count(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS veryLateRows, max(lateness) AS maxLatenessSeconds "
    "FROM l GROUP BY ALL"
)

DUPLICATE_DELIVERIES = (
    f"WITH {DECODED_CTE} SELECT transactionId, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT (\"partition\", \"offset\")) AS BIGINT) AS distinctOffsets, "
    "CAST(count(*) - count(DISTINCT (\"partition\", \"offset\")) AS BIGINT) AS verbatimCopies, "
    "count(DISTINCT (userId, merchantId, amount, transactionType)) > 1 AS conflicting, "
    "min(\"timestamp\") AS firstArrival, max(\"timestamp\") AS lastArrival "
    "FROM decoded WHERE transactionId IS NOT NULL GROUP BY transactionId HAVING count(*) > 1"
)

DELIVERY_AUDIT = (
    f"WITH {DECODED_CTE}, c AS (SELECT transactionId, count(DISTINCT (\"partition\", \"offset\")) AS copies "
    "FROM decoded WHERE transactionId IS NOT NULL GROUP BY transactionId), "
    "s AS (SELECT transactionId, arg_min(key, attempt) AS key, CAST(count(*) AS INT) AS attempts, "
    "bool_or(error IS NULL) AS acked FROM send_log GROUP BY transactionId) "
    "SELECT s.transactionId, s.key, s.attempts, s.acked, CAST(coalesce(c.copies, 0) AS BIGINT) AS copies, "
    "coalesce(c.copies, 0) > 0 AS delivered FROM s LEFT JOIN c USING (transactionId)"
)

_ORDER_REST = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["userId", "merchantId", "amount", "transactionTime", "transactionType", "location",
                                     "paymentMethod", "isInternational", "currency", "channel"]
)

# One row per id: earliest event time (nulls last), then least by the other columns.
DEDUPED_CTE = (
    f"{DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded), "
    "deduped AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionId "
    f"ORDER BY transactionTimestamp IS NULL, transactionTimestamp, {_ORDER_REST}) AS rn "
    "FROM timed WHERE transactionId IS NOT NULL) WHERE rn = 1)"
)

DEDUPE_TRANSACTIONS = f"WITH {DEDUPED_CTE} SELECT {_LEDGER_TEXT}, channel, transactionTimestamp FROM deduped"

LEDGER_NEW_ROWS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded), "
    "accepted AS (SELECT * FROM timed WHERE transactionId IS NOT NULL "
    + "".join(f"AND coalesce(length({c}), 0) <= {w} " for c, w in _WIDTHS)
    + "AND NOT (transactionTime IS NOT NULL AND transactionTimestamp IS NULL)), "
    "best AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionId "
    f"ORDER BY transactionTimestamp IS NULL, transactionTimestamp, {_ORDER_REST}) AS rn FROM accepted) WHERE rn = 1) "
    "SELECT transactionId, userId, merchantId, amount, epoch_ms(transactionTimestamp) AS transactionTime, transactionType, "
    "location, paymentMethod, isInternational, currency FROM best "
    "WHERE transactionId NOT IN (SELECT transactionId FROM txn_ledger)"
)

VELOCITY_BURSTS = (
    f"WITH {DEDUPED_CTE}, c AS (SELECT transactionId, userId, transactionTimestamp, count(*) OVER (PARTITION BY userId "
    "ORDER BY transactionTimestamp RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS windowCount "
    "FROM deduped WHERE userId IS NOT NULL AND transactionTimestamp IS NOT NULL) "
    "SELECT transactionId, userId, transactionTimestamp, CAST(windowCount AS BIGINT) AS windowCount FROM c WHERE windowCount >= 3"
)

QUICK_REFUNDS = (
    f"WITH {DEDUPED_CTE} SELECT p.transactionId AS purchaseId, r.transactionId AS refundId, p.userId, p.merchantId, "
    "p.transactionTimestamp AS purchaseTime, r.transactionTimestamp AS refundTime, p.amount AS purchaseAmount, "
    "r.amount AS refundAmount FROM deduped p JOIN deduped r ON p.userId = r.userId AND p.merchantId = r.merchantId "
    "AND r.transactionTimestamp > p.transactionTimestamp AND r.transactionTimestamp <= p.transactionTimestamp + INTERVAL 1 HOUR "
    "WHERE p.transactionType = 'purchase' AND r.transactionType = 'refund'"
)

AMOUNT_ANOMALIES = (
    f"WITH {DEDUPED_CTE}, s AS (SELECT merchantId, currency, avg(amount) AS histMean, stddev_samp(amount) AS histStddev, "
    "count(*) AS n FROM txn_ledger WHERE merchantId IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL "
    "AND NOT isnan(amount) GROUP BY ALL) "
    "SELECT t.transactionId, t.userId, t.merchantId, t.currency, t.amount, t.transactionTimestamp, s.histMean, s.histStddev, "
    "(t.amount - s.histMean) / s.histStddev AS zScore FROM deduped t JOIN s USING (merchantId, currency) "
    "WHERE t.amount IS NOT NULL AND NOT isnan(t.amount) AND s.n >= 2 AND s.histStddev > 0 "
    "AND abs((t.amount - s.histMean) / s.histStddev) > 3"
)

# The ledger after a batch load: stored rows plus the new ones.
LOADED_CTE = (
    f"new_rows AS ({LEDGER_NEW_ROWS}), loaded AS (SELECT {_LEDGER_TEXT} FROM txn_ledger UNION ALL SELECT * FROM new_rows), "
    "lt AS (SELECT *, make_timestamp(transactionTime * 1000) AS ts FROM loaded)"
)

_NET = (
    f"coalesce(sum(CASE WHEN transactionType = 'purchase' THEN {CENTS} WHEN transactionType = 'refund' THEN -{CENTS} END), 0)"
)

BUSINESS_KPIS = (
    f"WITH {LOADED_CTE} SELECT merchantId, currency, CAST(count(*) AS BIGINT) AS transactionCount, "
    "CAST(count(*) FILTER (WHERE transactionType = 'purchase') AS BIGINT) AS purchases, "
    "CAST(count(*) FILTER (WHERE transactionType = 'refund') AS BIGINT) AS refunds, "
    f"CAST(coalesce(sum({CENTS}) FILTER (WHERE transactionType = 'purchase'), 0) AS DOUBLE) AS purchaseAmount, "
    f"CAST(coalesce(sum({CENTS}) FILTER (WHERE transactionType = 'refund'), 0) AS DOUBLE) AS refundAmount, "
    f"CAST({_NET} AS DOUBLE) AS netAmount, CAST(avg({CENTS}) AS DOUBLE) AS meanAmount, "
    "count(*) FILTER (WHERE transactionType = 'refund') / nullif(count(*) FILTER (WHERE transactionType IN ('purchase', 'refund')), 0) AS refundRate, "
    "count(*) FILTER (WHERE isInternational = 'True') / nullif(count(isInternational), 0) AS internationalShare, "
    "CAST(count(DISTINCT userId) AS BIGINT) AS distinctUsers FROM lt GROUP BY merchantId, currency"
)

TIMESERIES_METRICS = (
    f"WITH {LOADED_CTE}, d AS (SELECT merchantId, CAST(ts AS DATE) AS day, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount FROM lt WHERE ts IS NOT NULL GROUP BY ALL) "
    "SELECT merchantId, day, totalAmount, transactionCount, "
    "sum(totalAmount) OVER (PARTITION BY merchantId ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runningTotal, "
    "totalAmount - lag(totalAmount) OVER (PARTITION BY merchantId ORDER BY day) AS changeFromPrevious FROM d"
)

TOP_MERCHANTS_DAILY = (
    f"WITH {LOADED_CTE}, d AS (SELECT CAST(ts AS DATE) AS day, merchantId, CAST({_NET} AS DOUBLE) AS netAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount FROM lt WHERE ts IS NOT NULL AND merchantId IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY netAmount DESC, merchantId) AS INT) AS rank FROM d) "
    "SELECT day, rank, merchantId, netAmount, transactionCount FROM r WHERE rank <= 10"
)

USER_SPEND_PROFILE = (
    f"WITH {LOADED_CTE} SELECT userId, CAST(count(*) AS BIGINT) AS transactionCount, "
    f"CAST(coalesce(sum({CENTS}) FILTER (WHERE transactionType = 'purchase'), 0) AS DOUBLE) AS purchaseAmount, "
    f"CAST(coalesce(sum({CENTS}) FILTER (WHERE transactionType = 'refund'), 0) AS DOUBLE) AS refundAmount, "
    "CAST(count(DISTINCT merchantId) AS BIGINT) AS distinctMerchants, min(ts) AS firstSeen, max(ts) AS lastSeen "
    "FROM lt WHERE userId IS NOT NULL GROUP BY userId"
)

HOURLY_PAYMENT_MIX = (
    f"WITH {LOADED_CTE} SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, "
    "CAST(count(*) FILTER (WHERE paymentMethod = 'credit_card') AS BIGINT) AS creditCard, "
    "CAST(count(*) FILTER (WHERE paymentMethod = 'paypal') AS BIGINT) AS paypal, "
    "CAST(count(*) FILTER (WHERE paymentMethod = 'bank_transfer') AS BIGINT) AS bankTransfer, "
    "CAST(count(*) FILTER (WHERE paymentMethod IS NULL OR paymentMethod NOT IN ('credit_card', 'paypal', 'bank_transfer')) AS BIGINT) AS otherMethod, "
    "CAST(count(*) AS BIGINT) AS total FROM lt WHERE ts IS NOT NULL GROUP BY ALL"
)

CATEGORY_DAILY_TOTALS = (
    f"WITH {LOADED_CTE} SELECT m.category, CAST(lt.ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS transactionCount, "
    f"CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, CAST({_NET} AS DOUBLE) AS netAmount, "
    "CAST(count(DISTINCT lt.merchantId) AS BIGINT) AS distinctMerchants "
    "FROM lt LEFT JOIN merchants m ON m.merchantId = lt.merchantId WHERE lt.ts IS NOT NULL GROUP BY ALL"
)

SEGMENT_CURRENCY_KPIS = (
    f"WITH {LOADED_CTE} SELECT a.segment, lt.currency, CAST(count(*) AS BIGINT) AS transactionCount, "
    f"CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, CAST(count(DISTINCT lt.userId) AS BIGINT) AS distinctUsers, "
    "count(*) FILTER (WHERE isInternational = 'True') / nullif(count(isInternational), 0) AS internationalShare "
    "FROM lt LEFT JOIN accounts a ON a.userId = lt.userId GROUP BY ALL"
)

CROSS_BORDER_FLOWS = (
    f"WITH {LOADED_CTE} SELECT a.country AS accountCountry, m.country AS merchantCountry, CAST(count(*) AS BIGINT) AS transactionCount, "
    f"CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, a.country <> m.country AS crossBorder "
    "FROM lt LEFT JOIN accounts a ON a.userId = lt.userId LEFT JOIN merchants m ON m.merchantId = lt.merchantId GROUP BY ALL"
)

USER_SESSIONS = (
    f"WITH {LOADED_CTE}, o AS (SELECT userId, ts, amount, CASE WHEN lag(ts) OVER w IS NULL "
    "OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM lt "
    "WHERE userId IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY userId ORDER BY ts)), "
    "n AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM o) "
    "SELECT userId, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, CAST(count(*) AS BIGINT) AS transactionCount, "
    f"CAST(sum({CENTS}) AS DOUBLE) AS totalAmount FROM n GROUP BY userId, s"
)

TOTALS_AS_OF = (
    f"WITH {DECODED_CTE} SELECT merchantId, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount FROM decoded "
    "WHERE epoch_us(\"timestamp\") < epoch_us(TIMESTAMP '2026-03-16 00:00:00') GROUP BY merchantId"
)

SLIDING_TOTALS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS ts FROM decoded), "
    "w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start "
    "FROM timed, range(4) AS r(k) WHERE ts IS NOT NULL) "
    "SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, merchantId, "
    f"CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, CAST(count(*) AS BIGINT) AS transactionCount FROM w GROUP BY ALL"
)

LOCATION_HOPS = (
    f"WITH {DEDUPED_CTE}, o AS (SELECT transactionId, userId, location, transactionTimestamp AS ts, "
    "lag(transactionId) OVER w AS previousId, lag(location) OVER w AS previousLocation, lag(transactionTimestamp) OVER w AS prev_ts "
    "FROM deduped WHERE userId IS NOT NULL AND transactionTimestamp IS NOT NULL "
    "WINDOW w AS (PARTITION BY userId ORDER BY transactionTimestamp, transactionId)) "
    "SELECT transactionId, previousId, userId, location, previousLocation, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gapSeconds "
    "FROM o WHERE previousId IS NOT NULL AND location IS NOT NULL AND previousLocation IS NOT NULL "
    "AND location <> previousLocation AND (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 <= 600"
)

ORPHAN_REFUNDS = (
    f"WITH {DEDUPED_CTE}, purchases AS (SELECT userId, merchantId, transactionTimestamp AS t FROM deduped "
    "WHERE transactionType = 'purchase' UNION ALL SELECT userId, merchantId, make_timestamp(transactionTime * 1000) "
    "FROM txn_ledger WHERE transactionType = 'purchase') "
    "SELECT r.transactionId, r.userId, r.merchantId, r.amount, r.transactionTimestamp FROM deduped r "
    "WHERE r.transactionType = 'refund' AND r.userId IS NOT NULL AND r.merchantId IS NOT NULL AND r.transactionTimestamp IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.userId = r.userId AND p.merchantId = r.merchantId "
    "AND p.t IS NOT NULL AND p.t <= r.transactionTimestamp)"
)

INACTIVE_ACCOUNT_USE = (
    f"WITH {DEDUPED_CTE} SELECT d.transactionId, d.userId, d.transactionTimestamp, a.status, a.closed_at "
    "FROM deduped d JOIN accounts a ON a.userId = d.userId WHERE d.transactionTimestamp IS NOT NULL "
    "AND (a.status = 'suspended' OR (a.status = 'closed' AND epoch_us(a.closed_at) <= epoch_us(d.transactionTimestamp)))"
)

ENRICH_TRANSACTIONS = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded) "
    f"SELECT t.transactionId, t.userId, t.merchantId, t.amount, t.transactionTime, t.transactionType, t.location, "
    "t.paymentMethod, t.isInternational, t.currency, t.channel, t.transactionTimestamp, m.merchant_name, m.category, "
    "m.risk_tier, a.home_location, a.country AS account_country, a.segment, a.status FROM timed t "
    "LEFT JOIN merchants m ON m.merchantId = t.merchantId LEFT JOIN accounts a ON a.userId = t.userId"
)

USER_ROLLING_FEATURES = (
    f"WITH {DEDUPED_CTE}, u AS (SELECT * FROM deduped WHERE userId IS NOT NULL AND transactionTimestamp IS NOT NULL) "
    "SELECT transactionId, userId, transactionTimestamp, "
    "CAST(count(*) OVER (PARTITION BY userId ORDER BY transactionTimestamp RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS count24h, "
    f"CAST(coalesce(sum({CENTS}) OVER (PARTITION BY userId ORDER BY transactionTimestamp "
    "RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS amount24h, "
    "CASE WHEN count(*) OVER (PARTITION BY userId ORDER BY transactionTimestamp RANGE BETWEEN CURRENT ROW AND CURRENT ROW) > 1 THEN 0.0 "
    "ELSE (epoch_us(transactionTimestamp) - epoch_us(max(transactionTimestamp) OVER (PARTITION BY userId ORDER BY transactionTimestamp "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))) / 1e6 END AS secondsSincePrevious FROM u"
)

# One row per id: the first message by (timestamp, partition, offset).
FIRST_ARRIVAL_CTE = (
    f"{DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded), "
    "firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionId "
    "ORDER BY \"timestamp\", \"partition\", \"offset\") AS rn FROM timed WHERE transactionId IS NOT NULL) WHERE rn = 1)"
)

LOADED_LEDGER = f"WITH {LOADED_CTE} SELECT {_LEDGER_TEXT} FROM loaded"

LEDGER_INGEST_STREAM = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded), "
    "accepted AS (SELECT * FROM timed WHERE transactionId IS NOT NULL "
    + "".join(f"AND coalesce(length({c}), 0) <= {w} " for c, w in _WIDTHS)
    + "AND NOT (transactionTime IS NOT NULL AND transactionTimestamp IS NULL)), "
    "firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionId "
    "ORDER BY \"timestamp\", \"partition\", \"offset\") AS rn FROM accepted) WHERE rn = 1) "
    f"SELECT {_LEDGER_TEXT} FROM txn_ledger UNION ALL "
    "SELECT transactionId, userId, merchantId, amount, epoch_ms(transactionTimestamp), transactionType, location, "
    "paymentMethod, isInternational, currency FROM firsts WHERE transactionId NOT IN (SELECT transactionId FROM txn_ledger)"
)

LEDGER_REBUILD = (
    f"WITH {DECODED_CTE}, timed AS (SELECT *, {EVENT_TS} AS transactionTimestamp FROM decoded), "
    "accepted AS (SELECT * FROM timed WHERE transactionId IS NOT NULL "
    + "".join(f"AND coalesce(length({c}), 0) <= {w} " for c, w in _WIDTHS)
    + "AND NOT (transactionTime IS NOT NULL AND transactionTimestamp IS NULL)), "
    "best AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transactionId "
    f"ORDER BY transactionTimestamp IS NULL, transactionTimestamp, {_ORDER_REST}) AS rn FROM accepted) WHERE rn = 1) "
    "SELECT transactionId, userId, merchantId, amount, epoch_ms(transactionTimestamp) AS transactionTime, transactionType, "
    "location, paymentMethod, isInternational, currency FROM best"
)

DAILY_KPIS_STORE = (
    f"WITH {LOADED_CTE}, d AS (SELECT merchantId, CAST(ts AS DATE) AS day, CAST(sum({CENTS}) AS DOUBLE) AS totalAmount, "
    "CAST(count(*) AS BIGINT) AS transactionCount, CAST(count(*) FILTER (WHERE transactionType = 'refund') AS BIGINT) AS refunds, "
    "CAST(count(DISTINCT userId) AS BIGINT) AS distinctUsers FROM lt WHERE ts IS NOT NULL GROUP BY ALL) "
    "SELECT merchantId, day, totalAmount, transactionCount, "
    "sum(totalAmount) OVER (PARTITION BY merchantId ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runningTotal, "
    "totalAmount - lag(totalAmount) OVER (PARTITION BY merchantId ORDER BY day) AS changeFromPrevious, refunds, distinctUsers FROM d"
)

STREAMING_DEDUPE = f"WITH {FIRST_ARRIVAL_CTE} SELECT {_LEDGER_TEXT}, channel, transactionTimestamp FROM firsts"

STREAMING_VELOCITY_BURSTS = VELOCITY_BURSTS.replace(f"WITH {DEDUPED_CTE}", f"WITH {FIRST_ARRIVAL_CTE}").replace(
    "FROM deduped", "FROM firsts")
STREAMING_QUICK_REFUNDS = QUICK_REFUNDS.replace(f"WITH {DEDUPED_CTE}", f"WITH {FIRST_ARRIVAL_CTE}").replace(
    "FROM deduped", "FROM firsts").replace("JOIN deduped", "JOIN firsts")
STREAMING_AMOUNT_ANOMALIES = AMOUNT_ANOMALIES.replace(f"WITH {DEDUPED_CTE}", f"WITH {FIRST_ARRIVAL_CTE}").replace(
    "FROM deduped", "FROM firsts")

DECODE_VERSIONS = (
    "WITH " + DECODED_CTE[: -len(" FROM obj)")] + ", j AS _j FROM obj) "
    f"SELECT {_LEDGER_TEXT}, CASE WHEN _j IS NOT NULL AND NOT list_contains(json_keys(_j), 'channel') THEN 'unknown' "
    "ELSE channel END AS channel, CAST(CASE WHEN _j IS NULL THEN NULL WHEN list_contains(json_keys(_j), 'channel') THEN 2 "
    "ELSE 1 END AS INT) AS version FROM decoded"
)

_IS_FRAUD = "transactionId IN (SELECT transactionId FROM disputes WHERE is_fraud)"

COMPROMISE_POINTS = (
    f"WITH {LOADED_CTE}, r AS (SELECT *, {_IS_FRAUD} AS fraud FROM loaded "
    "WHERE userId IS NOT NULL AND merchantId IS NOT NULL AND transactionTime IS NOT NULL), "
    "victims AS (SELECT userId, min(transactionTime) AS firstFraud FROM r WHERE fraud GROUP BY userId), "
    "m AS (SELECT merchantId, count(DISTINCT r.userId) AS users, "
    "count(DISTINCT CASE WHEN transactionTime < firstFraud THEN r.userId END) AS exposedVictims "
    "FROM r LEFT JOIN victims v ON v.userId = r.userId GROUP BY merchantId) "
    "SELECT merchantId, users, exposedVictims, exposedVictims / users AS exposedShare, "
    "(exposedVictims / users) / nullif((SELECT count(*) FROM victims) / (SELECT count(DISTINCT userId) FROM r), 0) AS lift FROM m"
)

ALERT_RULE_QUALITY = (
    f"WITH {DEDUPED_CTE}, alerts AS (SELECT 'amount_anomaly' AS rule, transactionId FROM ({AMOUNT_ANOMALIES}) "
    f"UNION SELECT 'velocity_burst', transactionId FROM ({VELOCITY_BURSTS}) "
    f"UNION SELECT 'quick_refund', refundId FROM ({QUICK_REFUNDS})), "
    "flags AS (SELECT * FROM alerts UNION SELECT 'any', transactionId FROM alerts), "
    f"total AS (SELECT count(*) AS frauds FROM deduped WHERE {_IS_FRAUD}), "
    f"counted AS (SELECT rule, count(*) AS flagged, count(*) FILTER (WHERE {_IS_FRAUD}) AS hits FROM flags GROUP BY rule) "
    "SELECT rule, coalesce(flagged, 0) AS flagged, coalesce(hits, 0) AS hits, frauds, hits / nullif(flagged, 0) AS precision, "
    "coalesce(hits, 0) / nullif(frauds, 0) AS recall "
    "FROM (VALUES ('amount_anomaly'), ('velocity_burst'), ('quick_refund'), ('any')) rules(rule) LEFT JOIN counted USING (rule), total"
)

PAYLOAD_FIELD_DRIFT = (
    "WITH raw AS (SELECT \"timestamp\", CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM txn_messages), "
    "obj AS (SELECT \"timestamp\", CAST(txt AS JSON) AS j FROM raw WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'), "
    "found AS (SELECT \"timestamp\", e.key AS field, CASE WHEN e.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(e.type) "
    "WHEN e.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS valueType FROM obj, json_each(obj.j) e), "
    "latest AS (SELECT schema_text FROM schema_versions WHERE subject = 'card_txn_raw-value' ORDER BY version DESC LIMIT 1) "
    "SELECT field, valueType, count(*) AS messages, min(\"timestamp\") AS firstSeen, max(\"timestamp\") AS lastSeen, "
    "field IN (SELECT unnest(CAST(json_extract_string(schema_text, '$.fields[*].name') AS VARCHAR[])) FROM latest) AS declared "
    "FROM found GROUP BY ALL"
)

_FILLABLE = _LEDGER_TEXT.split(", ")[1:]

LEDGER_REPAIR = (
    f"WITH topic AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM ({LEDGER_REBUILD})) "
    "SELECT l.transactionId, " + ", ".join(f"coalesce(l.{c}, t.{c}) AS {c}" for c in _FILLABLE) + ", list_filter(["
    + ", ".join(f"CASE WHEN l.{c} IS NULL AND t.{c} IS NOT NULL THEN '{c}' END" for c in _FILLABLE)
    + "], lambda x: x IS NOT NULL) AS filledColumns FROM txn_ledger l LEFT JOIN topic t ON t.transactionId = l.transactionId"
)

QUARANTINE_RELOAD = (
    f"WITH {DECODED_CTE}, {LOADED_CTE}, late AS (SELECT *, CAST(try_strptime(transactionTime, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS ts "
    "FROM decoded WHERE transactionId IS NOT NULL "
    + "".join(f"AND coalesce(length({c}), 0) <= {w} " for c, w in _WIDTHS)
    + "AND regexp_full_match(transactionTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')), "
    f"ranked AS (SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY ts, {_ORDER_REST}) AS rn FROM late WHERE ts IS NOT NULL) "
    "SELECT transactionId, userId, merchantId, amount, epoch_ms(ts) AS transactionTime, transactionType, location, paymentMethod, "
    "isInternational, currency FROM ranked WHERE rn = 1 AND transactionId NOT IN (SELECT transactionId FROM loaded)"
)

REPORTING_REFRESH = (
    f"WITH {LOADED_CTE} SELECT 'ledger' AS table_name, count(*) AS rows, count(*) AS transactionCount FROM loaded "
    "UNION ALL SELECT 'aggregates', (SELECT count(*) FROM (SELECT DISTINCT merchantId FROM loaded)), count(*) FROM loaded "
    "UNION ALL SELECT 'time_series', (SELECT count(*) FROM (SELECT DISTINCT merchantId, CAST(ts AS DATE) FROM lt WHERE ts IS NOT NULL)), "
    "count(*) FILTER (WHERE ts IS NOT NULL) FROM lt "
    "UNION ALL SELECT 'kpis', (SELECT count(*) FROM (SELECT DISTINCT merchantId, currency FROM loaded)), count(*) FROM loaded"
)

# After an undisturbed run, what is saved and what is published are the totals of all messages.
CHECKPOINT_AUDIT = (
    "SELECT merchantId, totalAmount AS stateAmount, transactionCount AS stateCount, totalAmount AS publishedAmount, "
    f"transactionCount AS publishedCount, true AS agrees FROM ({MERCHANT_TOTALS})"
)

ORACLES = {
    "checkpoint_audit": CHECKPOINT_AUDIT,
    "compromise_points": COMPROMISE_POINTS,
    "alert_rule_quality": ALERT_RULE_QUALITY,
    "payload_field_drift": PAYLOAD_FIELD_DRIFT,
    "ledger_repair": LEDGER_REPAIR,
    "quarantine_reload": QUARANTINE_RELOAD,
    "reporting_refresh": REPORTING_REFRESH,
    "decode_versions": DECODE_VERSIONS,
    "ledger_batch_load": LOADED_LEDGER,
    "ledger_ingest_stream": LEDGER_INGEST_STREAM,
    "ledger_rebuild": LEDGER_REBUILD,
    "daily_kpis_store": DAILY_KPIS_STORE,
    "streaming_dedupe": STREAMING_DEDUPE,
    "streaming_velocity_bursts": STREAMING_VELOCITY_BURSTS,
    "streaming_quick_refunds": STREAMING_QUICK_REFUNDS,
    "streaming_amount_anomalies": STREAMING_AMOUNT_ANOMALIES,
    "merchant_totals_stream": MERCHANT_TOTALS,
    "stream_fan_out": MERCHANT_TOTALS,
    "totals_store": MERCHANT_TOTALS,
    "streaming_enrichment": ENRICH_TRANSACTIONS,
    "totals_as_of": TOTALS_AS_OF,
    "sliding_totals": SLIDING_TOTALS,
    "location_hops": LOCATION_HOPS,
    "orphan_refunds": ORPHAN_REFUNDS,
    "inactive_account_use": INACTIVE_ACCOUNT_USE,
    "enrich_transactions": ENRICH_TRANSACTIONS,
    "user_rolling_features": USER_ROLLING_FEATURES,
    "business_kpis": BUSINESS_KPIS,
    "timeseries_metrics": TIMESERIES_METRICS,
    "top_merchants_daily": TOP_MERCHANTS_DAILY,
    "user_spend_profile": USER_SPEND_PROFILE,
    "hourly_payment_mix": HOURLY_PAYMENT_MIX,
    "category_daily_totals": CATEGORY_DAILY_TOTALS,
    "segment_currency_kpis": SEGMENT_CURRENCY_KPIS,
    "cross_border_flows": CROSS_BORDER_FLOWS,
    "user_sessions": USER_SESSIONS,
    "dedupe_transactions": DEDUPE_TRANSACTIONS,
    "ledger_new_rows": LEDGER_NEW_ROWS,
    "velocity_bursts": VELOCITY_BURSTS,
    "quick_refunds": QUICK_REFUNDS,
    "amount_anomalies": AMOUNT_ANOMALIES,
    "decode_transactions": DECODE_TRANSACTIONS,
    "event_time": EVENT_TIME,
    "check_constraints": CHECK_CONSTRAINTS,
    "late_arrivals": LATE_ARRIVALS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "delivery_audit": DELIVERY_AUDIT,
    "merchant_totals": MERCHANT_TOTALS,
    "totals_overcount": TOTALS_OVERCOUNT,
    "tumbling_totals": TUMBLING_TOTALS,
    "unknown_references": UNKNOWN_REFERENCES,
    "payload_text": PAYLOAD_TEXT,
    "ledger_scan": LEDGER_SCAN,
    "ledger_count": LEDGER_COUNT,
    "key_skew_report": KEY_SKEW_REPORT,
    "version_mix_daily": VERSION_MIX_DAILY,
    "events_merchant_totals": EVENTS_MERCHANT_TOTALS,
    "events_velocity_bursts": EVENTS_VELOCITY_BURSTS,
    "events_quick_refunds": EVENTS_QUICK_REFUNDS,
    "events_amount_anomalies": EVENTS_AMOUNT_ANOMALIES,
    "events_customer_enrichment": EVENTS_CUSTOMER_ENRICHMENT,
}
