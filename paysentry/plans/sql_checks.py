"""Building blocks of the DuckDB statements that restate query results.

The statements run over the input tables registered as views under their own
names (``txn_messages``, ``txn_ledger``, ``amount_alert_messages``,
``velocity_alert_messages``). They decode payloads with DuckDB's JSON
functions under the same typing rules as the engine, and return times as UTC
timestamps without zone. Each query's statement sits beside its code.
"""

from __future__ import annotations

from paysentry.schemas import AMOUNT_ALERT_FIELDS, INT, NUMBER, STRING, TRANSACTION_FIELDS, VELOCITY_ALERT_FIELDS

# Accepted payload time text (see paysentry.functions.timefmt).
TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def parse_time_sql(expr: str) -> str:
    """DuckDB expression parsing payload time text to a UTC timestamp, null when it does not fit."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{TIME_REGEX}') THEN "
        f"try_cast(CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} "
        f"ELSE {expr} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


def cents_sql(expr: str) -> str:
    """DuckDB expression rounding a double half up to cents as DECIMAL(10,2) (null on NaN, infinity, overflow)."""
    return f"CASE WHEN isfinite({expr}) THEN try_cast(CAST({expr} AS VARCHAR) AS DECIMAL(10,2)) END"


def bucket_sql(expr: str, seconds: int) -> str:
    """DuckDB expression flooring a timestamp to its epoch-aligned bucket."""
    width = seconds * 1_000_000
    return f"make_timestamp((epoch_us({expr}) // {width}) * {width})"


def _field_sql(name: str, kind: str) -> str:
    jtype = f"try(json_type(t, '$.{name}'))"
    text = f"try(json_extract_string(t, '$.{name}'))"
    if kind == INT:
        value = f"CASE WHEN {jtype} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS BIGINT) END"
    elif kind == NUMBER:
        value = f"CASE WHEN {jtype} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({text} AS DOUBLE) END"
    elif kind == STRING:
        value = f"CASE WHEN {jtype} = 'VARCHAR' THEN {text} END"
    else:
        raise ValueError(kind)
    return f"CASE WHEN is_object THEN {value} END AS {name}, CASE WHEN is_object THEN {jtype} END AS {name}_type"


def decoded_cte(table: str, fields, prefix: str) -> str:
    """CTEs ``<prefix>messages`` (one row per message) and ``<prefix>decoded`` (typed fields, types and states)."""
    values = ",\n    ".join(_field_sql(name, kind) for name, kind in fields)
    states = ",\n    ".join(
        f"CASE WHEN NOT is_object THEN 'not_object' WHEN {name}_type IS NULL THEN 'missing' "
        f"WHEN {name}_type = 'NULL' THEN 'json_null' WHEN {name} IS NOT NULL THEN 'ok' ELSE 'wrong_type' END "
        f"AS {name}_state"
        for name, _ in fields
    )
    p = prefix
    return f"""{p}messages AS (
  SELECT DISTINCT "partition", "offset", broker_time AT TIME ZONE 'UTC' AS broker_time, value FROM {table}
), {p}texts AS (
  SELECT "partition", "offset", broker_time, value, try(decode(value)) AS t,
    coalesce(try(json_type(try(decode(value)))) = 'OBJECT', false) AS is_object
  FROM {p}messages
), {p}typed AS (
  SELECT "partition", "offset", broker_time, value, t, is_object,
    {values}
  FROM {p}texts
), {p}decoded AS (
  SELECT *,
    {states}
  FROM {p}typed
)"""


TRANSACTIONS_CTE = decoded_cte("txn_messages", TRANSACTION_FIELDS, "tx_")
AMOUNT_ALERTS_CTE = decoded_cte("amount_alert_messages", AMOUNT_ALERT_FIELDS, "aa_")
VELOCITY_ALERTS_CTE = decoded_cte("velocity_alert_messages", VELOCITY_ALERT_FIELDS, "va_")

WRONG_TYPE_SQL = " OR ".join(f"{name}_state = 'wrong_type'" for name, _ in TRANSACTION_FIELDS)

REJECT_REASON_SQL = f"""CASE
    WHEN NOT is_object THEN 'not_object'
    WHEN {WRONG_TYPE_SQL} THEN 'bad_type'
    WHEN transaction_id IS NULL THEN 'null_id'
    WHEN amount IS NOT NULL AND {cents_sql('amount')} IS NULL THEN 'bad_amount'
    WHEN timestamp IS NOT NULL AND ({parse_time_sql('timestamp')}) IS NULL THEN 'bad_timestamp'
    WHEN length(location) > 10 THEN 'long_location'
  END"""

# Transaction messages with reject reasons and conformed values.
CONFORMED_CTE = f"""{TRANSACTIONS_CTE}, marked AS (
  SELECT *, {REJECT_REASON_SQL} AS reject_reason FROM tx_decoded
), conformed AS (
  SELECT "partition", "offset", broker_time, transaction_id, user_id,
    {cents_sql('amount')} AS amount,
    date_trunc('second', {parse_time_sql('timestamp')}) AS timestamp,
    location, amount AS wire_amount
  FROM marked WHERE reject_reason IS NULL
)"""

# The stored amount alert table.
STORED_AMOUNT_ALERTS_CTE = f"""{AMOUNT_ALERTS_CTE}, amount_rows AS (
  SELECT "partition", "offset", broker_time, transaction_id, user_id,
    coalesce(amount, 0.0) AS amount0, timestamp, location, coalesce(reason, 'Unusual Amount Detected') AS reason
  FROM aa_decoded WHERE is_object AND transaction_id IS NOT NULL
), amount_ok AS (
  SELECT * FROM amount_rows
  WHERE {cents_sql('amount0')} IS NOT NULL
    AND (timestamp IS NULL OR ({parse_time_sql('timestamp')}) IS NOT NULL)
    AND (location IS NULL OR length(location) <= 10)
), stored_amount_alerts AS (
  SELECT transaction_id, user_id, {cents_sql('amount0')} AS amount,
    date_trunc('second', {parse_time_sql('timestamp')}) AS timestamp, location, reason
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, "partition", "offset") AS rn
        FROM amount_ok) WHERE rn = 1
)"""

# The stored velocity alert table.
STORED_VELOCITY_ALERTS_CTE = f"""{VELOCITY_ALERTS_CTE}, velocity_rows AS (
  SELECT "partition", "offset", broker_time, user_id, coalesce(txn_count, 0) AS txn_count,
    {parse_time_sql('timestamp')} AS timestamp,
    coalesce(reason, 'High Frequency Transactions Detected') AS reason
  FROM va_decoded
  WHERE is_object AND (timestamp IS NULL OR ({parse_time_sql('timestamp')}) IS NOT NULL)
), stored_velocity_alerts AS (
  SELECT user_id, txn_count, timestamp, reason
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, timestamp ORDER BY broker_time, "partition", "offset") AS rn
        FROM velocity_rows) WHERE rn = 1
)"""

# The ledger with UTC timestamps and its batch window.
LEDGER_CTE = f"""ledger AS (
  SELECT transaction_id, user_id, amount, timestamp AT TIME ZONE 'UTC' AS timestamp, location FROM txn_ledger
), ledger_w AS (
  SELECT *, {bucket_sql('timestamp', 300)} AS time_window FROM ledger
), ledger_counts AS (
  SELECT user_id, time_window, count(*) AS txn_count FROM ledger_w
  WHERE timestamp IS NOT NULL GROUP BY user_id, time_window
)"""

# Transaction messages with parsed event times (null times dropped in ``tx_timed``).
EVENT_TIMES_CTE = f"""{TRANSACTIONS_CTE}, tx_events AS (
  SELECT "partition", "offset", broker_time, transaction_id, user_id, amount, timestamp, location,
    {parse_time_sql('timestamp')} AS event_time
  FROM tx_decoded
), tx_timed AS (
  SELECT * FROM tx_events WHERE event_time IS NOT NULL
)"""

# Labelled ledger rows, with both matching modes' velocity predictions.
LABELS_CTE = f"""{LEDGER_CTE}, {STORED_AMOUNT_ALERTS_CTE}, {STORED_VELOCITY_ALERTS_CTE}, labels_all AS (
  SELECT l.transaction_id, l.user_id, l.amount, l.timestamp, l.location, l.time_window,
    CASE WHEN l.amount > 90000 THEN 1 ELSE 0 END AS is_fraud_amount,
    CASE WHEN l.user_id IS NOT NULL AND c.txn_count > 3 THEN 1 ELSE 0 END AS is_fraud_hf,
    CASE WHEN EXISTS (SELECT 1 FROM stored_amount_alerts a WHERE a.transaction_id = l.transaction_id)
      THEN 1 ELSE 0 END AS stream_pred_amount,
    CASE WHEN EXISTS (SELECT 1 FROM stored_velocity_alerts v
                      WHERE v.user_id = l.user_id AND {bucket_sql('v.timestamp', 300)} = l.time_window)
      THEN 1 ELSE 0 END AS stream_pred_hf_alert_time,
    CASE WHEN EXISTS (SELECT 1 FROM stored_velocity_alerts v
                      WHERE v.user_id = l.user_id
                        AND v.timestamp = {bucket_sql('l.timestamp', 900)} + INTERVAL 15 MINUTE)
      THEN 1 ELSE 0 END AS stream_pred_hf_window,
    CASE WHEN l.amount > 90000 THEN 1 ELSE 0 END AS batch_pred_amount,
    CASE WHEN EXISTS (SELECT 1 FROM ledger_counts b WHERE b.user_id = l.user_id AND b.txn_count > 3)
      THEN 1 ELSE 0 END AS batch_pred_hf_alert_time
  FROM ledger_w l LEFT JOIN ledger_counts c ON c.user_id = l.user_id AND c.time_window = l.time_window
)"""

LABEL_COLUMNS_SQL = (
    "transaction_id, user_id, amount, timestamp, location, time_window, is_fraud_amount, is_fraud_hf, "
    "stream_pred_amount, stream_pred_hf, batch_pred_amount, batch_pred_hf"
)


def labels_cte(matching: str) -> str:
    """``LABELS_CTE`` plus ``labels`` with the chosen matching mode."""
    if matching == "alert_time":
        chosen = "stream_pred_hf_alert_time AS stream_pred_hf, batch_pred_hf_alert_time AS batch_pred_hf"
    else:
        chosen = "stream_pred_hf_window AS stream_pred_hf, is_fraud_hf AS batch_pred_hf"
    return f"""{LABELS_CTE}, labels AS (
  SELECT transaction_id, user_id, amount, timestamp, location, time_window, is_fraud_amount, is_fraud_hf,
    stream_pred_amount, {chosen}, batch_pred_amount
  FROM labels_all
)"""


def metrics_cte(matching: str) -> str:
    """Labels, confusion cells ``cm`` and per-class rows ``report`` and ``summary``."""
    return f"{labels_cte(matching)}, {LABEL_METRICS_CTE}"


# Confusion cells and metric tables of the rows in ``labels``.
LABEL_METRICS_CTE = """pairs AS (
  SELECT 'stream_amount' AS detector, is_fraud_amount AS actual, stream_pred_amount AS predicted FROM labels
  UNION ALL SELECT 'batch_amount', is_fraud_amount, batch_pred_amount FROM labels
  UNION ALL SELECT 'stream_hf', is_fraud_hf, stream_pred_hf FROM labels
  UNION ALL SELECT 'batch_hf', is_fraud_hf, batch_pred_hf FROM labels
), cells AS (
  SELECT * FROM (VALUES
    ('stream_amount', 0, 0), ('stream_amount', 0, 1), ('stream_amount', 1, 0), ('stream_amount', 1, 1),
    ('batch_amount', 0, 0), ('batch_amount', 0, 1), ('batch_amount', 1, 0), ('batch_amount', 1, 1),
    ('stream_hf', 0, 0), ('stream_hf', 0, 1), ('stream_hf', 1, 0), ('stream_hf', 1, 1),
    ('batch_hf', 0, 0), ('batch_hf', 0, 1), ('batch_hf', 1, 0), ('batch_hf', 1, 1)
  ) c(detector, actual, predicted)
), cm AS (
  SELECT c.detector, c.actual, c.predicted, CAST(count(x.actual) AS BIGINT) AS txns
  FROM cells c LEFT JOIN pairs x ON x.detector = c.detector AND x.actual = c.actual AND x.predicted = c.predicted
  GROUP BY c.detector, c.actual, c.predicted
), per AS (
  SELECT detector,
    sum(txns) FILTER (WHERE actual = 0 AND predicted = 0) AS n00,
    sum(txns) FILTER (WHERE actual = 0 AND predicted = 1) AS n01,
    sum(txns) FILTER (WHERE actual = 1 AND predicted = 0) AS n10,
    sum(txns) FILTER (WHERE actual = 1 AND predicted = 1) AS n11
  FROM cm GROUP BY detector
), cls AS (
  SELECT detector, 0 AS class, n00 AS tp, n10 AS fp, n01 AS fn, n11 AS tn FROM per
  UNION ALL SELECT detector, 1, n11, n01, n10, n00 FROM per
), report AS (
  SELECT detector, class,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    CAST(tp + fn AS BIGINT) AS support,
    CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn
  FROM cls WHERE tp + fn > 0 OR tp + fp > 0
), summary AS (
  SELECT p.detector,
    (p.n00 + p.n11) / (p.n00 + p.n01 + p.n10 + p.n11) AS accuracy,
    avg(r.precision) AS macro_precision, avg(r.recall) AS macro_recall, avg(r.f1) AS macro_f1,
    sum(r.precision * r.support) / sum(r.support) AS weighted_precision,
    sum(r.recall * r.support) / sum(r.support) AS weighted_recall,
    sum(r.f1 * r.support) / sum(r.support) AS weighted_f1,
    CAST(p.n00 + p.n01 + p.n10 + p.n11 AS BIGINT) AS total
  FROM per p LEFT JOIN report r ON r.detector = p.detector
  GROUP BY p.detector, p.n00, p.n01, p.n10, p.n11
)"""
