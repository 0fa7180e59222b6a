"""SQL fragments shared by the ``*_SQL`` statements, written for clarity over performance."""


def finite_or_null(expression: str) -> str:
    """Build SQL that evaluates to ``expression``, or to null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expression}) THEN {expression} END"


def rolling_agg(agg_func: str, column: str, window_size: int) -> str:
    """Build SQL for a per-symbol rolling aggregate over the last ``window_size`` rows.

    The result is null unless the window contains that many non-null values.
    """
    window = f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS {window_size - 1} PRECEDING)"
    constant_window_result = column if agg_func == "avg" else "0"
    return f"""
        CASE WHEN count({column}) {window} < {window_size} THEN NULL
             WHEN min({column}) {window} = max({column}) {window} THEN {constant_window_result}
             ELSE {agg_func}({column}) {window} END"""


def _parse_timestamp_strict(column: str, timestamp_format: str) -> str:
    parsed = f"try_strptime({column}, '{timestamp_format}')"
    is_valid = (
        f"strftime({parsed}, '{timestamp_format}') = {column} AND year({parsed}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


LOG_TIME = _parse_timestamp_strict("log_time", "%Y-%m-%d %H:%M:%S")
TX_TIME = _parse_timestamp_strict("tx_date", "%d/%m/%Y %H:%M:%S")

CLEAN_TABLES = f"""
logs AS (SELECT * REPLACE ({LOG_TIME} AS log_time) FROM activity_logs),
network_log AS (SELECT * FROM network_logs WHERE port BETWEEN 0 AND 65535 AND bytes_sent >= 0),
client AS (SELECT client_id, usr_ag AS user_age, country FROM client_profiles),
typed_payments AS (
    SELECT tx_id AS transaction_id, amount, pmntmode AS payment_mode, {TX_TIME} AS tx_time
    FROM payments WHERE isfinite(amount)),
transactions AS (SELECT * FROM typed_payments WHERE amount >= 0)
"""

CLEAN_COLUMNS = {
    "logs": ("log_id", "user_id", "event_name", "status", "log_time"),
    "network_log": (
        "log_id",
        "src_ip",
        "dst_ip",
        "port",
        "bytes_sent",
        "bytes_received",
        "status",
    ),
    "client": ("client_id", "user_age", "country"),
    "transactions": ("transaction_id", "amount", "payment_mode", "tx_time"),
}

FINITE_PRICES = ", ".join(
    f"{finite_or_null(column)} AS {column}"
    for column in ("open_price", "high_price", "low_price", "close_price", "adj_close")
)

BARS = f"bars AS (SELECT DISTINCT symbol, trade_date, {FINITE_PRICES}, volume FROM price_bars)"

SERIES_OF_BARS = f"""
numbered AS (
    SELECT *,
           row_number() OVER by_date AS bar_no,
           count(*) OVER (PARTITION BY symbol) AS n_bars,
           lag(close_price) OVER by_date AS previous_close,
           first_value(close_price) OVER by_date AS first_close,
           first_value(trade_date) OVER by_date AS first_date,
           max(close_price) OVER by_date AS peak
    FROM bars WHERE close_price > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)),
series AS (
    SELECT *,
           100 * (close_price / previous_close - 1) AS daily_return,
           100 * (close_price / peak - 1) AS drawdown,
           {rolling_agg("avg", "close_price", 20)} AS sma_20,
           {rolling_agg("avg", "close_price", 50)} AS sma_50,
           {rolling_agg("avg", "close_price", 200)} AS sma_200
    FROM numbered)
"""

SERIES = f"{BARS}, {SERIES_OF_BARS}"

CROSSES = """
crosses AS (
    SELECT *,
           CASE WHEN sma_50 > sma_200 AND lag(sma_50 <= sma_200) OVER by_date THEN 1
                WHEN sma_50 < sma_200 AND lag(sma_50 >= sma_200) OVER by_date THEN -1
           END AS direction
    FROM series WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY direction IS NOT NULL)
"""


def _ema_expr(expression: str, alpha: str) -> str:
    history = f"list({expression}) FILTER ({expression} IS NOT NULL) OVER by_date"
    return (
        f"list_reduce({history}, lambda average, x: average + (x - average) * {alpha})"
    )


OSCILLATORS = f"""
averages AS (
    SELECT *,
           {_ema_expr("greatest(close_price - previous_close, 0)", "1 / 14")} AS rises,
           {_ema_expr("greatest(previous_close - close_price, 0)", "1 / 14")} AS falls,
           CASE WHEN bar_no >= 26 THEN
               {_ema_expr("close_price", "2 / 13")} - {_ema_expr("close_price", "2 / 27")}
           END AS macd
    FROM series WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)),
oscillators AS (
    SELECT *,
           CASE WHEN bar_no < 14 THEN NULL WHEN falls = 0 THEN 100
                ELSE 100 * rises / (rises + falls) END AS rsi,
           CASE WHEN bar_no >= 34 THEN {_ema_expr("macd", "0.2")} END AS macd_signal
    FROM averages WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date))
"""

TRUE_RANGES = f"""
true_ranges AS (
    SELECT symbol, trade_date, bar_no,
           coalesce(greatest(high_price - low_price, abs(high_price - previous_close),
                             abs(low_price - previous_close)), 0) AS true_range
    FROM series),
seeded AS (
    SELECT *,
           CASE WHEN bar_no = 14 THEN avg(true_range) OVER (PARTITION BY symbol ORDER BY trade_date)
                WHEN bar_no > 14 THEN true_range END AS term
    FROM true_ranges),
ranges AS (
    SELECT symbol, trade_date, true_range, coalesce({_ema_expr("term", "1 / 14")}, 0) AS atr
    FROM seeded WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date))
"""

TREND_EXPR = """
    CASE WHEN close_price > sma_50 AND sma_50 > sma_200 THEN 'HAUSSIÈRE FORTE'
         WHEN close_price > sma_50 THEN 'HAUSSIÈRE MODÉRÉE'
         WHEN close_price < sma_50 AND sma_50 < sma_200 THEN 'BAISSIÈRE FORTE'
         ELSE 'MIXTE/CONSOLIDATION' END"""

CAGR_EXPR = finite_or_null(
    "100 * (pow(close_price / first_close, 365.25 / nullif(trade_date - first_date, 0)) - 1)"
)

KPIS = f"""
years AS (
    SELECT symbol, year(trade_date)::INT AS cal_year, count(*) AS n_bars,
           arg_max(close_price, trade_date) AS last_close,
           arg_min(coalesce(previous_close, close_price), trade_date) AS base,
           100 * (last_close / base - 1) AS annual_return
    FROM series GROUP BY symbol, cal_year),
year_summary AS (
    SELECT symbol, count(*)::INT AS n_years, avg(annual_return) AS mean_annual_return,
           first(cal_year ORDER BY annual_return DESC, cal_year) AS best_year,
           max(annual_return) AS best_return,
           first(cal_year ORDER BY annual_return, cal_year) AS worst_year,
           min(annual_return) AS worst_return
    FROM years GROUP BY symbol),
risk AS (
    SELECT symbol, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS daily_volatility,
           daily_volatility * sqrt(252) AS annual_volatility, min(drawdown) AS max_drawdown
    FROM series GROUP BY symbol),
kpis AS (
    SELECT *,
           100 * (close_price / first_close - 1) AS total_return,
           {CAGR_EXPR} AS cagr,
           (mean_return - 2 / 252) / nullif(daily_volatility, 0) AS sharpe_daily,
           (252 * mean_return - 2) / nullif(annual_volatility, 0) AS sharpe_annual,
           cagr / nullif(annual_volatility, 0) AS return_risk,
           100 * (close_price / sma_50 - 1) AS vs_sma_50,
           100 * (close_price / sma_200 - 1) AS vs_sma_200,
           {TREND_EXPR} AS trend,
           CASE WHEN trend LIKE 'HAUSSIÈRE%' THEN 'ACHAT'
                WHEN trend = 'BAISSIÈRE FORTE' THEN 'VENTE' ELSE 'ATTENTE' END AS technical_signal
    FROM series JOIN year_summary USING (symbol) JOIN risk USING (symbol)
    WHERE bar_no = n_bars)
"""

IS_INTEGER = "(regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)"
IS_NUMBER = (
    r"regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
IS_FINITE_NUMBER = (
    f"({IS_NUMBER} AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))"
)
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
HAS_VALID_QUOTING = (
    f"regexp_full_match(line, '({_CSV_FIELD_PATTERN},)*{_CSV_FIELD_PATTERN}')"
)

CSV_LINES = r"""
files AS (
    SELECT file_name, feed,
           list_filter(string_split_regex(ltrim(csv_text, chr(65279)), '\r?\n'),
                       lambda line: line <> '') AS all_lines
    FROM csv_files),
split_lines AS (
    SELECT file_name, feed, line_no, line,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"{2})*"|[^,]*),', 1),
               lambda field: CASE WHEN field LIKE '"%"'
                                  THEN replace(field[2:-2], repeat('"', 2), '"') ELSE field END
           ) AS fields
    FROM (SELECT *, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
          FROM files)),
lines AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM split_lines),
cells AS (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal FROM lines)
"""
