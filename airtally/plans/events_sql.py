"""The parsing rules as DuckDB CTEs that prefix every ``*_SQL`` statement.

``LOG_EVENTS_SQL`` and ``TOPIC_EVENTS_SQL`` define ``provinces``, ``events``, ``notices`` and
``requests`` over the stored logs and the stored topic, respectively.
"""

PROVINCE_DIMENSION_SQL = """
SELECT tokens[1] AS province_code, arg_max(tokens[2], line_no) AS province
FROM (SELECT line_no, string_split(line, ' ') AS tokens FROM province_lines)
WHERE tokens[1] <> '' AND tokens[2] <> ''
GROUP BY ALL
"""


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a percentage of two counts, rounded half up using exact integer arithmetic."""
    return f"(({numerator} * {10 ** (decimals + 3)} // {denominator} + 5) // 10) / {10**decimals}"


def _time_sql(text_col: str) -> str:
    return f"""CASE
        WHEN regexp_matches({text_col}, '^[0-9]{{8}}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]{{4}}')
            AND left({text_col}, 4) <> '0000'
        THEN try_strptime(left({text_col}, 17), '%Y%m%d%H%M%S%g') END"""


def events_sql(
    table: str,
    text_col: str,
    service_name: str = "doc ->> 'serviceName'",
    end_text: str = "doc ->> 'receiveNotifyTime'",
) -> str:
    """Build the CTEs that parse ``text_col``, given SQL to extract two fields from ``doc``."""
    return f"""
WITH provinces AS ({PROVINCE_DIMENSION_SQL}),
objects AS (
    SELECT *, if(json_valid({text_col}) AND regexp_matches({text_col}, '^\\s*[{{]'), {text_col}, NULL) AS doc
    FROM {table}
),
fields AS (
    SELECT *,
        CASE lower({service_name})
            WHEN 'rechargenotifyreq' THEN 'notice'
            WHEN 'sendrechargereq' THEN 'request'
            ELSE if(({service_name}) IS NULL, 'none', 'other')
        END AS service,
        doc ->> 'bussinessRst' AS result,
        doc ->> 'chargefee' AS fee_text,
        doc ->> 'requestId' AS request_id,
        {end_text} AS end_text,
        doc ->> 'provinceCode' AS province_code
    FROM objects
),
typed AS (
    SELECT *,
        result = '0000' AS ok,
        CASE WHEN regexp_full_match(fee_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(fee_text AS DOUBLE)) THEN try_cast(fee_text AS DOUBLE) END AS fee,
        {_time_sql("request_id")} AS started_at,
        {_time_sql("end_text")} AS ended_at
    FROM fields
),
events AS (
    SELECT typed.*,
        coalesce(province, '未知') AS province,
        left(request_id, 8) AS day,
        left(request_id, 10) AS hour,
        left(request_id, 12) AS minute,
        CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN service = 'none' THEN 'no_service'
            WHEN service = 'other' THEN NULL
            WHEN result IS NULL THEN 'no_result'
            WHEN length(regexp_extract(coalesce(request_id, ''), '^[0-9]*'))
                < if(service = 'notice', 12, 8) THEN 'bad_request_id'
            WHEN service = 'request' OR NOT ok THEN NULL
            WHEN fee IS NULL THEN 'bad_fee'
            WHEN started_at IS NULL OR ended_at IS NULL THEN 'bad_time'
        END AS reason
    FROM typed LEFT JOIN provinces USING (province_code)
),
notices AS (
    SELECT *,
        if(ok, fee, 0) AS charged,
        if(ok, epoch_ms(ended_at) - epoch_ms(started_at), NULL) AS duration_ms,
        regexp_matches(minute, '([01][0-9]|2[0-3])[0-5][0-9]$') AS on_the_clock
    FROM events WHERE service = 'notice' AND reason IS NULL
),
requests AS (SELECT * FROM events WHERE service = 'request' AND reason IS NULL),
order_events AS (SELECT * FROM notices UNION ALL BY NAME SELECT * FROM requests)
"""


LOG_EVENTS_SQL = events_sql("service_log", "line")
TOPIC_EVENTS_SQL = events_sql("topup_topic", "payload")
