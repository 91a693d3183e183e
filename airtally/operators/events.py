"""Parse raw log lines into validated, typed events. Every batch and streaming job starts here.

A *request* initiates a top-up and a *notice* reports its result. Both identify the order by
``requestId``, which begins with the order's start time. Values are never trimmed.
"""

from functools import cache, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airtally.functions.clock import (
    MILLISECOND,
    begins_with_period,
    extract_timestamp_prefix,
    extract_period,
    parse_timestamp,
    steps_between,
)
from airtally.functions.numbers import parse_finite_double
from airtally.operators.json_lines import with_json_object

# Service names, the success code and the field names, spelled as the gateways write them.
NOTICE_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
SUCCESS_RESULT = "0000"
LOG_FIELDS = (
    "serviceName",
    "bussinessRst",
    "chargefee",
    "requestId",
    "receiveNotifyTime",
    "provinceCode",
)

# Every field is read as a string, because the gateways quote numbers inconsistently.
LOG_SCHEMA = StructType([StructField(name, StringType()) for name in LOG_FIELDS])

NOTICE = "notice"
REQUEST = "request"
OTHER = "other"
NO_SERVICE = "none"
REJECTED = "rejected"

# A substring of each service name that rarely appears in other services' lines.
_PREFILTER_LETTERS = {NOTICE: "y", REQUEST: "dr"}

# A Unicode escape is the only alternative encoding of a letter in JSON.
_UNICODE_ESCAPE = "\\u"

_EVENT_COLUMNS = (
    "kind",
    "reason",
    "request_id",
    "province_code",
    "result",
    "success",
    "fee",
    "started_at",
    "ended_at",
)


def classify_service(service_name: Column) -> Column:
    """Classify a service name, case-insensitively, as notice, request, other or none.

    Exact matches are tried first. ``lower`` would cost every executor seconds to load
    Unicode's case tables, which these ASCII names do not need.
    """
    return (
        F.when(service_name == NOTICE_SERVICE, NOTICE)
        .when(service_name == REQUEST_SERVICE, REQUEST)
        .when(service_name.rlike(rf"(?i)^{NOTICE_SERVICE}\z"), NOTICE)
        .when(service_name.rlike(rf"(?i)^{REQUEST_SERVICE}\z"), REQUEST)
        .when(service_name.isNull(), NO_SERVICE)
        .otherwise(OTHER)
    )


def parse_events(df: DataFrame, text: str = "line") -> DataFrame:
    """Parse and validate column ``text`` of a batch or streaming DataFrame. No row is dropped.

    These columns are added:

    - ``kind``: notice, request, other (another service's line) or rejected
    - ``reason``: the rejection reason, or null if the line is not rejected
    - ``request_id``, ``province_code``, ``result``: the raw field values
    - ``success``: whether the result is the success code
    - ``fee``: the reported amount, null unless it is a finite number
    - ``started_at``, ``ended_at``: a notice's timestamps, null if invalid
    - ``duration_ms``: end minus start, for successful notices only
    - ``day``, ``hour``, ``minute``: periods extracted from the request id prefix
    """
    return extract_events(with_json_object(df, text, LOG_SCHEMA, "_fields"))


def extract_events(parsed: DataFrame) -> DataFrame:
    """Replace ``_fields`` (a ``LOG_SCHEMA`` struct, null for malformed JSON) with event columns."""
    validated = parsed
    passthrough_cols = [name for name in parsed.columns if name != "_fields"]
    for columns in _validation_steps():
        validated = validated.withColumns(columns)
    # The generator blocks predicate pushdown. Without it, Catalyst would copy the JSON
    # parse into every downstream predicate, once for each field that the predicate references.
    events = validated.select(
        *passthrough_cols, F.inline(F.array(F.struct(*_EVENT_COLUMNS)))
    )
    return events.withColumns(_derived_columns())


def filter_by_kind(events: DataFrame, *kinds: str) -> DataFrame:
    """Filter parsed events to the given kinds."""
    return events.filter(F.col("kind").isin(*kinds))


def parse_notices(df: DataFrame, text: str = "line") -> DataFrame:
    """Parse raw lines and return the valid result notices."""
    return filter_by_kind(
        parse_events(df.filter(_service_prefilter(NOTICE, text)), text), NOTICE
    )


def parse_requests(df: DataFrame, text: str = "line") -> DataFrame:
    """Parse raw lines and return the valid top-up requests."""
    return filter_by_kind(
        parse_events(df.filter(_service_prefilter(REQUEST, text)), text), REQUEST
    )


def parse_order_events(df: DataFrame, text: str = "line") -> DataFrame:
    """Parse raw lines and return the valid requests and notices."""
    return filter_by_kind(parse_events(df, text), NOTICE, REQUEST)


def parse_failures(df: DataFrame, text: str = "line") -> DataFrame:
    """Parse raw lines and return the valid requests and notices that failed.

    Most lines skip JSON parsing, because every result code in their raw text is a success.
    """
    may_have_failed = F.col(text).rlike(f'bussinessRst(?!": ?"{SUCCESS_RESULT}")')
    candidates = df.filter(may_have_failed | F.col(text).contains(_UNICODE_ESCAPE))
    return parse_order_events(candidates, text).filter(~F.col("success"))


def flag_notices(df: DataFrame, text: str = "line") -> DataFrame:
    """Add the event columns and an ``is_notice`` flag for valid notices, keeping every row.

    Intended for jobs that must count all lines but do not need to classify non-notices.
    """
    candidates = df.withColumn(
        "_candidate", F.when(_service_prefilter(NOTICE, text), F.col(text))
    )
    events = parse_events(candidates, "_candidate")
    return events.withColumn("is_notice", F.col("kind") == NOTICE).drop(
        "_candidate", "kind", "reason"
    )


def _service_prefilter(kind: str, text: str) -> Column:
    """Build a cheap predicate that filters out most other services' lines before JSON parsing.

    It has no false negatives: the service name either appears literally or uses a Unicode escape.
    """
    letters = _PREFILTER_LETTERS[kind]
    case_variants = [
        "".join(chars) for chars in product(*zip(letters, letters.upper(), strict=True))
    ]
    return reduce(
        or_,
        (
            F.col(text).contains(substring)
            for substring in (*case_variants, _UNICODE_ESCAPE)
        ),
    )


@cache
def _validation_steps() -> list[dict[str, Column]]:
    """Build the column groups in dependency order. Cached, as this takes thousands of JVM calls."""
    fields = F.col("_fields")
    is_notice = F.col("_service") == NOTICE
    typed_columns = {
        "request_id": fields["requestId"],
        "province_code": fields["provinceCode"],
        "result": fields["bussinessRst"],
        "success": fields["bussinessRst"] == SUCCESS_RESULT,
        "fee": parse_finite_double(fields["chargefee"]),
        "_start": F.when(is_notice, extract_timestamp_prefix(fields["requestId"])),
        "_end": F.when(
            is_notice, extract_timestamp_prefix(fields["receiveNotifyTime"])
        ),
    }
    return [
        {"_service": classify_service(fields["serviceName"])},
        typed_columns,
        {
            "started_at": parse_timestamp(F.col("_start")),
            "ended_at": parse_timestamp(F.col("_end")),
        },
        {"reason": _reject_reason()},
        {"kind": F.when(F.isnull("reason"), F.col("_service")).otherwise(REJECTED)},
    ]


@cache
def _derived_columns() -> dict[str, Column]:
    duration = steps_between(F.col("started_at"), F.col("ended_at"), MILLISECOND)
    periods = {
        grain: extract_period("request_id", grain)
        for grain in ("day", "hour", "minute")
    }
    return {"duration_ms": F.when(F.col("success"), duration), **periods}


def _reject_reason() -> Column:
    """Return the first rule a line violates. Only successful notices need a fee and timestamps."""
    service = F.col("_service")
    request_id = F.col("request_id")
    has_period_prefix = F.when(
        service == NOTICE, begins_with_period(request_id, "minute")
    ).otherwise(begins_with_period(request_id, "day"))
    return (
        F.when(F.isnull("_fields"), "bad_json")
        .when(service == NO_SERVICE, "no_service")
        .when(service == OTHER, None)
        .when(F.isnull("result"), "no_result")
        .when(F.isnull("_start") & ~has_period_prefix, "bad_request_id")
        .when((service == REQUEST) | ~F.col("success"), None)
        .when(F.isnull("fee"), "bad_fee")
        .when(F.isnull("started_at") | F.isnull("ended_at"), "bad_time")
    )
