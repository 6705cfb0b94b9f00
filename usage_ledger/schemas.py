"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema.fields])


PRICE = DecimalType(12, 8)

# Wire format: the payload schema of a topic message, describing one priced call.
EVENT = _struct(
    event_ts=LongType(),
    team=StringType(),
    user_id=StringType(),
    feature=StringType(),
    model=StringType(),
    provider=StringType(),
    input_tokens=IntegerType(),
    output_tokens=IntegerType(),
    cost_usd=DoubleType(),
    latency_ms=DoubleType(),
    request_id=StringType(),
)
EVENT_FIELDS = tuple(EVENT.names)
DIMENSIONS = ("team", "user_id", "feature", "model", "provider")
MEASURES = ("input_tokens", "output_tokens", "cost_usd", "latency_ms")

POSITION = _struct(topic_partition=LongType(), topic_offset=LongType())
MESSAGE = _concat_schemas(
    POSITION, _struct(appended_at=TimestampType(), payload=BinaryType())
)

STORED_EVENT = _concat_schemas(_struct(id=LongType(), event_at=TimestampType()), EVENT)
INGESTED_EVENT = _concat_schemas(POSITION, STORED_EVENT)

STAGED_EVENT = _concat_schemas(
    StructType([field for field in STORED_EVENT if field.name != "event_ts"]),
    _struct(event_hour=TimestampType(), event_date=TimestampType()),
)

MINUTE_WINDOW = _struct(
    window_start=TimestampType(),
    window_end=TimestampType(),
    team=StringType(),
    model=StringType(),
    call_count=LongType(),
    total_cost_usd=DoubleType(),
    avg_latency_ms=DoubleType(),
    input_tokens=LongType(),
    output_tokens=LongType(),
    anomaly_flag=StringType(),
)

LEDGER_LINE = _struct(
    booked_month=DateType(),
    usage_month=DateType(),
    team=StringType(),
    is_adjustment=BooleanType(),
    calls=LongType(),
    input_tokens=LongType(),
    output_tokens=LongType(),
    cost_usd=DoubleType(),
)

API_CALL = _struct(
    call_id=LongType(),
    headers=ArrayType(_struct(name=StringType(), value=StringType())),
    request_body=StringType(),
    status=IntegerType(),
    response_body=StringType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
)

MODEL_RATE = _struct(model=StringType(), input_per_1k=PRICE, output_per_1k=PRICE)

RATE_CHANGE = _struct(
    change_id=LongType(),
    model=StringType(),
    effective_at=TimestampType(),
    input_per_1k=PRICE,
    output_per_1k=PRICE,
)

PROVIDER_CHARGE = _struct(
    charge_id=LongType(),
    provider=StringType(),
    request_id=StringType(),
    model=StringType(),
    amount_usd=DecimalType(18, 8),
    charged_at=TimestampType(),
)

BUDGET_LINE = _struct(
    line_id=LongType(),
    team=StringType(),
    budget_month=DateType(),
    amount_usd=DecimalType(12, 2),
)

BUDGET_ALERT = _struct(
    team=StringType(),
    budget_month=DateType(),
    threshold_pct=IntegerType(),
    budget_usd=DoubleType(),
    spend_at_alert_usd=DoubleType(),
)

BASELINE_ALERT = _struct(
    event_hour=TimestampType(),
    team=StringType(),
    model=StringType(),
    call_count=LongType(),
    hourly_cost_usd=DoubleType(),
    avg_hourly_cost=DoubleType(),
    threshold_usd=DoubleType(),
)

BURN_RATE = _struct(
    window_start=TimestampType(),
    window_end=TimestampType(),
    team=StringType(),
    call_count=LongType(),
    cost_usd=DoubleType(),
    total_tokens=LongType(),
    usd_per_hour=DoubleType(),
)

USER_SESSION = _struct(
    user_id=StringType(),
    session_start=TimestampType(),
    last_event_at=TimestampType(),
    calls=LongType(),
    cost_usd=DoubleType(),
    total_tokens=LongType(),
)

CHARGE_MATCH = _struct(
    id=LongType(),
    charge_id=LongType(),
    request_id=StringType(),
    team=StringType(),
    cost_usd=DoubleType(),
    amount_usd=DecimalType(18, 8),
    delay_seconds=LongType(),
    amount_differs=BooleanType(),
)

INPUT_TABLES = {
    "inference_events": STORED_EVENT,
    "event_messages": MESSAGE,
    "api_calls": API_CALL,
    "model_rates": MODEL_RATE,
    "rate_changes": RATE_CHANGE,
    "provider_charges": PROVIDER_CHARGE,
    "budget_lines": BUDGET_LINE,
}
