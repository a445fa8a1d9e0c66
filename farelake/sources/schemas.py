"""Input table schemas and source-to-target column mappings."""

TABLE_SCHEMAS = {
    "flights": {
        "flight_id": "bigint",
        "user_code": "bigint",
        "origin": "string",
        "destination": "string",
        "flight_type": "string",
        "price": "double",
        "duration": "double",
        "distance": "double",
        "agency": "string",
        "trip_date": "string",
    },
    "hotels": {
        "booking_id": "bigint",
        "user_code": "bigint",
        "hotel_name": "string",
        "place": "string",
        "stay_days": "int",
        "price": "double",
        "total": "double",
        "trip_date": "string",
    },
    "users": {"code": "bigint", "gender": "string", "age": "int"},
    "csv_lines": {
        "file_id": "bigint",
        "dataset": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "price_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "gender_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "hotel_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "place": "string",
        "budget": "double",
        "stay_days": "int",
        "gender": "string",
    },
    "tracked_runs": {
        "run_id": "bigint",
        "experiment": "string",
        "run_name": "string",
        "run_status": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "params": "array<struct<param:string,setting:string>>",
        "model_path": "string",
        "registered_name": "string",
    },
    "tracked_metrics": {
        "run_id": "bigint",
        "metric": "string",
        "reading": "double",
        "logged_at": "timestamp",
    },
}

# Core business tables.
INPUT_TABLES = ("flights", "hotels", "users")

# Source CSV header name -> target column name.
SOURCE_COLUMN_MAPPINGS = {
    "flights": {
        "userCode": "user_code",
        "from": "origin",
        "to": "destination",
        "flightType": "flight_type",
        "price": "price",
        "time": "duration",
        "distance": "distance",
        "agency": "agency",
        "date": "trip_date",
    },
    "hotels": {
        "userCode": "user_code",
        "name": "hotel_name",
        "place": "place",
        "days": "stay_days",
        "price": "price",
        "total": "total",
        "date": "trip_date",
    },
    "users": {"code": "code", "gender": "gender", "age": "age"},
}


def table_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
