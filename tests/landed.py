"""Reference parser for landed files, built on Python's standard JSON decoder."""

import json

from fleetgauge.sources import schemas
from tests.support import at

WHITE_SPACE = " \t\r\n"
INTEGER_BITS = {"int": 32, "bigint": 64}


def parse_first_object(text):
    """Return the leading JSON object and the remaining text, or (None, None) if there is none."""
    text = text.strip(WHITE_SPACE)
    try:
        value, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None, None
    return (value, text[end:]) if isinstance(value, dict) else (None, None)


def parse_single_object(text):
    value, remainder = parse_first_object(text)
    return value if remainder == "" else None


def cast_to_reading_schema(record):
    def cast_value(value, data_type):
        if data_type == "string":
            return value
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        limit = 2 ** (INTEGER_BITS[data_type] - 1)
        return value if type(value) is int and -limit <= value < limit else None

    return {
        name: cast_value(record.get(name), data_type)
        for name, data_type in schemas.READING.items()
    }


def reason(body):
    record, _ = parse_first_object(body)
    if not body.strip(WHITE_SPACE):
        return "empty"
    if record is None:
        return "malformed"
    if record.get("instance_id") is None:
        return "no_instance"
    if any(len(record.get(name) or "") > 50 for name in schemas.TEXT_FIELDS):
        return "too_long"
    return None


def accepted(files):
    return [
        {"file_path": file["file_path"], "arrived_at": file["arrived_at"]}
        | cast_to_reading_schema(parse_first_object(file["body"])[0])
        for file in files
        if not reason(file["body"])
    ]
