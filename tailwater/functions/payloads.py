"""Strict parsing of JSON and CSV strings.

Spark's parsers are permissive: they ignore trailing text and return partial results for
truncated records. Malformed feed data must be detected, so these functions return null instead.
"""

from __future__ import annotations

STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# An RFC 4180 field. Possessive quantifiers prevent a stack overflow on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
DECIMAL_PATTERN = r"\A *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *\z"


def parse_json_value(text: str, schema: str) -> str:
    """Parse a fragment of a JSON document that is already known to be well-formed."""
    return f"from_json({text}, '{schema}', map({STRICT_JSON_OPTIONS}))"


def parse_json_object(text: str, fields_ddl: str) -> str:
    """Parse JSON into a struct of ``fields_ddl``; null unless it is exactly one matching object.

    The text is wrapped in an envelope object to detect trailing content: the envelope's last field
    only parses correctly if nothing follows the object.
    """
    envelope = f"""from_json(
        concat('{{"body":[', {text}, '],"complete":true}}'),
        'body array<struct<{fields_ddl}>>, complete boolean, fault string',
        map({STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"""
    validated_body = (
        "IF(e.complete AND e.fault IS NULL AND size(e.body) = 1, e.body[0], NULL)"
    )
    return f"transform(array({envelope}), e -> {validated_body})[0]"


def parse_csv_record(text: str, fields: list[str]) -> str:
    """Parse a CSV line into a struct of string ``fields``; null unless the field count matches."""
    record_regex = (
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    line = rf"trim(TRAILING '\r\n' FROM {text})"
    schema = ", ".join(f"{name} string" for name in fields)
    parsed = f"""from_csv({line}, '{schema}', map('escape', '"'))"""
    return f"IF({line} RLIKE r'{record_regex}', {parsed}, NULL)"


def evaluate_once(expression: str, name: str) -> str:
    """Alias an expensive expression so downstream filters reuse its value without recomputing it."""
    return f"explode(array({expression})) AS {name}"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double. Unlike a cast, this returns null for 'NaN' or '1d'."""
    return f"IF({text} RLIKE r'{DECIMAL_PATTERN}', double({text}), NULL)"
