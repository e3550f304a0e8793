"""Parse and serialize payloads for scoring endpoints and batch scorers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretier.vocabulary import RISK_CLASSES

# Matches unsigned numbers in scorer output, e.g. 3, .4, 0.25 or 1.2E-05.
SCORE_PATTERN = r"[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?"

# CSV requests use six significant digits, with scientific notation outside [0.0001, 1000000).
EXPONENT_FORMAT = "0.#####E00"
PLAIN_FORMAT = "0.#########"
PLAIN_RANGE = (1e-4, 1e6)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CLASS_COUNT = len(RISK_CLASSES)


def is_json(body: Column) -> Column:
    """Check whether a payload looks like a JSON object rather than a line of numbers."""
    return body.startswith("{")


def parse_json_array(body: Column, field: str, element_type: str) -> Column:
    """Extract the array ``field`` from a JSON object, or null if it is missing or malformed."""
    # Spark ignores trailing text after a complete object. Appending more JSON makes it an error.
    wrapped = F.concat(F.lit('[{"body":'), body, F.lit("},null]"))
    schema = f"array<struct<body: struct<{field}: array<{element_type}>>>>"
    return F.try_element_at(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), F.lit(-2)
    )["body"][field]


def _to_double_array(fields: Column) -> Column:
    return fields.try_cast("array<double>")


def _invalidate_non_decimal(text: Column) -> Column:
    """Mask non-decimal characters so Spark's cast rejects ``nan``, ``inf``, ``1f`` and hex."""
    return F.regexp_replace(text, r"[^0-9eE+\-., ]", "?")


def parse_request_vector(body: Column) -> Column:
    """Parse a request's feature vector from a CSV line or JSON ``{"vector": [...]}``.

    Non-decimal elements become null. An empty or malformed body returns null.
    """
    json_vector = parse_json_array(body, "vector", "double")
    fallback_vector = _to_double_array(
        F.transform(parse_json_array(body, "vector", "string"), _invalidate_non_decimal)
    )
    csv_vector = _to_double_array(F.split(_invalidate_non_decimal(body), ","))
    return F.when(is_json(body), F.coalesce(json_vector, fallback_vector)).when(
        body != "", csv_vector
    )


def parse_trailing_probabilities(line: Column) -> Column:
    """Extract the last three numbers from a free-form line, or an empty array if it has fewer."""
    numbers = F.regexp_extract_all(line, F.lit(SCORE_PATTERN), 0)
    return _to_double_array(F.slice(numbers, -_CLASS_COUNT, _CLASS_COUNT))


def _parse_json_probabilities(body: Column) -> Column:
    # Nested values are re-parsed from text, so first invalidate strings that look like JSON.
    body = F.regexp_replace(body, r'"\s*[\[{]', '"?')
    first_prediction = F.slice(parse_json_array(body, "predictions", "string"), 1, 1)

    def parse_scores(prediction: Column) -> Column:
        fields = F.from_json(prediction, "map<string, string>")
        score_field = F.when(
            F.map_contains_key(fields, "score"), fields["score"]
        ).otherwise(F.get(F.map_values(fields), 0))
        scores_json = F.when(is_json(prediction), score_field).otherwise(prediction)
        return F.from_json(scores_json, "array<double>", _STRICT_JSON_OPTIONS)

    def has_all_class_scores(scores: Column) -> Column:
        return (F.size(scores) == _CLASS_COUNT) & F.forall(scores, F.isnotnull)

    return F.get(
        F.filter(F.transform(first_prediction, parse_scores), has_all_class_scores), 0
    )


def parse_response_probabilities(body: Column) -> Column:
    """Parse the three class probabilities from a response, or null/empty if there are none.

    JSON responses use the first prediction: either an array, an object's ``score`` field, or
    the object's first value. Other responses use the last three numbers.
    """
    return F.when(is_json(body), _parse_json_probabilities(body)).otherwise(
        parse_trailing_probabilities(body)
    )


def format_significant(value: Column) -> Column:
    """Format a double to six significant digits without trailing zeros, like C's ``%.6g``."""
    plain_min, plain_max = PLAIN_RANGE
    magnitude = F.abs(value)
    is_integer = value == F.rint(value)
    # Java rounds half to even for fractions and longs, but half up for integer-valued doubles.
    scientific = F.when(
        is_integer & (magnitude < 2.0**63),
        _format_number(value.cast("bigint"), EXPONENT_FORMAT),
    ).otherwise(_format_number(value, EXPONENT_FORMAT))
    rounded = scientific.cast("double")
    in_plain_range = (F.abs(rounded) >= plain_min) & (F.abs(rounded) < plain_max)
    return (
        F.when(
            is_integer & (magnitude < plain_max),
            F.substring_index(value.cast("string"), ".", 1),
        )
        .when(magnitude == float("inf"), F.when(value > 0, "inf").otherwise("-inf"))
        .when(in_plain_range, _format_number(rounded, PLAIN_FORMAT))
        .otherwise(F.lower(F.regexp_replace(scientific, "E(?!-)", "E+")))
    )


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def format_csv_request(vector: Column) -> Column:
    """Serialize a vector as a CSV request line, or null if any element is null."""
    line = F.array_join(F.transform(vector, format_significant), ",")
    return F.when(F.forall(vector, F.isnotnull), line)
