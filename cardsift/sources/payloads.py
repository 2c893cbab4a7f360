"""Parse logged request bodies: ``{"dataframe_split": {"columns": [names], "data": [rows of cells]}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsift.functions.encoding import integer_feature
from cardsift.functions.values import evaluate_once, text
from cardsift.schema import FEATURES, NUMERICS

# Above this magnitude, a double can't reliably distinguish integers from fractional values.
MAX_CELL_VALUE = 1e15

# Mixed-type cells must be parsed as strings, which makes the number 1.0 and the string "1.0" indistinguishable.
# To tell them apart, every JSON string in the body, including keys, is first prefixed with an underscore.
_PREFIXED_BODY = r"""regexp_replace(body, r'"((?:[^"\\]++|\\.)*+")', '"_$1')"""
_BODY_SCHEMA = "struct<_dataframe_split: struct<_columns: array<string>, _data: array<array<string>>>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NAME_EXPR = "if(startswith(name, '_'), substr(name, 2), NULL)"
_NUMBER_EXPR = "nvl2(cell, coalesce(try_cast(cell AS double), double('NaN')), NULL)"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per body: ``payload_id``, ``body``, ``names``, ``cells``, ``places`` and ``is_well_formed``.

    ``cells`` holds the rows as doubles, with NaN for anything that isn't a number or null.
    ``places`` gives each feature's index in a row, or -1 if absent. A body is well-formed if its column names
    are distinct strings, every row has one cell per column, and features contain only numbers and nulls.
    """
    # from_json ignores anything after the first value. Wrapping the body in an array makes trailing content invalid.
    json_expr = f"from_json(concat('[', {_PREFIXED_BODY}, ', null]'), 'array<{_BODY_SCHEMA}>', {_STRICT_JSON_OPTIONS})"
    positions_sql = ", ".join(
        f"int(array_position(names, {text(name)})) - 1" for name in FEATURES
    )
    is_well_formed = f"""coalesce(
        size(array_distinct(array_compact(names))) = size(names) AND names IS NOT NULL
        AND forall(cells, row -> row IS NOT NULL AND size(row) = size(names)
            AND forall(places, place -> coalesce(abs(get(row, place)) < {MAX_CELL_VALUE}D, true))),
        false)"""
    parsed_df = (
        payloads.selectExpr("payload_id", "body", f"{json_expr} AS listed")
        .selectExpr(
            "payload_id",
            "body",
            "if(size(listed) = 2, listed[0]._dataframe_split, NULL) AS frame",
        )
        .selectExpr(
            "payload_id",
            "body",
            f"transform(frame._columns, name -> {_NAME_EXPR}) AS names",
            f"transform(frame._data, row -> transform(row, cell -> {_NUMBER_EXPR})) AS cells",
        )
        .selectExpr("*", f"array({positions_sql}) AS places")
    )
    result_expr = evaluate_once(
        f"struct(names, cells, places, {is_well_formed} AS is_well_formed)"
    )
    return parsed_df.selectExpr(
        "payload_id", "body", f"{result_expr} AS parsed"
    ).selectExpr("payload_id", "body", "parsed.*")


def extract_payload_features(parsed_payloads: DataFrame) -> DataFrame:
    """Explode well-formed bodies into one row per data row, with ``payload_id``, ``row_no`` and the 22 features."""
    rows_df = parsed_payloads.filter("is_well_formed").selectExpr(
        "payload_id", "places", "posexplode(cells) AS (row_no, row)"
    )
    return rows_df.selectExpr(
        "payload_id",
        "row_no",
        *(
            f"{expr} AS {name}"
            for name, expr in build_row_feature_expressions().items()
        ),
    )


def build_row_feature_expressions() -> dict[str, str]:
    """Build SQL expressions for the 22 features in ``row``. Missing features default to 0; null numerics stay null."""
    feature_exprs = {}
    for index, name in enumerate(FEATURES):
        cell = f"get(row, places[{index}])"
        feature_exprs[name] = (
            f"if(places[{index}] < 0, 0D, {cell})"
            if name in NUMERICS
            else integer_feature(cell)
        )
    return feature_exprs
