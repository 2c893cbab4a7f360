"""SQL expressions for encoding model features and decoding predictions."""

from __future__ import annotations

from cardsift.functions.values import is_finite, text

DECISION_THRESHOLD = 0.5


def encode_training_gender(gender: str = "gender") -> str:
    """Encode F as 1 and M as 0. Other values become null so that training can exclude the row."""
    return f"CASE {gender} WHEN 'F' THEN 1L WHEN 'M' THEN 0L END"


def encode_serving_gender(gender: str = "gender") -> str:
    """Encode F as 1 and anything else as 0, so that every request gets a prediction."""
    return indicator(gender, "F")


def indicator(column: str, value: str) -> str:
    """Return 1 if the column equals the value and 0 otherwise, including for null."""
    return f"if({column} = {text(value)}, 1L, 0L)"


def integer_feature(value: str) -> str:
    """Cast a number to bigint, truncating toward zero. Null and non-finite values become 0."""
    return f"if({is_finite(value)}, bigint({value}), 0L)"


def predicted_class(probability: str = "probability") -> str:
    """Return 1 if the probability exceeds the decision threshold, otherwise 0. Nulls propagate."""
    return f"int({probability} > {DECISION_THRESHOLD}D)"


def predicted_label(prediction: str = "predicted") -> str:
    """Map the predicted class to the display label used in reports."""
    return f"CASE {prediction} WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Not Fraud' END"
