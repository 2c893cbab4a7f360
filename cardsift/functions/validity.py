"""Row validation for training, scoring and the input form. These predicates never evaluate to null."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from cardsift.functions.values import all_finite, is_finite, text, texts
from cardsift.schema import CATEGORIES, FEATURES, LABEL, NUMERICS

_ALLOWED_VALUES = {
    "gender": texts(("F", "M")),
    "category": texts(CATEGORIES),
    LABEL: "0, 1",
}
_NON_NEGATIVE_COLUMNS = ("amt", "zip", "city_pop")

# Training doesn't require a valid category, because an unknown one is one-hot encoded as all zeros.
REQUIRED_TRAINING_COLUMNS = (*NUMERICS, "gender", LABEL)


def is_sound(name: str) -> str:
    """Check whether an input or label column is valid: an allowed value if categorical, otherwise finite."""
    if name in _ALLOWED_VALUES:
        return f"({name} IS NOT NULL AND {name} IN ({_ALLOWED_VALUES[name]}))"
    return is_finite(name)


def is_within_form_limits(name: str) -> str:
    """Check whether an input form value is valid and, for ``_NON_NEGATIVE_COLUMNS``, non-negative."""
    return (
        f"({is_sound(name)} AND {name} >= 0)"
        if name in _NON_NEGATIVE_COLUMNS
        else is_sound(name)
    )


def failing_columns(columns: Iterable[str], rule: Callable[[str], str]) -> str:
    """Return an array of the column names that fail a validation rule, in input order."""
    return (
        "concat("
        + ", ".join(
            f"if({rule(name)}, array(), array({text(name)}))" for name in columns
        )
        + ")"
    )


IS_LABELLED = is_sound(LABEL)
IS_SCORABLE = all_finite(NUMERICS)
IS_TRAINABLE = "(" + " AND ".join(map(is_sound, REQUIRED_TRAINING_COLUMNS)) + ")"
HAS_ALL_FEATURES = all_finite(FEATURES)
