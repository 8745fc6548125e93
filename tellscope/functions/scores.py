"""Convert raw classifier output to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellscope.functions.text import translate
from tellscope.study import CLASS_NAMES


def sigmoid(logit_col: str) -> Column:
    """Convert a column of logits to double-precision probabilities."""
    return F.expr(f"1 / (1 + exp(-double({logit_col})))")


def cross_entropy(logit_col: str, label_col: str) -> Column:
    """Compute numerically stable binary cross-entropy that does not overflow for large logits."""
    z = f"double({logit_col})"
    return F.expr(f"greatest({z}, 0) - {z} * {label_col} + log1p(exp(-abs({z})))")


def class_name(label: Column) -> Column:
    """Map label 0 or 1 to its class name, and any other value to null."""
    return translate(label, dict(enumerate(CLASS_NAMES)))


def predicted_class(probability_art: Column) -> Column:
    """Predict art if the probability is at least 0.5, otherwise photo. Nulls are preserved."""
    return class_name((probability_art >= 0.5).cast("int"))


def argmax_class(probabilities: Column | str, classes: Column) -> Column:
    """Return the class with the highest probability, choosing the first on a tie."""
    position = F.array_position(probabilities, F.array_max(probabilities))
    return F.get(classes, position.cast("int") - 1)


def probability_of(name: str) -> Column:
    """Return the `probabilities` entry for class `name`, or 0 if it is not in `classes`."""
    return F.coalesce(F.map_from_arrays("classes", "probabilities")[name], F.lit(0.0))
