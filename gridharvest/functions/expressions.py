"""Helpers for building SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Also escape the opening brace to prevent Spark's "${...}" variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def quoted(*texts: str) -> str:
    """Format strings as comma-separated SQL string literals."""
    return ", ".join(f"'{text.translate(_ESCAPES)}'" for text in texts)


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def over(*keys: str, order: str = "") -> str:
    """Build a window function's `OVER` clause. `order` may end with a frame specification."""
    return f"OVER (PARTITION BY {', '.join(keys)}{order and ' ORDER BY '}{order})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`. The value is evaluated once, even if referenced inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(**expressions: str) -> str:
    """Build named columns that are evaluated once per row. Use at most one `once` per `selectExpr`.

    Spark inlines a projected expression into every filter that references it, and defers its
    evaluation into the loop of a later `explode`. Generator output columns avoid both, which
    matters for regular expressions.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return f"inline(array(struct({fields})))"


def count_occurrences(values: str, target: str) -> str:
    """Count the array elements equal to `target`."""
    return f"(size({values}) - size(array_remove({values}, {target})))"
