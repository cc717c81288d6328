"""Spark SQL expressions for cell text, numbers, labels and page lists.

Each function takes and returns SQL strings, for use in `selectExpr`, `where` or `functions.expr`:

    cells.selectExpr(f"{clean_text('text')} AS clean")

The expressions use only built-in functions, so they run inside the JVM. Strings let a large
expression reach Spark in a single call, whereas a `Column` needs several calls per operator.
Arguments may appear more than once in the result, so pass column names rather than expensive expressions.
"""
