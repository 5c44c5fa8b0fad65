"""Row-level expressions, built as Spark SQL strings using built-in functions.

Tables have up to 200 columns, and most jobs compute an expression for each. A SQL string needs one Python-to-JVM
call, whereas a ``Column`` expression needs one per operator, which on tables this wide takes longer than running the
job. Pass the strings to ``selectExpr``, ``where`` or ``F.expr``.
"""
