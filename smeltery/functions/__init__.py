"""Column expressions that use only Spark built-in functions and run in the JVM.

Expressions applied to every column of a table are built as SQL strings, annotated as ``Sql``. Each
operation on a Python ``Column`` makes about a dozen JVM calls, which on a wide table adds seconds
to every job and micro-batch.
"""
