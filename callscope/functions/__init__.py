"""Row-level expressions for hex strings, calldata, 256-bit integers and block explorer responses.

Except for the hash UDFs in `keccak`, these functions take and return Spark SQL expression strings, such
as a column name. Use the results with `selectExpr`, `where` or `functions.expr`.
The expressions use only built-in functions, so they run in the JVM. They return null for malformed input
instead of raising, whether or not ANSI mode is enabled.
"""
