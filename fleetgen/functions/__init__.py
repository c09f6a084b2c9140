"""Column expressions shared by the operators. All of them run inside the JVM.

Like Spark's built-in functions, they take column names. SQL expression strings are also accepted.
"""
