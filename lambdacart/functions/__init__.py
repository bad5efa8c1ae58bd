"""Column expressions shared by the batch and live layers. All are built-in
Spark functions, so they stay inside generated code."""
