"""Column expressions shared by the table jobs. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
