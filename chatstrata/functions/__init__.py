"""Column expressions for row-level transformations. All use Spark built-ins and are safe under ANSI mode."""
