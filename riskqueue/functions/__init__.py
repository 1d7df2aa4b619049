"""Native column expressions for row-level logic, compatible with Spark code generation."""
