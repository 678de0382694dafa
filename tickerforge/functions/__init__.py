"""Column-expression helpers built from Spark built-ins: ticker rules, strict
and lenient parsing, white-space trimming and zoned ISO timestamps."""
