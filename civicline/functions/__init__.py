"""Composable row-level expressions that take and return Spark SQL strings."""
