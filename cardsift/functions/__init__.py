"""Column expressions. Unless noted, arguments are column names or Spark SQL expressions."""
