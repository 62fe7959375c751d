"""Column functions: payload decoding and rendering, text splitting, hashing
and number formatting, all as Spark SQL expressions."""
