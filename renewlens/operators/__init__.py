"""DataFrame-to-DataFrame analysis operators built on Spark SQL and MLlib."""
