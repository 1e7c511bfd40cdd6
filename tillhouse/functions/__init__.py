"""Column expressions shared across jobs. All use Spark built-ins and run entirely in the JVM."""
