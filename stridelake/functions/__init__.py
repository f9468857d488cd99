"""Row-level expression builders. Functions take and return Spark SQL strings, so all logic runs in the JVM."""
