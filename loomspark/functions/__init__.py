"""Column-expression building blocks: JSON record codecs, time conversions,
request-path parsing.  Everything here stays inside the JVM as built-in Spark
expressions; nothing is a Python UDF."""
