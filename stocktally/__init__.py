"""Import, audit and analyse physical stock counts with Apache Spark."""
