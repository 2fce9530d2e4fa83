"""Machine learning models built on the history tables. Training and scoring both run on Spark."""
