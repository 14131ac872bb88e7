"""Machine learning models built on the star schema. Training and inference run as Spark jobs."""
