"""Machine learning jobs on warehouse data. Feature engineering, training and scoring use Spark."""
