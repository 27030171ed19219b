"""A Spark data warehouse that loads bike-share trip CSV and zip files into published tables."""
