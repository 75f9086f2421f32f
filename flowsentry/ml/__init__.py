"""The attack classifier and related analyses, built on Spark ML."""
