"""Spark-native building blocks for a food-truck sales data lake."""
