"""Predefined reports. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Reports run the operators and jobs with default settings. Job output goes to a scratch folder that lasts for the
lifetime of the application; to persist it, call the job in ``tillcast.plans`` directly.
"""
