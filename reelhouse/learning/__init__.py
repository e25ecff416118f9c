"""Spark MLlib training and inference jobs for the title catalog.

Each model module builds examples from Silver rows, trains and saves a model, and scores examples
with it, so later deliveries need no retraining. `tasks` orchestrates the three steps.
"""
