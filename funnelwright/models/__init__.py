"""Predictive models, trained with Spark ML on historical data and evaluated on a later holdout period."""
