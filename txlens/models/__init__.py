"""Models that train on historical data and score a new load.

Training saves each model with its feature preprocessing, and scoring depends only on that saved
artifact, so the two can run as separate jobs.
"""
