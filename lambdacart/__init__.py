"""lambdacart: batch and live analytics for an online shop's clickstream on Spark.

The batch layer cleans the raw behaviour log, attaches category names, counts page
views, favourites, cart adds and buys per category and per user, and scores buyers
by recency and frequency. The speed layer applies live behaviour messages to the
same counters exactly once. Serving helpers merge both layers and answer lookups.
"""

from lambdacart.config import BehaviorWindow, DEFAULT_WINDOW, prepare_session, new_workspace

__all__ = ["BehaviorWindow", "DEFAULT_WINDOW", "prepare_session", "new_workspace"]
