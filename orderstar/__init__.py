"""orderstar: restaurant order analytics on Spark.

Landed order-detail and order-list responses are normalised into entity tables, a
star schema (hourly calendar, dimensions, facts) and loader state, all as
DataFrame -> DataFrame functions. See README.md for the module map.
"""

from orderstar.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
