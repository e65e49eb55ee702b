"""Generic DataFrame operators used by the campaign's plans.

Each one is a composition of built-in Spark operators chosen so that a single hot key (one
retailer may carry a third of all rows) never lands whole in one task.
"""
