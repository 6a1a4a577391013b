"""Runnable reports: functions of ``(spark, root)`` over the landed tables in ``root``."""
